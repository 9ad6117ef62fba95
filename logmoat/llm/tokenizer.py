"""Batch encoding with a public tokenizer, splitting texts into pieces at safe boundaries.

A boundary is safe if encoding both sides separately and concatenating the results gives the same
token ids as encoding the whole text. Texts are split at every such boundary, so tokenizer inputs
stay small regardless of text length, and repeated pieces (most words) are encoded only once.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logmoat.llm.arrays import balanced_ranges, lengths_to_offsets, span_indices
from logmoat.llm.batches import BATCH_BYTES, to_binary_array, get_text_buffers
from logmoat.llm.piece_cache import PieceCache
from logmoat.llm.words import is_word_byte

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WINDOW_BYTES = BATCH_BYTES
_CALL_BYTES = 2**16
_JOINED_PIECES = 128
_SEPARATOR = " ^ "
# Covers every context in which a tokenizer may merge or normalize text across whitespace.
_PROBE_TEXT = (
    "  It's one of the\tfirst , isn 't it ?\n\nIn New York, U.S.A.,  they paid 1 234.50 $ -\r\n"
    "ΟΔΟΣ ΟΔΟΣ. e \u0301 \u00a0x ▁ y 中 文 <|endoftext|> <s> </s> a\x0bb\x0c\n    if (x) {\n} end. "
)

Boundaries = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` .json file or a ``sentencepiece`` .model file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str | Path, base_dir: str | Path | None = None) -> "Vocabulary":
        """Read a file, resolving a relative name against ``base_dir`` (default: TOKENIZER_DIR)."""
        path = Path(base_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / name
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model tokenizer file: {path}")
        return cls(path.suffix, path.read_bytes())

    def on_executors(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the vocabulary and return a function that gets the worker's cached encoder."""
        vocabulary_bc = spark.sparkContext.broadcast(self)
        return lambda: _get_encoder(vocabulary_bc.value)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> "Encoder":
    return Encoder(vocabulary)


def after_words(data: np.ndarray) -> np.ndarray:
    """Find boundaries for tokenizers that drop whitespace: at the end of each word, and before a
    period or comma that follows an ASCII letter."""
    in_word = is_word_byte(data)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    return (
        np.flatnonzero(in_word[:-1] & ~in_word[1:] | is_letter[:-1] & is_punct[1:]) + 1
    )


def before_lone_spaces(data: np.ndarray) -> np.ndarray:
    """Find single spaces between visible ASCII bytes, for tokenizers that encode whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    return np.flatnonzero(is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]) + 1


def nowhere(data: np.ndarray) -> np.ndarray:
    """Return no boundaries, for tokenizers whose tokens span words."""
    return np.zeros(0, np.int64)


class Encoder:
    """Batch encoder that matches the library's output without special ids, truncation or padding.

    Uses the finest splitting strategy that leaves the token ids of a probe text unchanged.
    """

    def __init__(self, vocabulary: Vocabulary):
        is_sentencepiece = vocabulary.suffix == ".model"
        factory = (
            _make_sentencepiece_encode_fn
            if is_sentencepiece
            else _make_tokenizers_encode_fn
        )
        self._encode_batch = factory(vocabulary.content)
        # SentencePiece prepends a space to every input, so the space at each split must be dropped.
        self._swallows_space = is_sentencepiece
        self._cache = PieceCache()
        expected_ids, self._separator_ids, double_spaced_ids = self._encode_batch(
            [_PROBE_TEXT, _SEPARATOR, _PROBE_TEXT.replace(" ", "  ")]
        )
        drops_whitespace = double_spaced_ids == expected_ids and not is_sentencepiece
        for boundaries in [after_words] * drops_whitespace + [
            before_lone_spaces,
            nowhere,
        ]:
            self.boundaries: Boundaries = boundaries
            if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids:
                break
            self._cache = PieceCache()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without building the full id sequence."""
        lengths = np.zeros(len(texts), np.int64)
        for text_offsets, _, _, counts in self._windows(texts):
            lengths += np.diff(lengths_to_offsets(counts)[text_offsets])
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        chunks = [np.zeros(0, np.uint32)]
        lengths = np.zeros(len(texts), np.int64)
        for text_offsets, ids, starts, counts in self._windows(texts):
            chunks.append(ids[span_indices(starts, counts)])
            lengths += np.diff(lengths_to_offsets(counts)[text_offsets])
        return np.concatenate(chunks), lengths_to_offsets(lengths)

    def _windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Encode pieces in windows of similar byte size. For each, yield the text offsets into its
        pieces, the token ids of its distinct pieces, and each piece's token offset and count.
        """
        data, piece_offsets, text_offsets = self._cut(texts)
        pieces = to_binary_array(data, piece_offsets)
        for start, end in balanced_ranges(piece_offsets, _WINDOW_BYTES):
            dict_array = pieces[start:end].dictionary_encode()
            is_hit, hit_ids, hit_counts = self._cache.find(
                *get_text_buffers(dict_array.dictionary)
            )
            misses = dict_array.dictionary.filter(~is_hit)
            new_ids, new_counts = self._encode_pieces(misses)
            self._cache.store(
                *get_text_buffers(misses), new_ids, lengths_to_offsets(new_counts)
            )

            ids = np.append(hit_ids, new_ids)
            counts = np.append(hit_counts, new_counts)
            indices = np.where(
                is_hit, np.cumsum(is_hit), len(hit_counts) + np.cumsum(~is_hit)
            )
            indices = indices[dict_array.indices.to_numpy()] - 1
            window_text_offsets = text_offsets.clip(start, end) - start
            yield window_text_offsets, ids, lengths_to_offsets(counts)[indices], counts[
                indices
            ]

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts and return the piece bytes, piece offsets and text offsets into pieces."""
        data, offsets = get_text_buffers(texts)
        is_start = np.zeros(len(data) + 2, bool)
        is_start[self.boundaries(data)] = True
        # Discard boundaries at the edges of a text, as they depend on bytes of the adjacent text.
        is_start[offsets - 1] = is_start[offsets] = False
        split_points = np.flatnonzero(is_start)
        is_start[offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        text_offsets = np.searchsorted(piece_offsets, offsets)
        if self._swallows_space:
            data = np.delete(data, split_points)
            piece_offsets -= np.searchsorted(split_points, piece_offsets)
        return data, piece_offsets, text_offsets

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in batches of similar byte size; return token ids and per-piece counts."""
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        results = [self._encode_apart([])]
        for start, end in balanced_ranges(get_text_buffers(pieces)[1], _CALL_BYTES):
            batch = texts[start:end]
            results.append(self._encode_joined(batch) or self._encode_apart(batch))
        ids, counts = zip(*results)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode_batch(texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.fromiter(map(len, encoded), np.int64, len(encoded))

    def _encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words joined by a separator, then split the ids, since per-input setup takes half
        the library's time per word. Return None if unsupported or a word contains the separator.
        """
        if self.boundaries is not after_words or len(self._separator_ids) != 1:
            return None
        joined = [
            _SEPARATOR.join(words) + _SEPARATOR
            for words in batched(texts, _JOINED_PIECES)
        ]
        ids = self._encode_apart(joined)[0]
        ends = np.flatnonzero(ids == self._separator_ids[0])
        if len(ends) != len(texts):
            return None
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _make_tokenizers_encode_fn(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _make_sentencepiece_encode_fn(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)
