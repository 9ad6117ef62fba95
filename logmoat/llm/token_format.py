"""File format for the token ids of whole documents, supporting random access without Spark.

File layout (little-endian):

* token ids, encoded as :mod:`logmoat.llm.pfor` blocks;
* block index: the start offset of each block and the end offset of the last (8 bytes each);
* document index: each document's id (8 bytes), id validity flag (1) and end token offset (8);
* footer: the token and document counts (8 bytes each) and the magic bytes ``PFORTOK1``.
"""

import os
import uuid
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from logmoat.llm import pfor
from logmoat.llm.arrays import lengths_to_offsets

MAGIC_BYTES = b"PFORTOK1"

_ENCODE_BATCH_SIZE = 1_024 * pfor.BLOCK
_OFFSET = np.dtype("<i8")
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_FOOTER = np.dtype([("tokens", "<i8"), ("documents", "<i8"), ("mark", "S8")])


class TokenFileBuilder:
    """Compresses documents as they are added, and then saves them as one file."""

    def __init__(self, percentile: float = pfor.DEFAULT_PERCENTILE):
        self.n_tokens = 0
        self.n_documents = 0
        self._percentile = percentile
        self._unpacked = np.zeros(0, np.uint32)
        self._blocks: list[np.ndarray] = []
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as a ragged array of token ids."""
        documents = np.zeros(len(doc_ids), _DOCUMENT)
        documents["id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = self.n_tokens + offsets[1:]
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(token_ids)
        buffer = np.concatenate([self._unpacked, token_ids])
        full_blocks, self._unpacked = np.split(
            buffer, [len(buffer) // pfor.BLOCK * pfor.BLOCK]
        )
        self._pack(full_blocks)

    def save(self, path: str) -> int:
        """Write the file atomically and return its size in bytes."""
        self._pack(self._unpacked)
        index = lengths_to_offsets(
            np.concatenate([np.zeros(0, np.int64), *self._block_sizes])
        )
        footer = np.array([(self.n_tokens, self.n_documents, MAGIC_BYTES)], _FOOTER)
        parts = [*self._blocks, index.astype(_OFFSET), *self._documents, footer]
        filesystem, target_path = _resolve_filesystem(path)
        filesystem.create_dir(target_path.rpartition("/")[0])
        temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            for part in parts:
                stream.write(part.tobytes())
        filesystem.move(temp_path, target_path)
        return sum(part.nbytes for part in parts)

    def _pack(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _ENCODE_BATCH_SIZE):
            batch = token_ids[start : start + _ENCODE_BATCH_SIZE]
            data, offsets = pfor.encode_blocks(batch, self._percentile)
            self._blocks.append(data)
            self._block_sizes.append(np.diff(offsets))


class TokenFile:
    """Random-access reader for a token file. Use it as a context manager.

    Document ``n`` has the id ``doc_ids[n]`` and the tokens ``read(offsets[n], offsets[n + 1])``.
    """

    def __init__(self, path: str):
        filesystem, source_path = _resolve_filesystem(path)
        self._stream = filesystem.open_input_file(source_path)
        footer_start = self._stream.size() - _FOOTER.itemsize
        if (
            footer_start < 0
            or (footer := self._array(_FOOTER, 1, footer_start)[0])["mark"]
            != MAGIC_BYTES
        ):
            self._stream.close()
            raise ValueError(f"Not a complete token file: {path}")
        self.n_tokens = int(footer["tokens"])
        documents_start = footer_start - footer["documents"] * _DOCUMENT.itemsize
        documents = self._array(_DOCUMENT, footer["documents"], documents_start)
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.offsets = np.concatenate([[0], documents["end"]])
        self._index_start = (
            documents_start - (_block_count(self.n_tokens) + 1) * _OFFSET.itemsize
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"No ids {start} to {stop} in a file of {self.n_tokens}")
        start_block = start // pfor.BLOCK
        stop_block = _block_count(stop)
        index = self._array(
            _OFFSET,
            stop_block - start_block + 1,
            self._index_start + start_block * _OFFSET.itemsize,
        )
        data = self._array(np.dtype(np.uint8), index[-1] - index[0], index[0])
        offset_batches = np.array_split(
            index[:-1] - index[0], (stop - start) // _ENCODE_BATCH_SIZE + 1
        )
        token_ids = np.concatenate(
            [pfor.decode_blocks(data, starts) for starts in offset_batches]
        )
        return token_ids[
            start - start_block * pfor.BLOCK : stop - start_block * pfor.BLOCK
        ]

    def _array(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )


def _block_count(n_tokens: int) -> int:
    return -(-n_tokens // pfor.BLOCK)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a:", "s3:", 1))
