"""Per-document token counts."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logmoat.llm.batches import BATCH_BYTES, annotate
from logmoat.llm.tokenizer import Vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding special tokens) to every row.

    Texts are split at safe boundaries and encoded in Arrow batches of about ``batch_bytes``. Only
    the lengths are returned to the JVM, and no shuffle is needed.

    Both counts are 0 for null or empty text. Rows are not deduplicated. Columns in ``keep``
    (default: all) are passed through with nulls preserved, unless their name collides with an
    output column.
    """
    get_encoder = vocabulary.on_executors(docs.sparkSession)

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), get_encoder().lengths(texts)]

    return annotate(
        docs,
        text_col,
        "n_bytes bigint, n_tokens bigint",
        count_batch,
        keep,
        batch_bytes,
    )
