"""Run vectorised text functions over Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmoat.llm.arrays import balanced_ranges
from logmoat.session import ship_package

# A batch's intermediate arrays use about twenty times its size in memory.
BATCH_BYTES = 2**19
# A transfer overshoots its limit by up to a row, so this usually gives two batches, no remainder.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 1_000_000

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TextFunction = Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]]


def text_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that sends text to Python workers and takes the session as its first argument.

    By default Spark transfers 64 MB at a time, and both the JVM and Python hold several copies.
    This lowers the limit to :data:`TRANSFER_BYTES` unless the session already sets it.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        if spark.conf.get(TRANSFER_SETTING, None) is None:
            spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def map_batches(
    df: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``function`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def annotate(
    docs: DataFrame,
    text_col: str,
    output_ddl: str,
    function: TextFunction,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``function`` computes from a batch of texts, without a shuffle.

    ``output_ddl`` declares the new columns. All rows are preserved, with the columns in ``keep``
    (all by default); an output column replaces an input column of the same name. ``function``
    receives whole texts totalling at most ``batch_bytes``, unless a single text is larger. Nulls
    are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """
    added = StructType.fromDDL(output_ddl)
    added_arrow = to_arrow_schema(added)
    passthrough, aliases = resolve_passthrough_columns(docs, keep, added.names)
    df = docs.select(*map(named, passthrough), named(text_col).cast("string")).toDF(
        *aliases, "_text"
    )
    schema = StructType(df.schema.fields[:-1] + added.fields).toNullable()
    text_alias = "_text"
    if text_col in passthrough and dict(docs.dtypes).get(text_col) == "string":
        df, text_alias = df.drop("_text"), aliases[passthrough.index(text_col)]

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text_alias, batch_bytes):
            computed = to_record_batch(function(texts), added_arrow).columns
            yield pa.record_batch(
                batch.columns[: len(aliases)] + computed, aliases + added.names
            )

    return map_batches(df, annotate_partition, schema).toDF(*passthrough, *added.names)


def filter_by(
    docs: DataFrame,
    text_col: str,
    annotator: Callable[[DataFrame, str], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter rows on the columns that ``annotator`` adds, returning only the original columns.

    ``annotator`` receives the rows with collision-free column aliases, and the text column's alias.
    """
    names, aliases = resolve_passthrough_columns(docs, None, ())
    annotated = annotator(docs.toDF(*aliases), aliases[names.index(text_col)])
    return annotated.where(condition).select(*aliases).toDF(*names)


def resolve_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, output_names: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the input columns to keep alongside ``output_names``, and positional aliases for them
    that cannot collide with an operator's own columns."""
    used = {name.lower() for name in output_names}
    names = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in used
    ]
    return names, [f"_{index}" for index in range(len(names))]


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_batches(
    batches: Iterator[pa.RecordBatch], text_col: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slice batches by the text column's byte size, and yield each slice with its cleaned texts."""
    for batch in batches:
        texts = _valid_texts(batch.column(text_col))
        for start, end in balanced_ranges(get_text_buffers(texts)[1], batch_bytes):
            yield batch[start:end], texts[start:end]


def _valid_texts(column: pa.Array) -> pa.Array:
    texts = column.fill_null("") if column.null_count else column
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return texts


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and the offsets of the texts within it."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    if not len(binary) or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one byte string per row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_record_batch(
    columns: Sequence[np.ndarray | pa.Array | list], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
