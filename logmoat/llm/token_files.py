"""Read and write a corpus as one token id stream in compressed, seekable training files.

An export directory contains ``tokens/``, with :mod:`logmoat.llm.token_format` files whose names
sort in stream order, and ``manifest/``, a Parquet table that lists them.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmoat import filesystem
from logmoat.llm import pfor
from logmoat.llm.arrays import balanced_ranges
from logmoat.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    map_batches,
    named,
    to_record_batch,
    text_batches,
)
from logmoat.llm.token_format import TokenFile, TokenFileBuilder
from logmoat.llm.tokenizer import Vocabulary
from logmoat.primitives.ordering import with_preceding_aggregates

MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"

_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_READ_TOKENS = 2**20
_FILES_PER_TASK = 4


def write_token_files(
    docs: DataFrame,
    export_dir: str,
    vocabulary: Vocabulary,
    eos_id: int,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    percentile: float = pfor.DEFAULT_PERCENTILE,
    file_tokens: int = 2**24,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending document id order.

    ``export_dir`` must not exist and must be accessible from all executors through an Arrow
    filesystem. Documents are sorted in one range shuffle, and each task rolls over to a new file
    once it reaches ``file_tokens``. Task retries are idempotent: they write the same bytes to the
    same paths. The export is complete only after Spark commits the manifest, which is returned.

    A null or empty text is stored as a single EOS token, and documents never span files. Null ids
    sort first. Rows with duplicate ids are all stored, ordered by text hash. Other columns are
    ignored. Empty input produces no token files.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0, up to 100.")
    spark = docs.sparkSession
    if filesystem.exists(spark, export_dir):
        raise FileExistsError(f"Already exists: {export_dir}")
    export_dir = filesystem.qualify_path(spark, export_dir)
    get_encoder = vocabulary.on_executors(spark)

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFileBuilder]:
        builder = TokenFileBuilder(percentile)
        for batch, texts in text_batches(
            batches, "text", min(BATCH_BYTES, file_tokens)
        ):
            token_ids, offsets = get_encoder().encode(texts)
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
            builder.add(
                batch.column("doc_id"), ids_with_eos, offsets + np.arange(len(offsets))
            )
            if builder.n_tokens >= file_tokens:
                yield builder
                builder = TokenFileBuilder(percentile)
        if builder.n_documents:
            yield builder

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, builder in enumerate(build_files(batches)):
            name = f"tokens/{TaskContext.get().partitionId():07d}-{file_index:05d}.pfor"
            counts = {"n_documents": builder.n_documents, "n_tokens": builder.n_tokens}
            n_bytes = builder.save(f"{export_dir}/{name}")
            yield pa.RecordBatch.from_pylist(
                [{"file": name, **counts, "n_bytes": n_bytes}]
            )

    df = docs.select(named(doc_id_col).cast("bigint"), named(text_col).cast("string"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        df.toDF("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{export_dir}/manifest"
    )
    return read_manifest(spark, export_dir)


def read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the manifest, with each file's relative path and document, token and byte counts."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{export_dir}/manifest")


def read_token_files(
    spark: SparkSession, export_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode an export into one row per document.

    ``start`` is the document's offset in the token stream and ``n_tokens`` is its length, including
    the EOS token. ``ids_crc32`` is the CRC-32 of its token ids as little-endian 32-bit integers.
    The ``ids`` column holds the token ids and is included only if ``with_ids`` is true.
    """
    export_dir = filesystem.qualify_path(spark, export_dir)
    schema = StructType.fromDDL(
        _DOCUMENT_SCHEMA + (", ids array<bigint>" if with_ids else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with TokenFile(f"{export_dir}/{entry['file']}") as file:
                for start_doc, stop_doc in balanced_ranges(file.offsets, _READ_TOKENS):
                    columns = _read_document_columns(
                        file, start_doc, stop_doc, entry["start"], with_ids
                    )
                    yield to_record_batch(columns, arrow_schema)

    manifest = read_manifest(spark, export_dir)
    n_files = manifest.count()
    n_partitions = max(
        min(n_files, spark.sparkContext.defaultParallelism),
        n_files // _FILES_PER_TASK,
        1,
    )
    offsets_df = with_preceding_aggregates(
        manifest, [], ["file"], sums={"start": F.col("n_tokens")}
    )
    return map_batches(
        offsets_df.select("file", "start").repartition(n_partitions),
        decode_partition,
        schema,
    )


def _read_document_columns(
    file: TokenFile, start_doc: int, stop_doc: int, base_offset: int, with_ids: bool
) -> list:
    """Read the columns for a range of documents. ``base_offset`` is the file's stream offset."""
    file_offsets = file.offsets[start_doc : stop_doc + 1]
    token_ids = file.read(file_offsets[0], file_offsets[-1])
    offsets = file_offsets - file_offsets[0]
    checksums = [
        zlib.crc32(doc_tokens) for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    columns = [
        file.doc_ids[start_doc:stop_doc],
        base_offset + file_offsets[:-1],
        np.diff(offsets),
        checksums,
    ]
    return [*columns, to_list_array(token_ids, offsets)] if with_ids else columns
