"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the
input columns, including any extra ones, and an empty input produces an empty result.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.llm import queries
from logmoat.llm.batches import text_job
from logmoat.llm.decontamination import drop_contaminated
from logmoat.llm.mixing import repeat_rows
from logmoat.llm.near_duplicates import drop_near_duplicates
from logmoat.llm.quality import drop_low_quality
from logmoat.llm.tables import read_table
from logmoat.llm.words import word_count
from logmoat.scratch import stage
from logmoat.session import build_session


@text_job
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a line-level model trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. The filter depends only on the text, so duplicate
    rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


@text_job
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Identical rows are deduplicated. Rows with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


@text_job
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero, one or two copies of each row.

    A null source is treated as a separate source. Texts without words get only the integer part
    of their source's sampling rate, and duplicate rows get the same number of copies.
    """
    mixture = queries.build_weighted_mixture(queries.compute_document_sizes(docs))
    size = word_count("text").alias("size")
    row_struct = F.struct("*").alias("row")
    mixed = mixture.assign_copies(
        docs.select("doc_id", "source", size, row_struct), keep=["row"]
    )
    return repeat_rows(mixed).select("row.*")


@text_job
def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files and read back each row's position, length and checksum.

    Copies of a document are adjacent, null ids sort first, and null or empty text is encoded as
    just the end token. ``folder`` defaults to a new directory under the checkpoint directory.
    """
    return queries.export_tokens(docs, folder)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *transform_stages, (_, encode) = STAGES
    for _, transform in transform_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token files")
    arguments = parser.parse_args()
    token_index = run(build_session(), arguments.data, arguments.output)
    token_index.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
