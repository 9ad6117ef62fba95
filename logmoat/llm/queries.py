"""Queries that run each operator on a data directory's corpus tables with production parameters."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.logic import number_array
from logmoat.llm.batches import text_job
from logmoat.llm.crf import ChainModel
from logmoat.llm.decontamination import find_contamination
from logmoat.llm.language_model import fit_language_model, score_texts
from logmoat.llm.mixing import Mixture, plan_mixture, allocate_budget, source_sizes
from logmoat.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from logmoat.llm.quality import score_quality, train_quality_model
from logmoat.llm.tables import read_table
from logmoat.llm.token_counts import count_tokens
from logmoat.llm.token_files import read_token_files, write_token_files
from logmoat.llm.tokenizer import Vocabulary
from logmoat.llm.top_k import quantize, top_k_inner_products
from logmoat.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from logmoat.llm.words import word_count
from logmoat.primitives.ordering import number_rows
from logmoat.scratch import scratch_path, stage

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2_048

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_REPEATS = 2

URL_RULES = (
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
)

VECTOR_SCALE = 1_024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10

NUM_FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1
QUALITY_THRESHOLD = 0.3


@text_job
def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents to token files and read back each one's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame, export_dir: str | None = None) -> DataFrame:
    """Run :func:`token_export` on ``docs``, writing under the checkpoint directory by default."""
    export_dir = export_dir or scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, export_dir, Vocabulary.read(TOKENIZER_FILE), END_ID)
    return read_token_files(docs.sparkSession, export_dir, with_ids=False)


@text_job
def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    counts = count_tokens(docs, Vocabulary.read(TOKENIZER_FILE), keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def get_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture 1.5 times the corpus size.

    Sources are sorted by name (nulls last) and assigned the weights 3, 1, 2 in round-robin order.
    Each source is used for at most two epochs.
    """
    sizes = compute_document_sizes(
        read_table(spark, data_dir, "documents", spread=True)
    )
    mixture_df = build_weighted_mixture(sizes).assign_copies(sizes)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's id, source and word count so the text is scanned only once."""
    return stage(docs.select("doc_id", "source", word_count("text").alias("size")))


def build_weighted_mixture(sizes: DataFrame) -> Mixture:
    """Build the mixture described in :func:`get_source_mixture` from the given document sizes."""
    sources = number_rows(source_sizes(sizes), [F.asc_nulls_last("source")], "place")
    weight_index = (F.col("place") % len(SOURCE_WEIGHTS)).cast("int")
    weighted = sources.withColumn(
        "weight", F.get(number_array(SOURCE_WEIGHTS), weight_index)
    )
    return plan_mixture(sizes, allocate_budget(weighted, BUDGET_RATIO, MAX_REPEATS))


@text_job
def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, keep=["page_id"]
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


@text_job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    docs = docs.withColumn("held_out", _in_fold(LANGUAGE_TEST_FOLD))
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    base_cols = ["doc_id", "held_out", "n_tokens", "n_known", train_tokens]
    scored = score_texts(docs, model, keep=["doc_id", "held_out"])
    return scored.select(*base_cols, "base_score", "score", "context_words")


@text_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return score_quality(docs, quality_model(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        _in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )


def quality_model(spark: SparkSession, data_dir: str) -> ChainModel:
    """Train the line-level quality model on the labelled documents outside the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(QUALITY_TEST_FOLD))
    return train_quality_model(
        read_table(spark, data_dir, "documents", spread=True), labels
    )


@text_job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    matches_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    n_items = F.size("matches").alias("n_items")
    return matches_df.select(
        "doc_id", "contaminated", n_items, "matches", "short_matches"
    )


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)
