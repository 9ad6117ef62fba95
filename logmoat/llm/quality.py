"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by its own features and those of its neighbours. The forward-backward
algorithm computes the marginal probability that each line is good. The document score is the mean
of these probabilities, weighted by line length.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.llm.arrays import lengths_to_offsets, row_sums
from logmoat.llm.batches import (
    annotate,
    to_binary_array,
    filter_by,
    to_list_array,
    named,
    get_text_buffers,
)
from logmoat.llm.crf import ChainModel, fit_chain_model, forward_backward
from logmoat.llm.line_features import (
    FEATURES,
    extract_line_features,
    neighbourhood_scores,
    with_neighbours,
)
from logmoat.primitives.lookup import join_lookup
from logmoat.scratch import stage

_OUTPUT_LINES_TYPE = "array<struct<line_no: bigint, length: bigint, good: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training the quality model.

    Up to ``max_documents`` labelled ids are sampled by hash. Whole documents are then added in
    hash order while their cumulative line count stays within ``max_lines``.
    """

    max_documents: int = 5_000
    max_lines: int = 100_000
    penalty: float = 1.0
    iterations: int = 100
    seed: int = 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ChainModel:
    """Train the CRF on documents labelled 1 (good) or 0 (bad), using text features only.

    Every line inherits its document's label. Documents are concatenated in random pairs so that
    the training sequences contain label changes, from which the model learns transition costs.

    Null ids, invalid labels and texts without words are dropped. An id with conflicting labels is
    treated as bad, and rows are deduplicated. If there are no training examples, the model
    predicts a probability of 0.5 for every line.
    """
    labelled = labels.select(
        named(doc_id_col).alias("id"), named(label_col).try_cast("int").alias("label")
    )
    sampled_labels = (
        labelled.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(config.seed), "id"))
        .limit(config.max_documents)
    )
    texts = docs.select(named(doc_id_col).alias("id"), named(text_col).alias("text"))
    examples = join_lookup(texts, sampled_labels, ["id"]).filter("label IS NOT NULL")
    sample = _bounded_sample(examples, config)

    n_lines = sample["n_lines"].to_numpy()
    features = get_text_buffers(sample["features"].combine_chunks())[0].view(np.float64)
    offsets = lengths_to_offsets(n_lines)
    chain_offsets = np.union1d(offsets[::2], offsets[-1:])
    return fit_chain_model(
        with_neighbours(features.reshape(-1, len(FEATURES)), chain_offsets),
        np.repeat(sample["label"].to_numpy(), n_lines),
        chain_offsets,
        config.penalty,
        config.iterations,
    )


def score_quality(
    docs: DataFrame,
    model: ChainModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    with_lines: bool = False,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_lines`` and ``n_bad_lines`` to every row, without a shuffle.

    ``with_lines`` adds a ``lines`` column with the line number, length and probability of each
    non-blank line. Null, empty or blank texts have no lines and score 0. Identical texts get
    identical scores. Columns in ``keep`` (default: all) are passed through unless their name
    collides with an output column.
    """

    def score_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        emissions = neighbourhood_scores(lines, model.weights)
        good_probs = forward_backward(
            emissions, model.transitions, lines.offsets
        ).marginals
        doc_lengths = np.maximum(row_sums(lines.lengths, lines.offsets), 1)
        scores = (
            row_sums(good_probs * lines.lengths, lines.offsets) / doc_lengths
        ).round(12)
        columns = [
            scores,
            np.diff(lines.offsets),
            row_sums(good_probs < 0.5, lines.offsets),
        ]
        if with_lines:
            fields = [lines.numbers, lines.lengths, good_probs]
            line_details = pa.StructArray.from_arrays(
                fields, ["line_no", "length", "good"]
            )
            columns.append(to_list_array(line_details, lines.offsets))
        return columns

    output_schema = "score double, n_lines bigint, n_bad_lines bigint"
    if with_lines:
        output_schema += f", lines {_OUTPUT_LINES_TYPE}"
    return annotate(docs, text_col, output_schema, score_batch, keep)


def drop_low_quality(
    docs: DataFrame, model: ChainModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows that :func:`score_quality` scores at least ``threshold``, preserving the schema."""
    meets_threshold = F.col("score") >= threshold
    return filter_by(
        docs,
        text_col,
        lambda df, col_name: score_quality(df, model, col_name),
        meets_threshold,
    )


def save_quality_model(spark: SparkSession, model: ChainModel, path: str) -> None:
    """Write a model to a new JSON file."""
    weights = model.weights.tolist()
    transitions = model.transitions.tolist()
    content = {"features": FEATURES, "weights": weights, "transitions": transitions}
    filesystem.publish_text(spark, path, json.dumps(content))


def load_quality_model(spark: SparkSession, path: str) -> ChainModel:
    """Load a model saved by :func:`save_quality_model`."""
    content = json.loads(filesystem.read_text(spark, path))
    if tuple(content["features"]) != FEATURES:
        raise ValueError(f"The model was trained on other features: {path}")
    return ChainModel(np.array(content["weights"]), np.array(content["transitions"]))


def _bounded_sample(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    """Extract line features on executors and collect a labelled sample within the size limits."""

    def featurize_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        packed = to_binary_array(lines.features.ravel(), lines.offsets * len(FEATURES))
        return [np.diff(lines.offsets), packed]

    ranked = examples.withColumn("rank", F.xxhash64(F.lit(config.seed), "id", "text"))
    output_schema = "n_lines bigint, features binary"
    features_df = annotate(
        ranked, "text", output_schema, featurize_batch, keep=["rank", "label"]
    )
    features_df = stage(
        features_df.filter(F.col("n_lines").between(1, config.max_lines))
    )
    line_counts = features_df.select("rank", "n_lines").distinct().orderBy("rank")
    candidates = line_counts.limit(config.max_documents).toArrow()
    sampled_ranks = candidates["rank"].to_numpy()[
        np.cumsum(candidates["n_lines"].to_numpy()) <= config.max_lines
    ]
    in_sample = (
        F.col("rank") <= int(sampled_ranks[-1]) if len(sampled_ranks) else F.lit(False)
    )
    return features_df.filter(in_sample).distinct().toArrow().sort_by("rank")
