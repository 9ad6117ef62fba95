"""Jobs that export training data, train models and evaluate them."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.ml import sampling
from logmoat.ml.bundle import (
    CLASSIFIERS,
    FOREST,
    load_bundle,
    save_bundle,
    score_stored,
    train_bundle,
)
from logmoat.ml.catalogue import feature_catalogue
from logmoat.ml.classifiers import Classifier, fit_forest
from logmoat.ml.matrix import (
    CONTINUOUS_FEATURES,
    captures_to_requests,
    build_feature_matrix,
)
from logmoat.ml.metrics import (
    DECISION_THRESHOLD,
    METRICS,
    compute_class_weighted_metrics,
    evaluate_scores,
)
from logmoat.ml.sampling import SEED, get_held_out_rows, get_training_rows, with_split
from logmoat.ml.smote import smote
from logmoat.ml.training_set import TrainingSet
from logmoat.operators.labelling import is_attack
from logmoat.operators.request_features import FLAG_FEATURES, SHAPE_FEATURES
from logmoat.primitives.ordering import top_n_per_group
from logmoat.scratch import stage
from logmoat.session import resolve_future, in_background, run_concurrently
from logmoat.sinks.files import write_csv, write_parquet

QUICK_FIT_ROWS = 50_000
TUNING_TEST_SHARE = 0.2
RESAMPLERS = {
    "under": sampling.undersample,
    "over": sampling.oversample,
    "smote": smote,
}

_NUM_EXAMPLES = 3


def export_matrix(matrix: DataFrame, output_path: str) -> DataFrame:
    """Write the feature matrix and the feature catalogue, and return the matrix."""
    spark = matrix.sparkSession
    writes = {
        "matrix": partial(write_parquet, matrix, f"{output_path}/matrix"),
        "catalogue": partial(
            write_csv, feature_catalogue(spark).coalesce(1), f"{output_path}/catalogue"
        ),
    }
    return run_concurrently(spark, writes)["matrix"]


def train_suite(
    matrix: DataFrame,
    bundle_path: str,
    metrics_path: str,
    quick: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train and save all four models; write and return their metrics on held-out rows.

    Metrics are computed from the reloaded bundle. ``quick`` fits on a uniform sample of at most
    :data:`QUICK_FIT_ROWS` training rows. Held-out rows are deduplicated while the models train, so
    each distinct row is scored once and weighted by its count.
    """
    spark = matrix.sparkSession
    split = with_split(matrix, seed=seed)
    training = get_training_rows(split)
    if quick:
        training = sampling.uniform_sample(training, QUICK_FIT_ROWS, seed)
    with in_background(
        spark, partial(TrainingSet.of, get_held_out_rows(split))
    ) as held_out:
        save_bundle(spark, train_bundle(training, seed=seed), bundle_path)

    bundle = load_bundle(spark, bundle_path)
    metrics = bundle.evaluate(
        bundle.predict(held_out.result().distinct), "count"
    ).select(
        "model",
        F.lit(training.count()).cast("bigint").alias("train_rows"),
        "test_rows",
        *[F.round(metric, 4).alias(metric) for metric in METRICS],
    )
    return write_csv(metrics.repartition(1).sortWithinPartitions("model"), metrics_path)


def fine_tune(
    captures: DataFrame, request_matrix: DataFrame, bundle_path: str, seed: int = SEED
) -> DataFrame:
    """Retrain the bundle on parsed captures plus an equal-sized sample of archive requests.

    An existing bundle is kept as a backup. Returns the forest's metrics on each corpus's held-out
    rows.
    """
    spark = captures.sparkSession
    matrices = {
        "captures": stage(build_feature_matrix(captures_to_requests(captures))),
        "requests": request_matrix,
    }
    splits = {
        name: with_split(df, TUNING_TEST_SHARE, seed) for name, df in matrices.items()
    }
    training = {name: get_training_rows(split) for name, split in splits.items()}
    training["requests"] = sampling.uniform_sample(
        training["requests"], training["captures"].count(), seed
    )
    bundle = train_bundle(
        training["captures"].unionByName(training["requests"]), seed=seed
    )
    save_bundle(spark, bundle, bundle_path)

    def evaluate(corpus: str) -> DataFrame:
        predicted = _score_held_out(bundle.models[FOREST], splits[corpus], corpus)
        return evaluate_scores(predicted, {corpus: DECISION_THRESHOLD}).select(
            F.col("detector").alias("corpus"),
            F.lit(training[corpus].count()).cast("bigint").alias("train_rows"),
            "test_rows",
            *METRICS,
        )

    results = run_concurrently(
        spark, {corpus: partial(evaluate, corpus) for corpus in matrices}
    )
    return results["captures"].unionByName(results["requests"])


def evaluate_on_captures(
    captures: DataFrame, bundle_path: str | Future[str], examples_path: str
) -> DataFrame:
    """Evaluate the saved classifiers on another site's parsed captures and return their metrics.

    Also writes a few of the forest's true positives and false negatives as CSV. The bundle may
    still be training: it is not needed until the captures' features have been staged.
    """
    id_columns = ("capture_id", "request_no", "method", "decoded_url")
    target = is_attack().cast("int").alias("y")
    features = stage(
        captures_to_requests(captures).select(
            *id_columns, "status", *SHAPE_FEATURES, *FLAG_FEATURES, target
        )
    )
    bundle = load_bundle(
        captures.sparkSession, resolve_future(bundle_path), CLASSIFIERS
    )
    output_columns = (*id_columns, *CLASSIFIERS)
    predicted = stage(bundle.predict(features).select(*output_columns, "y"))
    outcome = F.when(F.col(FOREST) > DECISION_THRESHOLD, "caught").otherwise("missed")
    attacks = predicted.filter(F.col("y") == 1).select(
        outcome.alias("outcome"), *output_columns
    )
    examples = top_n_per_group(
        attacks, ["outcome"], ["capture_id", "request_no"], _NUM_EXAMPLES
    )
    write_csv(examples.repartition(1), examples_path)
    return bundle.evaluate(predicted)


@dataclass(frozen=True)
class _BalancingTrial:
    training: DataFrame
    figures: dict[str, float]


def compare_balancing(
    matrix: DataFrame, output_path: str, seed: int = SEED
) -> DataFrame:
    """Train a forest with each class-balancing method and evaluate all on the same test set.

    The best method's training set is written as Parquet, with ``y`` renamed to ``target_label``.
    """
    spark = matrix.sparkSession
    split = with_split(
        matrix.select("request_id", *CONTINUOUS_FEATURES, "y"), seed=seed
    )
    methods = {
        "none": lambda df: df,
        **{name: partial(resample, seed=seed) for name, resample in RESAMPLERS.items()},
        "class_weight": sampling.with_class_weights,
    }

    def run_trial(balance: Callable[[DataFrame], DataFrame]) -> _BalancingTrial:
        train_df = balance(get_training_rows(split)).drop(
            "class_rows", "class_share_pct"
        )
        training = TrainingSet.of(train_df, CONTINUOUS_FEATURES)
        forest = fit_forest(training, seed, balanced="weight" in train_df.columns)
        metrics = compute_class_weighted_metrics(
            _score_held_out(forest, split, FOREST), FOREST
        ).first()
        num_samples = sum(training.class_sizes.values())
        return _BalancingTrial(
            train_df, {"train_samples": num_samples, **metrics.asDict()}
        )

    trials = run_concurrently(
        spark, {name: partial(run_trial, fn) for name, fn in methods.items()}
    )
    best = max(trials, key=lambda name: trials[name].figures["f1_weighted"])
    write_parquet(
        trials[best].training.withColumnRenamed("y", "target_label"), output_path
    )

    scores = ("precision_weighted", "recall_weighted", "f1_weighted")
    comparison = spark.createDataFrame(
        [
            {"method": name, **t.figures, "is_best": name == best}
            for name, t in trials.items()
        ],
        "method string, train_samples bigint, test_samples bigint, "
        f"{', '.join(f'{score} double' for score in scores)}, is_best boolean",
    )
    return comparison.withColumns({score: F.round(score, 4) for score in scores})


def _score_held_out(model: Classifier, split: DataFrame, output: str) -> DataFrame:
    score = partial(model.score, output=output)
    return score_stored(get_held_out_rows(split), [model], model.features, score)
