"""The set of models that is trained, stored and applied together."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.ml.classifiers import Classifier, fit_boosted, fit_forest, fit_logistic
from logmoat.ml.isolation import IsolationForest, fit_isolation
from logmoat.ml.matrix import MODEL_FEATURES
from logmoat.ml.metrics import DECISION_THRESHOLD, evaluate_scores
from logmoat.ml.sampling import SEED
from logmoat.ml.training_set import TrainingSet
from logmoat.primitives.lookup import derive_per_distinct_key
from logmoat.session import resolve_future, run_concurrently

BUNDLE_VERSION = "1.0"
LOGISTIC = "logistic"
FOREST = "forest"
BOOSTED = "boosted"
ISOLATION = "isolation"
TRAINERS = {
    LOGISTIC: fit_logistic,
    FOREST: fit_forest,
    BOOSTED: fit_boosted,
    ISOLATION: fit_isolation,
}
ALL_MODELS = tuple(TRAINERS)
CLASSIFIERS = (LOGISTIC, FOREST, BOOSTED)
# The models whose outputs go into the threat score.
SCORING_MODELS = (FOREST, ISOLATION)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Bundle:
    """Fitted models keyed by name, with their shared feature list and training timestamp."""

    models: Mapping[str, Classifier | IsolationForest]
    features: tuple[str, ...]
    trained_at: str
    version: str = BUNDLE_VERSION

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each model's probability or isolation score, in a column named after the model."""
        for name, model in self.models.items():
            rows = model.score(rows, name)
        return rows

    def predict_matrix(self, matrix: DataFrame) -> DataFrame:
        """Run :meth:`predict` on a materialized feature matrix; see :func:`score_stored`."""
        return score_stored(matrix, self.models.values(), self.features, self.predict)

    def evaluate(
        self, predictions_df: DataFrame, row_count: str | None = None
    ) -> DataFrame:
        """Return one row of metrics per ``model``, given labelled output from :meth:`predict`."""
        thresholds = {
            name: None if name == ISOLATION else DECISION_THRESHOLD
            for name in self.models
        }
        return evaluate_scores(predictions_df, thresholds, row_count).withColumnRenamed(
            "detector", "model"
        )


# A Future lets a job start while the bundle is still training and block only at the scoring step.
ScoringBundle = Bundle | Future[Bundle] | None


def score_stored(
    rows: DataFrame,
    models: Iterable[Classifier | IsolationForest],
    features: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``score``, which runs ``models``, to materialized rows with duplicate feature vectors.

    MLlib scores row by row, so feature vectors are deduplicated first and the scores joined back.
    The other models deduplicate within each batch, which avoids the shuffle for that join.
    In both cases, the feature columns come first in the result.
    """
    classifiers = [model for model in models if isinstance(model, Classifier)]
    if any(isinstance(classifier.model, PipelineModel) for classifier in classifiers):
        return derive_per_distinct_key(rows, features, score)
    scored_df = score(rows)
    return scored_df.select(*features, *scored_df.drop(*features).columns)


def train_bundle(
    training_df: DataFrame,
    names: Sequence[str] = ALL_MODELS,
    features: Sequence[str] = MODEL_FEATURES,
    seed: int = SEED,
) -> Bundle:
    """Fit the named models concurrently."""
    training_set = TrainingSet.of(training_df, features)
    fit_tasks = {name: partial(TRAINERS[name], training_set, seed) for name in names}
    models = run_concurrently(training_df.sparkSession, fit_tasks)
    return Bundle(models, tuple(features), datetime.now(UTC).isoformat())


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str | None:
    """Save a bundle to ``path``. If one already exists, back it up and return the backup path.

    The new bundle is fully staged before anything is moved, and backups are never overwritten.
    """
    path = str(path).rstrip("/")
    path_exists = filesystem.exists(spark, path)
    if path_exists and not filesystem.exists(spark, f"{path}/bundle.json"):
        raise FileExistsError(f"{path} exists and is not a model bundle")
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    save_tasks = {
        name: partial(m.save, spark, f"{staging_path}/{name}")
        for name, m in bundle.models.items()
    }
    run_concurrently(spark, save_tasks)
    metadata = vars(bundle) | {"models": list(bundle.models)}
    filesystem.write_text(
        spark, f"{staging_path}/bundle.json", json.dumps(metadata, indent=2)
    )

    backup_path = None
    if path_exists:
        backup_path = f"{path}.backup-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        filesystem.rename(spark, path, backup_path)
    filesystem.rename(spark, staging_path, path)
    return backup_path


def load_bundle(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> Bundle:
    """Load a saved bundle, optionally restricted to the models in ``names``."""
    metadata = json.loads(filesystem.read_text(spark, f"{path}/bundle.json"))
    load_tasks = {
        name: partial(
            IsolationForest.load if name == ISOLATION else Classifier.load,
            spark,
            f"{path}/{name}",
        )
        for name in names or metadata["models"]
    }
    return Bundle(
        run_concurrently(spark, load_tasks),
        tuple(metadata["features"]),
        metadata["trained_at"],
        metadata["version"],
    )


def load_scoring_bundle(spark: SparkSession, path: str | None) -> Bundle | None:
    """Load the scoring models from ``path``, or return None if there is no bundle."""
    if path is not None and filesystem.exists(spark, f"{path}/bundle.json"):
        return load_bundle(spark, path, SCORING_MODELS)
    if path is not None:
        logger.warning("No model bundle at %s; scoring by rules alone", path)
    return None


def anomaly_signal(isolation_score: Column) -> Column:
    """Convert the isolation score to the scale that the threat score expects."""
    return F.least(isolation_score + 0.5, F.lit(1.0))


def with_model_outputs(rows: DataFrame, bundle: ScoringBundle) -> DataFrame:
    """Add ``ml_prob`` and ``anomaly`` to rows with request features; both 0 without a bundle."""
    bundle = resolve_future(bundle)
    if bundle is None:
        return rows.withColumns({"ml_prob": F.lit(0.0), "anomaly": F.lit(0.0)})
    scored_df = bundle.models[ISOLATION].score(
        bundle.models[FOREST].score(rows, "ml_prob"), "anomaly"
    )
    return scored_df.withColumn("anomaly", anomaly_signal(F.col("anomaly")))
