"""Attack classifiers. All are trained with MLlib, except random forests on large training sets."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.ml.binned_forest import BinnedForest, fit_binned_forest
from logmoat.ml.matrix import feature_values
from logmoat.ml.sampling import SEED, class_weight
from logmoat.ml.training_set import TrainingSet
from logmoat.scratch import materialize

NUM_TREES = 100
FOREST_MAX_DEPTH = 16
BOOSTING_MAX_DEPTH = 6
LEARNING_RATE = 0.1

_VECTOR = "_features"
_SCALED = "_scaled"
_ROTATED = "_rotated"
_ROUNDING_TOLERANCE = 1e-12
_COLUMN_PARAMS = {"labelCol": "y", "weightCol": "weight"}
# Multiples of a power of two sum exactly, so tie-breaking between splits does not depend on the
# order in which executor results are merged.
_WEIGHT_STEP = 2**-16
# MLlib passes every row through every tree at each level. Above this row count that dominates
# training time, so the forest is fitted on pre-aggregated bin counts instead.
_MAX_UNAGGREGATED_ROWS = 200_000


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature list. Predicts ``constant`` if trained on a single class."""

    features: tuple[str, ...]
    model: PipelineModel | BinnedForest | None = None
    constant: float | None = None

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the attack probability as ``output``. Features are matched by name."""
        if self.model is None:
            return df.withColumn(output, F.lit(self.constant))
        if isinstance(self.model, BinnedForest):
            return self.model.score(df, output)
        predictions_df = self.model.transform(_with_feature_vector(df, self.features))
        return predictions_df.select(
            *df.columns, vector_to_array("_probability")[1].alias(output)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list to a new directory."""
        if isinstance(self.model, BinnedForest):
            self.model.save(spark, f"{path}/binned")
        elif self.model is not None:
            self.model.save(f"{path}/pipeline")
        metadata = {"features": self.features, "constant": self.constant}
        filesystem.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        model, constant = None, metadata["constant"]
        if filesystem.exists(spark, f"{path}/binned"):
            model = BinnedForest.load(spark, f"{path}/binned")
        elif constant is None:
            model = PipelineModel.load(f"{path}/pipeline")
        return cls(tuple(metadata["features"]), model, constant)


def fit_logistic(training: TrainingSet, seed: int = SEED) -> Classifier:
    """Fit logistic regression on standardised features with unit L2 penalty. ``seed`` is unused."""
    if len(training.class_sizes) < 2:
        return _build_constant_classifier(training)
    scaler = StandardScaler(inputCol=_VECTOR, outputCol=_SCALED, withMean=True)
    scaler_model = scaler.fit(_with_feature_vector(training.rows, training.features))
    scaled_df = scaler_model.transform(
        _materialize_examples(training.examples(), training)
    )
    pca_model = _fit_pca_rotation(scaled_df, len(training.features))
    # MLlib minimises the mean loss, so a penalty on the summed loss is divided by the row count.
    regression = LogisticRegression(
        featuresCol=_ROTATED,
        regParam=1 / sum(training.class_sizes.values()),
        standardization=False,
        maxIter=1_000,
        tol=1e-9,
        **_COLUMN_PARAMS,
    )
    return _build_classifier(
        training,
        scaler_model,
        pca_model,
        regression.fit(pca_model.transform(scaled_df)),
    )


def _fit_pca_rotation(scaled_df: DataFrame, num_components: int) -> Transformer:
    """Fit a PCA rotation onto the principal components with non-zero variance.

    The rotation changes neither the penalty nor the optimum. Without it, highly correlated features
    such as URL and query length would make the solver take several times as many iterations.
    """
    pca_model = PCA(k=num_components, inputCol=_SCALED, outputCol=_ROTATED).fit(
        scaled_df
    )
    rank = max(int(sum(pca_model.explainedVariance.toArray() > _ROUNDING_TOLERANCE)), 1)
    return pca_model if rank == num_components else _fit_pca_rotation(scaled_df, rank)


def fit_forest(
    training: TrainingSet, seed: int = SEED, balanced: bool = True
) -> Classifier:
    """Fit a random forest, training each tree on a bootstrap sample of all rows.

    If ``balanced``, rows are weighted so that both classes have the same total weight.
    """
    if len(training.class_sizes) < 2:
        return _build_constant_classifier(training)
    num_rows = sum(training.class_sizes.values())
    if num_rows > _MAX_UNAGGREGATED_ROWS:
        class_weights = [
            num_rows / (2 * training.class_sizes[y]) if balanced else 1.0
            for y in (0, 1)
        ]
        binned_forest = fit_binned_forest(
            training, class_weights, NUM_TREES, FOREST_MAX_DEPTH, seed
        )
        return Classifier(training.features, binned_forest)
    weight = F.col("weight") * (class_weight(training.class_sizes) if balanced else 1)
    examples_df = _materialize_examples(training.single_rows(), training).withColumn(
        "weight", F.rint(weight / _WEIGHT_STEP) * _WEIGHT_STEP
    )
    forest = RandomForestClassifier(
        featuresCol=_VECTOR,
        numTrees=NUM_TREES,
        maxDepth=FOREST_MAX_DEPTH,
        # Avoid sending all trees to the tasks and traversing them from the root at every level.
        cacheNodeIds=True,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    return _build_classifier(training, forest.fit(examples_df))


def fit_boosted(training: TrainingSet, seed: int = SEED) -> Classifier:
    """Fit gradient-boosted trees with log-loss."""
    if len(training.class_sizes) < 2:
        return _build_constant_classifier(training)
    gbt = GBTClassifier(
        featuresCol=_VECTOR,
        maxIter=NUM_TREES,
        maxDepth=BOOSTING_MAX_DEPTH,
        stepSize=LEARNING_RATE,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    return _build_classifier(
        training, gbt.fit(_materialize_examples(training.examples(), training))
    )


def _build_constant_classifier(training: TrainingSet) -> Classifier:
    return Classifier(
        training.features, constant=float(max(training.class_sizes, default=0))
    )


def _build_classifier(training: TrainingSet, *stages: Transformer) -> Classifier:
    model = stages[-1]
    model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
    if getattr(model, "hasSummary", False):
        # Clear the training summary: it captures the SparkSession in every scoring task's closure,
        # and a session that has ever used an Observation cannot be serialised.
        model._java_obj.setSummary(training.rows.sparkSession._jvm.scala.Option.empty())
    return Classifier(training.features, PipelineModel(list(stages)))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _VECTOR, array_to_vector(F.array(*feature_values(df, features)))
    )


def _materialize_examples(examples_df: DataFrame, training: TrainingSet) -> DataFrame:
    return materialize(
        _with_feature_vector(examples_df, training.features).select(
            _VECTOR, "y", "weight"
        )
    )
