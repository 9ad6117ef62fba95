"""Training data, deduplicated once and shared by all models fitted on it."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.ml.matrix import MODEL_FEATURES, feature_values
from logmoat.scratch import materialize

# Every partition adds its own split statistics to each training pass, so partition size scales
# along with partition count: 5 partitions for 100,000 examples, 500 for a billion.
_EXAMPLES_PER_PARTITION = 4_000
_COPIES_PER_CHUNK = 4_000


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows`` and their ``distinct`` combinations of features and ``y``, with counts.

    Request features have low cardinality, so iterative training can run over a table that grows
    far more slowly than the log.
    """

    rows: DataFrame
    features: tuple[str, ...]
    class_sizes: Mapping[int, int]
    distinct: DataFrame
    distinct_count: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "TrainingSet":
        """Build a training set by counting rows per feature vector and label in one pass."""
        distinct = materialize(df.groupBy(*feature_values(df, features), "y").count())
        aggregates = F.sum("count").alias("rows"), F.count("*").alias("distinct")
        class_stats = sorted(distinct.groupBy("y").agg(*aggregates).collect())
        class_sizes = {row.y: row.rows for row in class_stats}
        return cls(
            df,
            tuple(features),
            class_sizes,
            distinct,
            sum(row.distinct for row in class_stats),
        )

    def examples(self) -> DataFrame:
        """Return distinct rows with their count as ``weight``, which preserves the total loss.

        Rows are partitioned and sorted by value only. MLlib samples by partition and position, so
        this makes its sampling independent of the input's order and partitioning.
        """
        partitioned = self._arranged(self.distinct, self.distinct_count)
        return partitioned.select(
            *self.features, "y", F.col("count").cast("double").alias("weight")
        )

    def single_rows(self) -> DataFrame:
        """Return every training row with a ``weight`` of 1, for models that resample rows.

        Rows are partitioned and sorted as in :meth:`examples`. Frequent rows are split into counted
        chunks that spread across partitions and are exploded only after the shuffle.
        """
        row_count = sum(self.class_sizes.values())
        chunk_size = max(_COPIES_PER_CHUNK, math.isqrt(row_count))
        remaining_counts = F.sequence("count", F.lit(1), F.lit(-chunk_size))
        chunks = self.distinct.withColumn("count", F.explode(remaining_counts))
        unit_weights = F.array_repeat(
            F.lit(1.0), F.least("count", F.lit(chunk_size)).cast("int")
        )
        return self._arranged(chunks, row_count, "count").select(
            *self.features, "y", F.explode(unit_weights).alias("weight")
        )

    def _arranged(
        self, df: DataFrame, num_examples: int, *tie_breakers: str
    ) -> DataFrame:
        keys = [*self.features, "y", *tie_breakers]
        num_partitions = math.ceil(math.sqrt(num_examples / _EXAMPLES_PER_PARTITION))
        return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
