"""Synthetic minority oversampling (Chawla et al., 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.ml.matrix import continuous_features
from logmoat.ml.neighbours import find_nearest_neighbours
from logmoat.ml.sampling import SEED, draw, random_int_below, compute_minority_deficit
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import number_rows, top_n_per_group
from logmoat.scratch import materialize

NEIGHBOURS = 3


def generate_synthetic_rows(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    num_neighbours: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough minority-class rows to balance the classes, numbered by ``sample_no``.

    Each row is interpolated by a factor of ``mix`` between a random row (``base_id``) and one of
    its nearest neighbours (``neighbor_id``). Only ``features`` (default: all continuous features)
    are used for distances and interpolated; other columns are copied from the base row.
    """
    features = list(features or continuous_features(matrix))
    minority_label, minority_count, deficit = compute_minority_deficit(matrix)
    minority_rows = matrix.filter((F.col("y") == minority_label) & F.lit(deficit > 0))
    samples = matrix.sparkSession.range(1, deficit + 1).select(
        F.col("id").alias("sample_no"),
        random_int_below(max(minority_count, 1), seed, "smote base", "id").alias(
            "index"
        ),
        (F.shiftrightunsigned(draw(seed, "smote mix", "id"), 11) / 2.0**53).alias(
            "mix"
        ),
    )
    base_rows = join_lookup(
        samples, number_rows(minority_rows, ["request_id"], "index"), ["index"]
    )

    candidates = F.col("nearest")
    if minority_count > 1:
        excluding_self = F.filter(
            candidates, lambda other: other["request_id"] != F.col("request_id")
        )
        candidates = F.slice(excluding_self, 1, num_neighbours)
    neighbour_index = random_int_below(
        max(min(num_neighbours, minority_count - 1), 1),
        seed,
        "smote neighbour",
        "sample_no",
    )
    interpolated = {
        name: F.col(name) + F.col("mix") * (F.col(f"neighbour.{name}") - F.col(name))
        for name in features
    }
    return (
        join_lookup(
            base_rows,
            _find_neighbours_per_vector(minority_rows, features, num_neighbours + 1),
            features,
        )
        .withColumn("neighbour", F.get(candidates, neighbour_index.cast("int")))
        .withColumns(interpolated)
        .select(
            "sample_no",
            "y",
            F.col("request_id").alias("base_id"),
            F.col("neighbour.request_id").alias("neighbor_id"),
            "mix",
            *matrix.drop("request_id", "y").columns,
        )
    )


def _find_neighbours_per_vector(
    minority_rows: DataFrame, features: list[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest rows for each distinct feature vector.

    Attack tools send many identical requests. At most ``k`` rows with the same vector can be among
    any row's nearest neighbours, so the rest are excluded from the search.
    """
    points = materialize(
        top_n_per_group(
            minority_rows.select("request_id", *features), features, ["request_id"], k
        )
    )
    neighbour_ids = (
        find_nearest_neighbours(points, "request_id", features, k)
        .join(points.filter(F.col("place") == 1), "request_id")
        .select(*features, F.posexplode("nearest").alias("rank", "request_id"))
    )
    point_lookup = points.select(
        "request_id", F.struct("request_id", *features).alias("point")
    )
    nearest = F.sort_array(F.collect_list(F.struct("rank", "point")))["point"]
    return (
        neighbour_ids.join(point_lookup, "request_id")
        .groupBy(*features)
        .agg(nearest.alias("nearest"))
    )


def with_synthetic_rows(matrix: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Append the output of :func:`generate_synthetic_rows`, giving the new rows negative ids."""
    renumbered = synthetic.withColumn("request_id", -F.col("sample_no"))
    return matrix.unionByName(renumbered.select(*matrix.columns))


def smote(
    matrix: DataFrame, features: Sequence[str] | None = None, seed: int = SEED
) -> DataFrame:
    """Return a balanced training set of original and synthetic rows."""
    return with_synthetic_rows(
        matrix, generate_synthetic_rows(matrix, features, seed=seed)
    )
