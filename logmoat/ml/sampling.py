"""Train/test splits and resampling with exact sizes.

Random values are hashes of the seed and the row id, so they are independent of row order and
partitioning, and deterministic across task retries. These functions scan their input several
times, so pass them a materialized DataFrame.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import any_of, first_matching_case
from logmoat.ml.matrix import class_sizes
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import number_rows

SEED = 42
TEST_FRACTION = 0.25
TRAIN, TEST = "train", "test"

# Each histogram pass resolves about eleven more leading bits of the cutoff.
_HISTOGRAM_BIT_SHIFTS = (53, 42, 31, 20, 10, 0)


def draw(seed: int, salt: str, id_column: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct bigint ids never collide."""
    return F.xxhash64(F.lit(seed), F.lit(salt), id_column)


def random_int_below(
    limit: int | Column, seed: int, salt: str, id_column: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``limit - 1``."""
    return F.pmod(draw(seed, salt, id_column), F.lit(limit))


def stratified_sample_condition(
    df: DataFrame, row_hash: Column, stratum: Column, sample_sizes: Mapping[int, int]
) -> Column:
    """Build a filter matching exactly the ``sample_sizes[s]`` lowest hashes of each stratum ``s``.

    Ranking a class would sort most of the table. Instead a few small histograms narrow down each
    stratum's cutoff, and the result is a plain comparison that needs no shuffle.
    """
    cutoffs = {}
    search_ranges = {
        key: (-(2**63), 2**63 - 1, size) for key, size in sample_sizes.items() if size
    }
    for shift in _HISTOGRAM_BIT_SHIFTS:
        if not search_ranges:
            break
        in_search_range = any_of(
            (stratum == key) & row_hash.between(low, high)
            for key, (low, high, _) in search_ranges.items()
        )
        histogram_df = (
            df.filter(in_search_range)
            .groupBy(stratum, F.shiftright(row_hash, shift))
            .count()
        )
        remaining = {key: size for key, (_, _, size) in search_ranges.items()}
        search_ranges = {}
        for key, prefix, count in sorted(histogram_df.collect()):
            if 0 < remaining[key] <= count:
                cutoffs[key] = ((prefix + 1) << shift) - 1
                if remaining[key] < count:
                    search_ranges[key] = (prefix << shift, cutoffs[key], remaining[key])
            remaining[key] -= count
    return any_of(
        (stratum == key) & (row_hash <= cutoff) for key, cutoff in cutoffs.items()
    )


def _uniform_sample_condition(
    df: DataFrame, row_hash: Column, sample_size: int
) -> Column:
    return stratified_sample_condition(df, row_hash, F.lit(True), {True: sample_size})


def uniform_sample(matrix: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    if matrix.count() <= size:
        return matrix
    return matrix.filter(
        _uniform_sample_condition(matrix, draw(seed, "sample", "request_id"), size)
    )


def with_split(
    matrix: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_share`` of each class, rounded half up, else ``train``.

    A class with one row cannot appear in both sets. In that case the split is not stratified, and
    the test size is rounded up.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must be between 0 and 1")
    class_counts = class_sizes(matrix)
    fraction = Fraction(str(test_share))
    row_hash = draw(seed, "split", "request_id")
    if 1 in class_counts.values():
        is_test = _uniform_sample_condition(
            matrix, row_hash, math.ceil(sum(class_counts.values()) * fraction)
        )
    else:
        test_sizes = {
            y: math.floor(size * fraction + Fraction(1, 2))
            for y, size in class_counts.items()
        }
        is_test = stratified_sample_condition(matrix, row_hash, F.col("y"), test_sizes)
    return matrix.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def get_training_rows(split_matrix: DataFrame) -> DataFrame:
    """Return the training set from the output of :func:`with_split`."""
    return split_matrix.filter(F.col("split") == TRAIN).drop("split")


def get_held_out_rows(split_matrix: DataFrame) -> DataFrame:
    """Return the test set from the output of :func:`with_split`."""
    return split_matrix.filter(F.col("split") == TEST).drop("split")


def _class_size(class_counts: Mapping[int, int]) -> Column:
    return first_matching_case(
        [(F.col("y") == y, size) for y, size in class_counts.items()], None
    ).cast("bigint")


def class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return the row weight that gives every class the same total weight."""
    return sum(class_counts.values()) / (_class_size(class_counts) * len(class_counts))


def with_class_weights(matrix: DataFrame) -> DataFrame:
    """Add ``class_rows``, ``class_share_pct`` and the class-balancing ``weight``."""
    class_counts = class_sizes(matrix)
    return matrix.withColumns(
        {
            "class_rows": _class_size(class_counts),
            "class_share_pct": _class_size(class_counts)
            * 100
            / sum(class_counts.values()),
            "weight": class_weight(class_counts),
        }
    )


def with_kept(matrix: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``kept`` flag that undersamples each class to the size of the minority class."""
    class_counts = class_sizes(matrix)
    sample_sizes = dict.fromkeys(class_counts, min(class_counts.values(), default=0))
    row_hash = draw(seed, "undersample", "request_id")
    return matrix.withColumn(
        "kept", stratified_sample_condition(matrix, row_hash, F.col("y"), sample_sizes)
    )


def get_sampled_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged by :func:`with_kept`."""
    return flagged_df.filter("kept").drop("kept")


def undersample(matrix: DataFrame, seed: int = SEED) -> DataFrame:
    """Balance the classes by undersampling the majority class to the minority class size."""
    return get_sampled_rows(with_kept(matrix, seed))


def compute_minority_deficit(matrix: DataFrame) -> tuple[int, int, int]:
    """Return the minority label, its row count, and the rows needed to match the majority class."""
    class_counts = class_sizes(matrix) or {0: 0}
    minority = min(class_counts, key=class_counts.get)
    return (
        minority,
        class_counts[minority],
        max(class_counts.values()) - class_counts[minority],
    )


def oversample(matrix: DataFrame, seed: int = SEED) -> DataFrame:
    """Balance the classes by appending minority rows sampled with replacement.

    Sampled indices are joined to their rows, so even duplicating one row uses all executors.
    """
    minority, minority_size, deficit = compute_minority_deficit(matrix)
    if not deficit:
        return matrix
    minority_df = number_rows(
        matrix.filter(F.col("y") == minority), ["request_id"], "index"
    )
    sampled_index = random_int_below(minority_size, seed, "oversample", "id").alias(
        "index"
    )
    indices_df = matrix.sparkSession.range(deficit).select(sampled_index)
    return matrix.unionByName(
        join_lookup(indices_df, minority_df, ["index"]).drop("index")
    )
