"""Skew-safe operators match the results of a sequential pass over sorted data."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmoat.primitives import spacing
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import number_rows, with_preceding_aggregates
from logmoat.primitives.quantiles import exact_quantile
from logmoat.primitives.spacing import select_spaced_positions
from tests.comparison import assert_same_rows, get_physical_plan


def make_skewed_rows(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 100)
    return spark.range(num_rows, numPartitions=8).select("id", key.alias("key"))


def make_even_key_lookup(spark):
    return spark.range(0, 100, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("large", [False, True])
def test_lookup_matches_left_join_with_and_without_broadcast(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    df = make_skewed_rows(spark, 3_000)
    joined_df = join_lookup(
        df, make_even_key_lookup(spark), ["key"], candidates=F.col("id") >= 10
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) != large
    expected = [
        {
            "id": row_id,
            "key": key,
            "value": -key if row_id >= 10 and key in range(0, 100, 2) else None,
        }
        for row_id, key in df.collect()
    ]
    assert_same_rows(joined_df, expected)


def test_large_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    joined_df = join_lookup(
        make_skewed_rows(spark, 30_000), make_even_key_lookup(spark), ["key"]
    )
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "value = 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        <= 5_000
    )


def test_hot_keys_are_detected_from_lookup_row_counts(spark, as_if_large):
    lookup_df = make_even_key_lookup(spark).withColumn(
        "rows", F.when(F.col("key") == 0, 10_000).otherwise(200)
    )
    joined_df = join_lookup(
        make_skewed_rows(spark, 30_000), lookup_df, ["key"], row_count="rows"
    )
    assert joined_df.columns == ["key", "id", "value"]
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "value = 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        <= 5_000
    )


def test_rows_with_ids_are_distributed_from_single_input_partition(spark, as_if_large):
    df = make_skewed_rows(spark, 30_000).coalesce(1).withColumnRenamed("id", "row_id")
    joined_df = join_lookup(df, make_even_key_lookup(spark), ["key"])
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "value = 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        <= 2_500
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    numbered_df = number_rows(
        make_skewed_rows(spark, 1_000), ["key", F.desc("id")], "no"
    )
    sorted_rows = numbered_df.orderBy("key", F.desc("id")).collect()
    assert [row.no for row in sorted_rows] == list(range(1_000))
    assert number_rows(spark.range(0), ["id"], "no").count() == 0


def test_running_aggregates_carry_across_range_partitions(spark, as_if_large):
    df = make_skewed_rows(spark, 900).fillna(-1)
    marker = F.when(F.col("id") % 400 == 3, F.col("id"))
    result_df = with_preceding_aggregates(
        df, ["key"], ["id"], {"total": F.col("id")}, {"marker": marker}
    )
    expected = []
    rows = df.collect()
    for row_id, key in rows:
        preceding_ids = [
            other_id
            for other_id, other_key in rows
            if other_key == key and other_id < row_id
        ]
        last_marker = max(
            (other_id for other_id in preceding_ids if other_id % 400 == 3),
            default=None,
        )
        expected.append(
            {
                "id": row_id,
                "key": key,
                "total": sum(preceding_ids),
                "marker": last_marker,
            }
        )
    assert_same_rows(result_df, expected)


def test_exact_quantile_matches_numpy_interpolation(spark, as_if_large):
    rng = random.Random(1)
    values = [0.5] * 100 + [rng.random() for _ in range(203)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    for quantile in (0.5, 0.75):
        assert exact_quantile(df, "x", quantile) == pytest.approx(
            np.quantile(values, quantile)
        )
    assert exact_quantile(df.limit(0), "x", 0.5) is None


@pytest.mark.parametrize("fanout, max_shortcuts", [(64, 1_000), (4, 30)])
def test_spaced_positions_match_sequential_scan(
    spark, as_if_large, fanout, max_shortcuts
):
    rng = random.Random(2)
    steps = [rng.choice([0, 1, 1, 2, 3]) for _ in range(600)] + rng.choices(
        range(20), k=200
    )
    positions = list(accumulate(steps, initial=-500))
    expected = positions[:1]
    for position in positions:
        if position - expected[-1] >= 7:
            expected.append(position)
    positions_df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    )
    selected_df = select_spaced_positions(positions_df, 7, fanout, max_shortcuts)
    assert sorted(row.position for row in selected_df.collect()) == expected


def test_one_minute_burst_is_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    materialized_dfs = []
    materialize = spacing.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(spacing, "materialize", materialize_spy)
    burst_df = spark.range(7, 60_000_000, 300).toDF("position")
    selected_df = select_spaced_positions(burst_df, 5_000_000, block_rows=40_000)
    assert sorted(row.position for row in selected_df.collect()) == list(
        range(7, 60_000_000, 5_000_100)
    )
    blocks = (
        materialized_dfs[0]
        .groupBy("block", F.spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in blocks) <= 40_000
        and len({row.task for row in blocks}) > 2
    )
