"""Low-volume clients are shuffled once, hot clients stay distributed, and both paths agree."""

import re

import pytest
from pyspark.sql import functions as F

from logmoat.operators import client_windows
from logmoat.operators.client_windows import WINDOW_FEATURES, with_window_features
from logmoat.primitives.lookup import may_be_hot
from tests.builders import at
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    capture_shuffles,
)

QUIET_ROWS, BUSY_ROWS = 6_000, 4_000


def traffic(spark, num_hot_rows=0):
    """Generate synthetic requests for 200 low-volume clients and an optional hot client."""
    return spark.range(QUIET_ROWS + num_hot_rows, numPartitions=2).selectExpr(
        "id AS request_id",
        f"if(id < {QUIET_ROWS}, concat('198.18.1.', id % 200), '198.18.0.1') AS ip",
        "timestamp_seconds(id div 3) AS ts",
        "if(id % 7 = 0, 404, 200) AS status",
        "concat('/page/', id % 997) AS path",
    )


@pytest.mark.parametrize(
    "buckets, marked", [(2**16, BUSY_ROWS), (1, QUIET_ROWS + BUSY_ROWS)]
)
def test_hot_client_is_detected_despite_bucket_collisions(
    spark, monkeypatch, buckets, marked
):
    monkeypatch.setattr("logmoat.primitives.lookup._KEY_BUCKETS", buckets)
    requests_df = traffic(spark, BUSY_ROWS)
    assert requests_df.filter(may_be_hot(requests_df, ["ip"])).count() == marked


def test_window_features_shuffle_low_volume_clients_once(spark):
    with capture_shuffles(spark) as shuffles:
        assert len(collect_rows(with_window_features(traffic(spark)))) == QUIET_ROWS
    assert QUIET_ROWS <= sum(shuffle.rows for shuffle in shuffles) < 1.1 * QUIET_ROWS


def test_low_volume_clients_are_sorted_once_by_time_and_once_by_path(spark):
    features_df = client_windows._compute_features_per_client(
        traffic(spark), "request_id", 300, WINDOW_FEATURES
    )
    assert len(re.findall(r"\(\d+\) Sort", get_physical_plan(features_df))) == 2


def test_per_client_and_per_timestamp_windows_match_on_edge_cases(spark):
    # Synthetic rows with duplicate IDs, tied timestamps, and a null in every column.
    edge_case_rows = [
        (1, "198.18.2.1", at(0), None, None),
        *[(2, "198.18.2.1", at(400), 404, "/a")] * 2,
        (3, "198.18.2.1", at(400), 403, None),
        (None, "198.18.2.1", at(400), 200, "/b"),
        (4, "198.18.2.1", at(700), 200, ""),
        (5, "198.18.2.1", at(90_000.5), 200, "/a"),
        (6, "198.18.2.1", None, 200, "/a"),
        (7, None, at(400), 200, "/a"),
    ]
    schema = "request_id bigint, ip string, ts timestamp, status int, path string"
    requests_df = traffic(spark, BUSY_ROWS).union(
        spark.createDataFrame(edge_case_rows, schema)
    )
    requests_df = requests_df.withColumn("gap", F.lit("kept"))
    expected_df = with_window_features(requests_df, history=requests_df)
    actual_df = with_window_features(requests_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert with_window_features(requests_df.limit(0)).count() == 0
