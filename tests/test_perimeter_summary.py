"""Tests for the external client summary: shuffle size and exact results at any request volume."""

from logmoat.plans.traffic import perimeter_client_summary
from tests.builders import at
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    capture_shuffles,
    run_reference_sql,
)


def make_requests(request_count, client_count, network="198.18.1"):
    """Build synthetic requests, each with a distinct URL."""
    return [
        {"ip": f"{network}.{i % client_count}", "ts": at(i), "url": f"/page/{i}"}
        for i in range(request_count)
    ]


def test_shuffles_low_volume_clients_once_and_preaggregates_hot_keys(spark, tables):
    low_volume = make_requests(3_000, 100)
    high_volume = make_requests(50, 1, "198.18.0") * 80
    data_dir = tables(web_requests=[*low_volume, *high_volume])
    with capture_shuffles(spark) as shuffles:
        summary = collect_rows(perimeter_client_summary(spark, data_dir))
    assert_same_rows(summary, run_reference_sql("perimeter_client_summary", data_dir))
    # The high-volume client's duplicate rows are aggregated before the shuffle.
    assert (
        len(low_volume)
        <= sum(shuffle.rows for shuffle in shuffles)
        < 1.2 * len(low_volume)
    )


def test_summary_handles_duplicates_and_nulls(spark, tables):
    # Synthetic rows, each logged twice.
    rows = [
        {"ip": None},
        {"ip": "198.18.0.1", "url": None, "ts": None},
        *make_requests(2, 1),
    ] * 2
    summary = collect_rows(perimeter_client_summary(spark, tables(web_requests=rows)))
    assert {row["ip"]: (row["requests"], row["unique_paths"]) for row in summary} == {
        None: (1, 1),
        "198.18.0.1": (1, 0),
        "198.18.1.0": (2, 2),
    }
