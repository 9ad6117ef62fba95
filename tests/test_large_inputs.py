"""Test that plans avoid redundant reads and computation, and large-input code paths are exact."""

import re

import pytest

from logmoat.operators.labelling import is_attack
from logmoat.plans.catalog import named_queries
from logmoat.plans.requests import load_labelled_archive
from tests.comparison import (
    assert_same_rows,
    capture_parquet_scans,
    get_physical_plan,
    run_reference_sql,
)


@pytest.mark.parametrize(
    "name",
    [
        "client_window_features",
        "connection_owners",
        "endpoint_rule_hits",
        "ground_truth_labels",
        "perimeter_client_summary",
        "upload_reject_report",
    ],
)
def test_results_match_reference_without_broadcast_joins(
    spark, awkward_dir, as_if_large, name
):
    result = named_queries()[name](spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian", get_physical_plan(result))
    assert_same_rows(result, run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize(
    "name, most",
    [
        ("request_labels", 2),
        ("label_quality_metrics", 3),
        ("upload_top_attackers", 5),
        ("endpoint_rule_hits", 2),
        ("endpoint_event_scores", 3),
    ],
)
def test_large_lookups_do_not_recompute_their_input(
    spark, awkward_dir, as_if_large, name, most
):
    with capture_parquet_scans(spark) as scans:
        assert_same_rows(
            named_queries()[name](spark, awkward_dir),
            run_reference_sql(name, awkward_dir),
        )
    assert 0 < sum("attacker_ip" not in scan.description for scan in scans) <= most


@pytest.mark.parametrize(
    "name, columns",
    [
        ("url_shape_features", "request_id:bigint,url:string"),
        ("signature_labels", "request_id:bigint,url:string,ua:string"),
        ("geo_enrichment", "request_id:bigint,ip:string"),
        ("parse_success_report", "log_file:string,line:string"),
    ],
)
def test_plans_prune_columns_and_avoid_python_udfs(spark, awkward_dir, name, columns):
    plan = get_physical_plan(named_queries()[name](spark, awkward_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]
    assert "EvalPython" not in plan


def test_label_filter_does_not_reevaluate_signatures(spark, awkward_dir):
    labelled = load_labelled_archive(spark, awkward_dir)
    assert get_physical_plan(labelled.filter(is_attack())).count(
        "RLIKE"
    ) == get_physical_plan(labelled).count("RLIKE")


def test_snapshot_comparison_prunes_nested_columns_and_avoids_broadcast(
    spark, awkward_dir
):
    plan = get_physical_plan(
        named_queries()["new_process_detection"](spark, awkward_dir)
    )
    assert "processes:array<struct<pid:bigint,create_time:double>>" in plan
    assert "BroadcastHashJoin" not in plan.split("Window")[0]
