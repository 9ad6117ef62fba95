"""Tests for the table store and file writers."""

import json

import pytest
from pyspark.sql import functions as F

from logmoat import scratch
from logmoat.sinks import store as store_module
from logmoat.sinks.files import overwrite_daily_table, write_csv, write_json
from logmoat.sinks.store import Store, Table, around, onwards, build_replacement_changes
from tests.builders import at
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

KEYED_TABLE = Table("state", "id bigint, value string", keys=("id",))
APPEND_ONLY_TABLE = Table("journal", "id bigint, value string")


def rows(spark, value, *ids):
    ids_df = spark.range(1).select(F.explode(F.lit(list(ids))).alias("id"))
    return ids_df.withColumn("value", F.lit(value))


def test_later_commits_upsert_and_delete_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(KEYED_TABLE).collect() == []
    store.commit({KEYED_TABLE: rows(spark, "old", 1, 2, 3)})
    store.commit(
        {
            KEYED_TABLE: build_replacement_changes(
                KEYED_TABLE, rows(spark, "old", 2, 3), rows(spark, "new", 3, 4)
            )
        }
    )
    assert dict(Store(spark, tmp_path).read(KEYED_TABLE).collect()) == {
        1: "old",
        3: "new",
        4: "new",
    }


def test_read_returns_latest_version_of_matching_keys(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit({KEYED_TABLE: rows(spark, "old", 1, 2, 3, 4)})
    store.commit(
        {
            KEYED_TABLE: build_replacement_changes(
                KEYED_TABLE, rows(spark, "old", 2), rows(spark, "new", 3, 4)
            )
        }
    )
    assert dict(store.read(KEYED_TABLE, matching=spark.range(4)).collect()) == {
        1: "old",
        3: "new",
    }


def test_time_range_read_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    def make_events(*seconds):
        return spark.createDataFrame(
            [(s, at(s)) for s in seconds], "second int, ts timestamp"
        )

    table = Table("log", "second int, ts timestamp", time_column="ts")
    store = Store(spark, tmp_path)
    store.commit({table: make_events(-61, -60, 60, 61, 200_000)})
    around_df, onwards_df = (
        store.read(table, period(make_events(0), 60)) for period in (around, onwards)
    )
    assert sorted(row.second for row in around_df.collect()) == [-60, 60]
    assert sorted(row.second for row in onwards_df.collect()) == [-60, 60, 61, 200_000]
    assert "unix_date(day" in get_physical_plan(
        around_df
    ) and "LessThanOrEqual(ts" in get_physical_plan(around_df)
    assert store.read(table, around(make_events())).isEmpty()


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    Store(spark, tmp_path).commit({APPEND_ONLY_TABLE: rows(spark, "kept", 1)})
    failing_df = rows(spark, F.raise_error("stopped"), 2)
    with pytest.raises(Exception, match="stopped"):
        Store(spark, tmp_path).commit(
            {APPEND_ONLY_TABLE: rows(spark, "lost", 2), KEYED_TABLE: failing_df}
        )
    Store(spark, tmp_path).commit({KEYED_TABLE: rows(spark, "next", 3)})
    assert dict(Store(spark, tmp_path).read(APPEND_ONLY_TABLE).collect()) == {1: "kept"}


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    first_writer.commit({APPEND_ONLY_TABLE: rows(spark, "first", 1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({APPEND_ONLY_TABLE: rows(spark, "second", 1)})


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    store = Store(spark, tmp_path)
    for load in range(1, 7):
        changes_df = build_replacement_changes(
            KEYED_TABLE, rows(spark, "", load - 2), rows(spark, str(load), load, 99)
        )
        store.commit(
            {KEYED_TABLE: changes_df, APPEND_ONLY_TABLE: rows(spark, "", load)}
        )
    assert dict(store.read(KEYED_TABLE).collect()) == {5: "5", 6: "6", 99: "6"}
    assert sorted(row.id for row in store.read(APPEND_ONLY_TABLE).collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    manifest = json.loads(max((tmp_path / "_loads").glob("*.json")).read_text())
    assert len(manifest["tables"]["state"]["loads"]) == 2


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_exports_round_trip_special_characters(spark, tmp_path, write):
    texts = [None, "", " a ", 'a,"b"', "a\\", '\\"', "one\ntwo", "a\r\nb\r"]
    texts += ["é🙂", "#x", "a\x00b", '""']
    original_df = spark.createDataFrame(
        [(text, i, at(i / 7), i / 7) for i, text in enumerate(texts)],
        "text string, row_id int, ts timestamp, share double",
    )
    assert_same_rows(write(original_df, tmp_path / "out"), collect_rows(original_df))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_daily_table(spark.range(1).select(F.lit(at(0)).alias("ts")), tmp_path)
    assert (tmp_path / "notes.txt").exists()


def test_staging_uses_configured_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.logmoat.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.checkpoint_root(spark)
