"""A Parquet table store with atomic multi-table commits.

Each load writes its rows to new directories and then publishes a small manifest listing every
table's directories. Nothing is overwritten or deleted, so a partial load is never visible to
readers. A store supports one writing application at a time; if two write concurrently, the second
commit fails.
"""

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmoat import filesystem
from logmoat.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
    utc_day,
)
from logmoat.primitives.lookup import semi_join
from logmoat.scratch import materialize, scratch_path
from logmoat.session import run_concurrently
from logmoat.sinks.files import DAY_COLUMN

# Tiered compaction: this many load directories in one tier are merged into one in the next. The
# directory count and write amplification therefore grow logarithmically with the number of loads.
MERGE_FACTOR = 16

_LOAD, _RETRACTED = "load", "retracted"
_MAX_IN_LIST_VALUES = 200


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted by ``keys``, or appended if there are no keys.

    If ``time_column`` is set, files are partitioned by its UTC day. Files are sorted by the
    ``looked_up_by`` columns to enable data skipping on lookups. The manifest stores the high-water
    mark of each ``tracked`` column. If ``optional_key`` is set, rows with a null key are appended
    instead of upserted.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    time_column: str | None = None
    looked_up_by: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    optional_key: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()


def build_replacement_changes(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Build a change set for a keyed table that retracts ``old_df`` and upserts ``new_df``."""
    retraction_columns = filter(None, (*table.keys, table.time_column))
    retractions_df = old_df.select(*retraction_columns, F.lit(True).alias(_RETRACTED))
    return new_df.unionByName(retractions_df, allowMissingColumns=True)


class Store:
    """The tables under a root directory, as of the last manifest this instance read or wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commit_lock = threading.Lock()
        names = filesystem.list_names(spark, f"{self.root}/_loads")
        latest = max((name for name in names if name.endswith(".json")), default=None)
        self._manifest = {"version": 0, "tables": {}, "streams": {}}
        if latest:
            self._manifest = json.loads(
                filesystem.read_text(spark, f"{self.root}/_loads/{latest}")
            )

    def read(
        self,
        table: Table,
        time_filter: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's current rows.

        ``time_filter``, from :func:`around` or :func:`onwards`, prunes the scan of a table with a
        time column. ``matching`` holds the values to look up for a subset of the key columns. Both
        apply before deduplication, so a small load scans and shuffles little of a large table.
        """
        if not self.has(table):
            return _conform_to_schema(self.spark.range(0).select().limit(0), table)
        loads = self._manifest["tables"][table.name]["loads"]
        rows = self._versions(table, loads)
        if time_filter is not None:
            rows = rows.filter(time_filter)
        if matching is not None:
            matching = materialize(matching.distinct())
            for column in table.looked_up_by:
                if column in matching.columns:
                    rows = rows.filter(pushdown_predicate(matching, column))
            rows = semi_join(rows, matching)
        if table.keys and len(loads) > 1:
            rows = _apply_later_loads(rows, table, oldest=loads[0])
        return rows.filter(F.isnull(_RETRACTED)).select(*table.columns)

    def has(self, table: Table) -> bool:
        """Return whether any load has written to the table."""
        return table.name in self._manifest["tables"]

    def highest(self, table: Table, column: str) -> int | None:
        """Return a tracked column's high-water mark, scanning only if the manifest lacks it."""
        if not self.has(table):
            return None
        high_water_marks = self._manifest["tables"][table.name].get("highest", {})
        if column not in high_water_marks:
            return self.read(table).agg(F.max(column)).first()[0]
        return high_water_marks[column]

    def last_batch(self, stream: str) -> int:
        """Return the ID of a stream's last committed micro-batch, or -1 if there is none."""
        return self._manifest["streams"].get(stream, -1)

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Commit one load. Missing columns are filled with nulls and extra columns are ignored.

        ``progress`` maps streams to micro-batch IDs and is committed atomically with the rows.
        """
        with self._commit_lock:
            version = self._manifest["version"] + 1
            write = partial(self._write, f"{version:010d}-{uuid.uuid4().hex[:8]}")
            writes = {
                table.name: partial(write, table, rows)
                for table, rows in changes.items()
            }
            manifest = {
                "version": version,
                "tables": self._manifest["tables"]
                | run_concurrently(self.spark, writes),
                "streams": self._manifest["streams"] | dict(progress or {}),
            }
            path = f"{self.root}/_loads/{version:010d}.json"
            filesystem.publish_text(self.spark, path, json.dumps(manifest))
            self._manifest = manifest

    def _versions(self, table: Table, loads: list[str]) -> DataFrame:
        table_dir = f"{self.root}/{table.name}"
        schema = (
            f"{table.schema}, {_RETRACTED} boolean, {_LOAD} string, {DAY_COLUMN} date"
        )
        reader = self.spark.read.schema(schema).option("basePath", table_dir)
        return reader.parquet(*[f"{table_dir}/{_LOAD}={load_id}" for load_id in loads])

    def _write(self, load_id: str, table: Table, changes_df: DataFrame) -> dict:
        """Write one table's changes for a load and return its updated manifest entry."""
        entry = self._manifest["tables"].get(table.name, {"changes": 0, "loads": []})
        change_count = entry["changes"] + 1
        loads = entry["loads"]
        rows = _conform_to_schema(changes_df, table)
        if merge_count := _count_loads_to_merge(change_count):
            versions_df = self._versions(table, loads[-merge_count:]).unionByName(
                rows.withColumn(_LOAD, F.lit(load_id)), allowMissingColumns=True
            )
            rows = _conform_to_schema(_latest_versions(versions_df, table), table)
            loads = loads[:-merge_count]
        partition_columns = [DAY_COLUMN] if table.time_column else []
        if partition_columns:
            rows = rows.withColumn(DAY_COLUMN, utc_day(table.time_column))
        if table.looked_up_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.looked_up_by)
        rows.write.parquet(
            f"{self.root}/{table.name}/{_LOAD}={load_id}", partitionBy=partition_columns
        )
        loads = [*loads, load_id]
        return {
            "changes": change_count,
            "loads": loads,
            "highest": self._highest_after(table, load_id),
        }

    def _highest_after(self, table: Table, load_id: str) -> dict[str, int | None]:
        max_exprs = [
            F.greatest(F.max(column), F.lit(self.highest(table, column))).alias(column)
            for column in table.tracked
        ]
        return (
            self._versions(table, [load_id]).agg(*max_exprs).first().asDict()
            if max_exprs
            else {}
        )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the checkpoint directory."""
    return Store(spark, scratch_path(spark, "store"))


def around(rows: DataFrame, seconds: int = 0) -> Column:
    """Build a :meth:`Store.read` filter covering ``seconds`` before and after each row's ``ts``.

    The day predicate prunes partitions, and the timestamp range skips row groups within them.
    """
    first_day, last_day = (
        time_bucket_index(add_seconds("ts", offset), DAY)
        for offset in (-seconds, seconds)
    )
    micros = F.unix_micros("ts")
    days = (
        rows.select("ts", F.explode(F.sequence(first_day, last_day)).alias("number"))
        .groupBy("number")
        .agg(F.min(micros).alias("earliest"), F.max(micros).alias("latest"))
        .collect()
    )
    if not days:
        return F.lit(False)
    start = F.timestamp_micros(
        F.lit(min(day.earliest for day in days) - seconds * MICROS_PER_SECOND)
    )
    end = F.timestamp_micros(
        F.lit(max(day.latest for day in days) + seconds * MICROS_PER_SECOND)
    )
    partition_filter = F.unix_date(DAY_COLUMN).isin([day.number for day in days])
    return partition_filter & F.col("ts").between(start, end)


def pushdown_predicate(rows: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate covering a column's values in ``rows``:
    an IN list if there are few distinct values, otherwise a min/max range."""
    values = [
        row[0] for row in rows.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())


def onwards(rows: DataFrame, seconds: int = 0) -> Column:
    """Build a :meth:`Store.read` filter starting ``seconds`` before the rows' earliest ``ts``."""
    (earliest,) = rows.agg(F.min(F.unix_micros("ts"))).first()
    start = add_seconds(F.timestamp_micros(F.lit(earliest).cast("bigint")), -seconds)
    return (F.col(DAY_COLUMN) >= utc_day(start)) & (F.col("ts") >= start)


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    input_columns = set(rows.columns)
    cast_exprs = [
        f"CAST({f'`{field.name}`' if field.name in input_columns else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in StructType.fromDDL(table.schema)
    ]
    return rows.selectExpr(*cast_exprs, *input_columns & {_RETRACTED})


def _count_loads_to_merge(changes: int) -> int:
    """Return how many of a table's newest loads to compact on its write number ``changes``."""
    if changes % MERGE_FACTOR:
        return 0
    return MERGE_FACTOR - 1 + _count_loads_to_merge(changes // MERGE_FACTOR)


def _apply_later_loads(versions_df: DataFrame, table: Table, oldest: str) -> DataFrame:
    """Deduplicate like :func:`_latest_versions`, but only anti-join the oldest, largest load."""
    updates_df = versions_df.filter(F.col(_LOAD) != oldest)
    unchanged_df = versions_df.filter(F.col(_LOAD) == oldest).join(
        updates_df, list(table.keys), "left_anti"
    )
    return unchanged_df.unionByName(
        _latest_versions(updates_df, table), allowMissingColumns=True
    )


def _latest_versions(versions_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest row or retraction per key. Within a load, a row overrides a retraction."""
    if not table.keys:
        return versions_df
    value_columns = versions_df.drop(*table.keys, _LOAD, DAY_COLUMN).columns
    version_order = F.struct(_LOAD, F.isnull(_RETRACTED))
    has_key = F.isnotnull(table.keys[0]) if table.optional_key else F.lit(True)
    latest_df = (
        versions_df.filter(has_key)
        .groupBy(*table.keys)
        .agg(F.max_by(F.struct(*value_columns), version_order).alias("latest"))
        .select(*table.keys, "latest.*")
    )
    return latest_df.unionByName(
        versions_df.filter(~has_key).select(*latest_df.columns)
    )
