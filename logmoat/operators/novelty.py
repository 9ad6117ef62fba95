"""Detection of first-seen processes and remote IPs on each host."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import or_default

BASELINE_KEYS = ("host", "item_type", "item_value")
# Maps each tracked action to its item type and the column holding the item value.
BASELINE_ITEMS_BY_ACTION = {
    "process_start": ("process", "name"),
    "conn_open": ("remote_ip", "remote_ip"),
}


def build_first_seen_baseline(
    events: DataFrame, id_columns: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return ``first_seen`` and the IDs of the earliest event for each host and item.

    This is a single aggregation, so it also runs on a stream in update mode.
    """
    cases = [
        (
            F.col("action") == action,
            F.struct(
                F.lit(item_type).alias("item_type"), F.lower(column).alias("item_value")
            ),
        )
        for action, (item_type, column) in BASELINE_ITEMS_BY_ACTION.items()
    ]
    return (
        events.filter(
            F.col("action").isin(*BASELINE_ITEMS_BY_ACTION) & F.col("ts").isNotNull()
        )
        .withColumn("item", first_matching_case(cases, None))
        .select("host", "item.*", F.col("ts").alias("first_seen"), *id_columns)
        .filter(F.col("item_value") != "")
        .groupBy(*BASELINE_KEYS)
        .agg(F.min(F.struct("first_seen", *id_columns)).alias("first"))
        .select(*BASELINE_KEYS, "first.*")
    )


def with_novelty(
    events: DataFrame, baseline: DataFrame, id_columns: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Add a ``novel`` flag marking events that the baseline records as a first occurrence."""
    first_occurrences = baseline.select(*id_columns, F.lit(True).alias("novel"))
    joined = events.join(first_occurrences, list(id_columns), "left")
    return joined.withColumn("novel", or_default("novel", False))
