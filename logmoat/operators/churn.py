"""Detection of ransomware-like bursts of file changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmoat.functions.logic import floor_div
from logmoat.functions.times import MICROS_PER_SECOND, micros_between
from logmoat.primitives.ordering import number_rows
from logmoat.primitives.spacing import select_spaced_positions

BURST_CHANGES = 40
BURST_SECONDS = 10

_BURSTS_PER_BLOCK = 256


def churn_bursts(
    changes: DataFrame,
    burst_size: int = BURST_CHANGES,
    window_seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Return one row per burst of ``burst_size`` file changes on a host within ``window_seconds``.

    The count resets after each burst. With changes numbered by host and time, a change is a
    candidate burst end if the change ``burst_size - 1`` rows earlier is on the same host and within
    the window. A candidate is selected if the previous burst ended at least ``burst_size`` rows
    earlier. This avoids scanning a host's entire history in a single task.
    """
    file_changes = changes.filter("NOT is_directory").drop("is_directory")
    numbered = number_rows(file_changes, ["host", "ts", "change_id"], "position")
    burst_ends = select_spaced_positions(
        _find_candidate_burst_ends(numbered, burst_size, window_seconds),
        burst_size,
        _BURSTS_PER_BLOCK,
    )
    burst_members = burst_ends.select(
        F.col("position").alias("burst"),
        F.explode(F.sequence(F.col("position") - (burst_size - 1), "position")).alias(
            "position"
        ),
    )
    event_types = F.col("kinds")
    breakdown = F.transform(
        F.sort_array(F.array_distinct(event_types)),
        lambda event_type: F.struct(
            event_type.alias("event_type"),
            (burst_size - F.array_size(F.array_remove(event_types, event_type))).alias(
                "changes"
            ),
        ),
    )
    return (
        numbered.join(burst_members.hint("shuffle_hash"), "position")
        .groupBy("burst", "host")
        .agg(
            F.max(F.struct("ts", "change_id", "src_path")).alias("last"),
            F.min("ts").alias("first_ts"),
            F.collect_list("event_type").alias("kinds"),
        )
        .select(
            "last.change_id",
            "host",
            "last.ts",
            "first_ts",
            F.col("last.src_path").alias("target"),
            F.lit(burst_size).alias("event_count"),
            breakdown.alias("breakdown"),
        )
    )


def _find_candidate_burst_ends(
    numbered: DataFrame, burst_size: int, window_seconds: int
) -> DataFrame:
    """Find candidates with a lag of ``burst_size - 1`` in blocks overlapping by that many rows."""
    position = F.col("position")
    block_size = burst_size * _BURSTS_PER_BLOCK
    blocks = F.sequence(
        floor_div(position, block_size),
        floor_div(position + burst_size - 1, block_size),
    )
    block_window = Window.partitionBy("block").orderBy(position)
    return (
        numbered.select(position, "host", "ts", F.explode(blocks).alias("block"))
        .withColumn(
            "start", F.lag(F.struct("host", "ts"), burst_size - 1).over(block_window)
        )
        .filter(F.col("start.host") == F.col("host"))
        .filter(micros_between("start.ts", "ts") <= window_seconds * MICROS_PER_SECOND)
    )
