"""Trailing time windows that distribute a hot key across tasks.

Timestamps are bucketed into slots as long as the window. A row's frame spans at most its own slot
and the previous one, so each row is copied into the next slot as context and every ``(key, slot)``
is evaluated independently. Callers must pre-aggregate to one row per key and timestamp. Access logs
have one-second resolution, so a slot then holds a few hundred rows regardless of client volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logmoat.functions.times import MICROS_PER_SECOND, time_bucket_index


@dataclass(frozen=True)
class TrailingWindow:
    """A per-key window covering the ``seconds`` up to and including each row's ``ts``."""

    keys: Sequence[str]
    seconds: int

    def with_context(self, df: DataFrame) -> DataFrame:
        """Add ``slot`` and copy each row into the next slot with ``is_context`` set."""
        replicated_df = df.withColumn("is_context", F.explode(F.lit([False, True])))
        slot = time_bucket_index("ts", self.seconds) + F.col("is_context").cast("int")
        return replicated_df.withColumns({"slot": slot, "micros": F.unix_micros("ts")})

    def without_context(self, df: DataFrame) -> DataFrame:
        """Drop the context rows and the helper columns."""
        return df.filter("NOT is_context").drop("is_context", "slot", "micros")

    def in_time_order(self) -> WindowSpec:
        """Return a window partitioned by key and slot and ordered by time, context rows first."""
        return Window.partitionBy(*self.keys, "slot").orderBy("micros")

    def whole_slot(self) -> WindowSpec:
        """Return an unbounded window frame over each key and slot, including context rows."""
        return self.in_time_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def total(self, value: Column | str) -> Column:
        """Sum an exact numeric (integer or decimal) column over the trailing window.

        Subtracting two running sums takes a single pass, whereas a sliding frame would be
        re-aggregated for every row.
        """
        running_frame = self.in_time_order().rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        expired_frame = running_frame.rangeBetween(
            Window.unboundedPreceding, -self.seconds * MICROS_PER_SECOND
        )
        return F.sum(value).over(running_frame) - F.zeroifnull(
            F.sum(value).over(expired_frame)
        )
