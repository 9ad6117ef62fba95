"""Ranking and running aggregates over groups of any size.

A standard window processes an entire group in one task. These operators instead range-partition
the rows, process the partitions in parallel, and propagate one partial aggregate per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logmoat.functions.logic import number_array
from logmoat.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in the lower bits.
_INDEX_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, place: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` below 1000, Spark also applies the limit before the shuffle, so a skewed group
    contributes at most ``n`` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(F.col(place) <= n)


def top_n_rows(
    df: DataFrame, order_by: Order, n: int, place: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each partition sends only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(place, F.row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Assign consecutive zero-based row numbers in the given order, using a single sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.get(number_array(offsets), partition_id)
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col) % 2**_INDEX_BITS
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, maxima and minima within each group, excluding the current row.

    The first row of a group gets 0 for sums and null otherwise. Keys must not be null, and
    ``order_by`` must have no ties within a group.
    """
    aggregate_specs = [
        (sums, F.sum, _add),
        (maxima, F.max, F.greatest),
        (minima, F.min, F.least),
    ]
    measures = [
        _Measure(name, value, aggregate, merge)
        for columns, aggregate, merge in aggregate_specs
        for name, value in (columns or {}).items()
    ]
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    window = _preceding_window([*keys, "_range"], order_by)
    running_aggregates = {
        name: merge(aggregate(value).over(window), F.col("_carried")[name])
        for name, value, aggregate, merge in measures
    }
    joined_df = partitioned_df.join(
        _range_prefix_aggregates(partitioned_df, keys, measures), [*keys, "_range"]
    )
    return joined_df.withColumns(running_aggregates).drop("_range", "_carried")


class _Measure(NamedTuple):
    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _add(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


def _preceding_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_prefix_aggregates(
    partitioned_df: DataFrame, keys: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    """For each group and range partition, aggregate the measures over its preceding partitions."""
    partial_aggregates = partitioned_df.groupBy(*keys, "_range").agg(
        *[measure.aggregate(measure.value).alias(measure.name) for measure in measures]
    )
    window = _preceding_window(keys, ["_range"])
    prefix_columns = [
        measure.aggregate(F.col(measure.name)).over(window).alias(measure.name)
        for measure in measures
    ]
    return partial_aggregates.select(
        *keys, "_range", F.struct(*prefix_columns).alias("_carried")
    )
