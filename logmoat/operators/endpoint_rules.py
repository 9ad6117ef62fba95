"""Rule matching and burst detection on endpoint events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import all_matching_cases
from logmoat.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket_index,
)
from logmoat.primitives.columns import compute_once
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import top_n_per_group, with_preceding_aggregates
from logmoat.rules.endpoint import Burst, EndpointRule, load_endpoint_rules

FAILED_LOGON_BURST = Burst("logon_failed", count=5, seconds=60)
RULE_HIT_TYPE = "struct<id:string,name:string,severity:int,mitre:string>"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate redelivered events by ``event_id``."""
    return events.dropDuplicates(["event_id"])


def with_rule_hits(
    events: DataFrame,
    rules: Sequence[EndpointRule] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Match raw telemetry against the rules and deduplicate it. See :func:`resolve_hits`.

    Text conditions are evaluated before deduplication, so long command lines need not be shuffled.
    """
    rules = load_endpoint_rules() if rules is None else rules
    triggers = (events if history is None else history).filter(
        counts_towards_burst(rules)
    )
    evaluated = deduplicate_events(with_matched_rules(events, rules))
    return resolve_hits(evaluated, rules, history=deduplicate_events(triggers)).drop(
        "passed_rules"
    )


def counts_towards_burst(rules: Sequence[EndpointRule]) -> Column:
    """Return a predicate for events whose action counts towards any rule's burst threshold."""
    return F.col("action").isin([rule.burst.action for rule in rules if rule.burst])


def with_matched_rules(events: DataFrame, rules: Sequence[EndpointRule]) -> DataFrame:
    """Add ``passed_rules``: the ids of the rules whose row-level conditions match the event.

    This is the only step that reads command lines, so they can be masked or dropped after it.
    """
    return events.withColumn(
        "passed_rules", all_matching_cases((r.condition(), r.rule_id) for r in rules)
    )


def resolve_hits(
    events: DataFrame, rules: Sequence[EndpointRule], history: DataFrame | None = None
) -> DataFrame:
    """Derive ``rule_hits``, ``rule_ids`` and their maximum ``local_severity`` from ``passed_rules``.

    A rule with a burst condition fires only during a burst on the event's host. Bursts are counted
    in ``history``, which defaults to ``events``.
    """
    history = events if history is None else history
    flagged, cases = events, []
    for index, rule in enumerate(rules):
        is_hit = F.array_contains("passed_rules", rule.rule_id)
        if rule.burst:
            flagged = _with_burst_flag(
                flagged, is_hit, history, rule.burst, f"_in_burst_{index}"
            )
            is_hit &= F.col(f"_in_burst_{index}")
        cases.append((is_hit, _rule_hit_struct(rule)))
    return compute_once(
        flagged, "rule_hits", all_matching_cases(cases, RULE_HIT_TYPE)
    ).select(
        *events.columns,
        "rule_hits",
        F.col("rule_hits.id").alias("rule_ids"),
        F.zeroifnull(F.array_max("rule_hits.severity")).alias("local_severity"),
    )


def _rule_hit_struct(rule: EndpointRule) -> Column:
    fields = {
        "id": rule.rule_id,
        "name": rule.name,
        "severity": rule.severity,
        "mitre": rule.mitre,
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _with_burst_flag(
    df: DataFrame,
    is_candidate: Column,
    history: DataFrame,
    burst: Burst,
    flag_column: str,
) -> DataFrame:
    """Flag ``is_candidate`` rows that occur during a burst on their host, without sorting ``df``.

    Time buckets are as long as the burst window, so a row's window covers the end of the previous
    bucket and the start of its own. Only the last ``burst.count`` triggers of the former and the
    first ``burst.count`` of the latter are needed to check the threshold, so each bucket's trigger
    list is bounded regardless of the host's volume.

    Other rows get a null bucket key and are spread across partitions in the join. A bucket's
    trigger count therefore indicates whether it is a hot key, and ``df`` is computed only once.
    """
    join_keys = ["host", "_slot"]
    bucket = time_bucket_index("ts", burst.seconds)
    triggers = select_burst_triggers(history, burst).select(
        "host", bucket.alias("_slot"), "ts"
    )
    first_triggers = top_n_per_group(triggers, join_keys, ["ts"], burst.count)
    last_triggers = top_n_per_group(triggers, join_keys, [F.desc("ts")], burst.count)
    trigger_lookup = (
        first_triggers.unionByName(
            last_triggers.withColumn("_slot", F.col("_slot") + 1)
        )
        .unionByName(triggers.groupBy(*join_keys).count(), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.collect_list("ts").alias("_triggers"), F.max("count").alias("_count"))
        .filter(F.array_size("_triggers") >= burst.count)
    )
    triggers_in_window = F.filter(
        "_triggers",
        lambda trigger_ts: micros_between(trigger_ts, "ts").between(
            0, burst.seconds * MICROS_PER_SECOND
        ),
    )
    bucketed = df.withColumn("_slot", F.when(is_candidate, bucket))
    joined = join_lookup(bucketed, trigger_lookup, join_keys, row_count="_count")
    flagged = joined.withColumn(
        flag_column, F.array_size(triggers_in_window) >= burst.count
    )
    return flagged.drop("_slot", "_triggers")


def select_burst_triggers(
    events: DataFrame, burst: Burst = FAILED_LOGON_BURST
) -> DataFrame:
    """Select the events that count towards a burst."""
    return events.filter((F.col("action") == burst.action) & F.col("ts").isNotNull())


def find_burst_members(
    triggers: DataFrame, burst: Burst = FAILED_LOGON_BURST
) -> DataFrame:
    """Return triggers that meet the burst threshold, with ``failures`` and ``window_first_ts``.

    Each distinct timestamp emits a start and an end boundary for its window. A running trigger
    count is computed in descending time order, and a window's count is the difference between its
    boundaries. The running count is range-partitioned, so even a spike within one minute is
    distributed across tasks.
    """
    is_start = F.col("is_start")
    timestamp_counts = triggers.groupBy("host", "ts").count()
    boundary_ts = F.when(is_start, add_seconds("ts", -burst.seconds)).otherwise(
        F.col("ts")
    )
    boundaries = with_preceding_aggregates(
        timestamp_counts.withColumn("is_start", F.explode(F.lit([False, True]))),
        ["host"],
        [boundary_ts.desc(), is_start],
        sums={"passed": F.when(~is_start, F.col("count"))},
        minima={"last_passed": F.when(~is_start, F.col("ts"))},
    )
    windows = boundaries.groupBy("host", "ts").agg(
        (F.max("passed") - F.min("passed")).alias("failures"),
        F.min("last_passed").alias("window_first_ts"),
    )
    joined = join_lookup(
        triggers, windows.filter(F.col("failures") >= burst.count), ["host", "ts"]
    )
    return joined.filter(F.col("failures").isNotNull())
