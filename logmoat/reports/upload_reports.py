"""Per-file reports on uploaded logs.

The data can be heavily skewed towards one file, so rows are always pre-aggregated or limited before
they are grouped by file alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case, floor_div, percent
from logmoat.functions.scores import SEVERITY_THRESHOLDS, severity_level
from logmoat.operators.labelling import is_attack
from logmoat.operators.techniques import OTHER_TECHNIQUE, map_labels_to_techniques
from logmoat.primitives.ordering import top_n_per_group, with_preceding_aggregates
from logmoat.reports.traffic import explode_dimensions
from logmoat.rules.web import Signature
from logmoat.sources.csv_log import CSV_FORMAT
from logmoat.sources.posted_batches import BATCH_LIMITS, WEBLOG_ROUTE
from logmoat.sources.records import MISSING_VALUE, PARSED, REJECTED

BENIGN_LABEL = "BENIGN"
BENIGN_VERDICT = "BENIGN / INFORMATIONAL"
REPLAYED_FIELDS = (
    "ip",
    "method",
    "raw_url",
    "decoded_url",
    "status",
    "ua",
    "rule_ids",
    "label",
)

_FORMAT_PROBE_RECORDS = 10


def build_file_overview(outcomes: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each file's format, line counts, attack totals, peak score and verdict."""
    is_parsed = F.col("outcome") == PARSED
    line_stats = outcomes.groupBy("log_file").agg(
        F.count("*").alias("total_lines"),
        F.count_if(is_parsed).alias("parsed_rows"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected_lines"),
        F.bool_or(F.col("line_format") == CSV_FORMAT).alias("is_csv"),
    )
    user_agent_flags = (
        top_n_per_group(
            outcomes.filter(is_parsed), ["log_file"], ["line_no"], _FORMAT_PROBE_RECORDS
        )
        .groupBy("log_file")
        .agg(F.bool_or(~F.col("ua").isin("", MISSING_VALUE)).alias("has_agents"))
    )
    attack_stats = scored.groupBy("log_file").agg(
        F.count_if(is_attack()).alias("total_attacks"),
        F.max("score").alias("peak_score"),
    )
    parsed_count = F.col("parsed_rows")
    format_cases = [
        (parsed_count == 0, "none"),
        (F.col("is_csv"), "csv"),
        (F.col("has_agents"), "combined"),
    ]
    return (
        line_stats.join(user_agent_flags, "log_file", "left")
        .join(attack_stats, "log_file", "left")
        .fillna(0, ["total_attacks", "peak_score"])
        .select(
            "log_file",
            first_matching_case(format_cases, "common").alias("detected_format"),
            "total_lines",
            "parsed_rows",
            "rejected_lines",
            "total_attacks",
            percent(parsed_count, F.col("total_lines"), 1).alias("success_pct"),
            percent(F.col("total_attacks"), parsed_count, 1).alias("attack_pct"),
            "peak_score",
            severity_level(F.col("peak_score"), BENIGN_VERDICT).alias("verdict"),
        )
    )


def _aggregate_attacks(scored: DataFrame, group_key: str) -> DataFrame:
    """Aggregate by file and ``group_key``, hash-aggregating by label before collecting labels."""
    label_stats = scored.groupBy("log_file", group_key, "label").agg(
        F.count("*").alias("hits"), F.max("score").alias("max_score")
    )
    return label_stats.groupBy("log_file", group_key).agg(
        F.sum("hits").alias("hits"),
        F.sum(F.when(is_attack(), F.col("hits")).otherwise(0)).alias("attacks"),
        F.max("max_score").alias("max_score"),
        F.sort_array(F.collect_list(F.when(is_attack(), F.col("label")))).alias(
            "attack_types"
        ),
    )


def top_attackers(
    scored: DataFrame, limit: int = 12, block_limit: int = 5
) -> DataFrame:
    """Rank each file's clients by attacks. Attackers in the top ``block_limit`` are ``blocked``."""
    order_by = [F.desc("attacks"), F.desc("max_score"), "ip"]
    return top_n_per_group(
        _aggregate_attacks(scored, "ip"), ["log_file"], order_by, limit
    ).select(
        "log_file",
        "place",
        "ip",
        F.col("hits").alias("total_requests"),
        F.col("attacks").alias("attack_count"),
        "max_score",
        severity_level(F.col("max_score"), BENIGN_LABEL).alias("highest_severity"),
        "attack_types",
        ((F.col("place") <= block_limit) & (F.col("attacks") > 0)).alias("blocked"),
    )


def top_paths(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return each file's most attacked normalised paths."""
    order_by = [F.desc("attacks"), F.desc("hits"), "path"]
    ranked_paths = top_n_per_group(
        _aggregate_attacks(scored, "path"), ["log_file"], order_by, limit
    )
    return ranked_paths.select(
        "log_file", "place", "path", "hits", "attacks", "attack_types"
    )


def summarize_threat_techniques(
    labelled: DataFrame, signatures: Sequence[Signature] = ()
) -> DataFrame:
    """Rank each file's attack categories by frequency and map them to MITRE ATT&CK techniques.

    ``signatures`` provides the techniques for user-defined labels.
    """

    def build_technique_struct(mitre_id: str, name: str) -> Column:
        return F.struct(
            F.lit(mitre_id).alias("mitre_id"), F.lit(name).alias("technique")
        )

    techniques = map_labels_to_techniques(signatures)
    technique_cases = [
        (F.col("category") == label, build_technique_struct(*entry))
        for label, entry in techniques.items()
    ]
    frequency_window = Window.partitionBy("log_file").orderBy(
        F.desc("hits"), "category"
    )
    return (
        labelled.filter(is_attack())
        .groupBy("log_file", F.col("label").alias("category"))
        .agg(F.count("*").alias("hits"))
        .withColumn(
            "mapped",
            first_matching_case(
                technique_cases, build_technique_struct(*OTHER_TECHNIQUE)
            ),
        )
        .select(
            "log_file",
            "category",
            "hits",
            "mapped.*",
            F.row_number().over(frequency_window).alias("place"),
        )
    )


def distributions(scored: DataFrame) -> DataFrame:
    """Count each file's requests by status, method and severity. All five severities are listed."""
    level = severity_level(F.col("score"), BENIGN_LABEL).alias("level")
    grouped_counts = scored.groupBy("log_file", "status", "method", level).count()
    dimensions = {
        "status": F.col("status"),
        "method": F.col("method"),
        "severity": F.col("level"),
    }
    severity_values = F.when(
        F.col("dimension") == "severity", F.lit([*SEVERITY_THRESHOLDS, BENIGN_LABEL])
    )
    return (
        explode_dimensions(grouped_counts, dimensions)
        .withColumnRenamed("dimension_value", "own_value")
        .withColumn(
            "dimension_value",
            F.explode(severity_values.otherwise(F.array("own_value"))),
        )
        .groupBy("log_file", "dimension", "dimension_value")
        .agg(F.expr("sum(if(dimension_value = own_value, count, 0))").alias("requests"))
    )


def top_events(scored: DataFrame, limit: int = 250) -> DataFrame:
    """Return each file's highest-scoring requests for use as evidence."""
    order_by = [F.desc("score"), F.asc_nulls_last("ts"), "line_id"]
    return top_n_per_group(scored, ["log_file"], order_by, limit).select(
        "log_file",
        "place",
        "line_id",
        "ts",
        *REPLAYED_FIELDS,
        "score",
        "severity",
        "reasons",
        "ml_prob",
        "anomaly",
    )


def build_replay_batches(
    labelled: DataFrame, batch_size: int = BATCH_LIMITS[WEBLOG_ROUTE]
) -> DataFrame:
    """Assign a ``batch_no`` to each file's attacks in line order, ``batch_size`` rows per batch."""
    attacks = labelled.filter(is_attack()).select(
        "line_id", "log_file", "path", *REPLAYED_FIELDS
    )
    indexed_attacks = with_preceding_aggregates(
        attacks, ["log_file"], ["line_id"], sums={"index": F.lit(1)}
    )
    batch_no = (floor_div(F.col("index"), batch_size) + 1).cast("int")
    return indexed_attacks.withColumn("batch_no", batch_no).drop("index")


def build_replay_bodies(batches: DataFrame) -> DataFrame:
    """Serialise each :func:`build_replay_batches` batch to a JSON ``body`` for the web-log route."""
    events = F.sort_array(F.collect_list(F.struct("line_id", "path", *REPLAYED_FIELDS)))
    return batches.groupBy("log_file", "batch_no").agg(
        F.to_json(F.struct("log_file", "batch_no", events.alias("events"))).alias(
            "body"
        )
    )


def build_file_analyses(
    outcomes: DataFrame,
    scored: DataFrame,
    signatures: Sequence[Signature] = (),
    evidence_rows: int = 250,
) -> DataFrame:
    """Return one row per file: :func:`build_file_overview` plus the other reports as arrays."""
    analyses = build_file_overview(outcomes, scored)
    sections = {
        "distributions": distributions(scored),
        "techniques": summarize_threat_techniques(scored, signatures),
        "top_attackers": top_attackers(scored),
        "top_paths": top_paths(scored),
        "top_events": top_events(scored, evidence_rows),
    }
    for name, section_df in sections.items():
        fields = sorted(
            section_df.drop("log_file").columns, key=lambda field: field != "place"
        )
        section_array = F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
        analyses = analyses.join(
            section_df.groupBy("log_file").agg(section_array), "log_file", "left"
        )
    error_message = F.when(
        F.col("parsed_rows") == 0, "The file has no line in a supported format."
    )
    non_null_sections = {name: F.coalesce(name, F.array()) for name in sections}
    return analyses.withColumns({**non_null_sections, "problem": error_message})
