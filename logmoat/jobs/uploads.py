"""Analyse uploaded logs, treating each file independently."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.addresses import is_address
from logmoat.ml.bundle import ScoringBundle, load_scoring_bundle, with_model_outputs
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.labelling import label_requests
from logmoat.operators.request_features import with_request_features
from logmoat.operators.scoring import score_requests
from logmoat.reports import upload_reports
from logmoat.reports.audit_report import EVIDENCE_ROWS, build_audit_reports
from logmoat.rules.web import Signature, load_signatures
from logmoat.scratch import materialize, stage
from logmoat.sinks.files import write_json, write_lines
from logmoat.sources.records import select_parsed_requests
from logmoat.sources.text_files import Paths, read_log_lines
from logmoat.sources.uploads import parse_uploads

_SCORED_COLUMNS = (
    "log_file",
    "line_id",
    "ts",
    "path",
    *upload_reports.REPLAYED_FIELDS,
    "rule_id",
    "ml_prob",
    "anomaly",
    "score",
    "severity",
    "reasons",
)


@dataclass(frozen=True)
class UploadAnalysis:
    """Per-line parse outcomes, scored requests, and any user-defined signatures applied."""

    outcomes: DataFrame
    requests: DataFrame
    signatures: Sequence[Signature] = ()

    def stored(self) -> "UploadAnalysis":
        """Return a copy with the requests staged, so that reports do not recompute them."""
        return replace(self, requests=stage(self.requests))

    def documents(self, **options: int) -> DataFrame:
        """Return one row per file, with its reports as nested columns."""
        return upload_reports.build_file_analyses(
            self.outcomes, self.requests, self.signatures, **options
        )


def analyze_lines(
    lines: DataFrame,
    bundle: ScoringBundle = None,
    signatures: Sequence[Signature] | None = None,
) -> UploadAnalysis:
    """Parse, clean, label and score lines. Deduplication and burst detection are per file."""
    outcomes = parse_uploads(lines)
    cleaned = clean_requests(
        select_parsed_requests(outcomes), "line_id", scope=["log_file"]
    )
    labelled = label_requests(cleaned, signatures, scope=["log_file"])
    if bundle is not None:
        labelled = with_request_features(labelled)
    scored = score_requests(with_model_outputs(labelled, bundle))
    return UploadAnalysis(outcomes, scored.select(*_SCORED_COLUMNS), signatures or ())


def analyze_files(
    spark: SparkSession,
    paths: Paths,
    bundle_path: str | None = None,
    rules_path: str | None = None,
) -> UploadAnalysis:
    """Run :func:`analyze_lines` on one or more text files, using a saved bundle if given."""
    signatures = load_signatures(rules_path)
    bundle = load_scoring_bundle(spark, bundle_path)
    return analyze_lines(read_log_lines(spark, paths), bundle, signatures).stored()


def write_analyses(analysis: UploadAnalysis, output_path: str) -> DataFrame:
    """Write one JSON document per file, and return the documents."""
    return write_json(analysis.documents(), output_path)


def write_audit_reports(analysis: UploadAnalysis, output_path: str) -> DataFrame:
    """Write each file's Markdown report to its own partition directory, and return the reports."""
    documents = analysis.documents(evidence_rows=EVIDENCE_ROWS)
    reports = materialize(build_audit_reports(materialize(documents)))
    sanitized_name = F.right(F.regexp_replace("log_file", r"[^\w.-]+", "_"), F.lit(100))
    folder = F.format_string("%s-%016x", sanitized_name, F.xxhash64("log_file"))
    reports.select(folder.alias("log"), "report").write.partitionBy("log").text(
        str(output_path)
    )
    return reports


def write_block_list(analysis: UploadAnalysis, output_path: str) -> DataFrame:
    """Write the IP addresses to block, one per line, and return every file's top attackers.

    Client values that are not valid IP addresses are excluded, since the list is for a firewall.
    """
    attackers = materialize(upload_reports.top_attackers(analysis.requests))
    blocked = attackers.filter(F.col("blocked") & is_address(F.col("ip")))
    write_lines(blocked.select("ip").distinct(), output_path, "ip")
    return attackers


def write_replay_feed(analysis: UploadAnalysis, output_path: str) -> DataFrame:
    """Write attacks as ingest payloads, one per line, and return them with their ``batch_no``."""
    batches = materialize(upload_reports.build_replay_batches(analysis.requests))
    write_lines(upload_reports.build_replay_bodies(batches), output_path, "body")
    return batches
