"""Score feature tables and standalone URLs, and export the highest-scoring requests as evidence."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.urls import after_question_mark
from logmoat.ml.bundle import Bundle, score_stored, with_model_outputs
from logmoat.operators.alerts import sessionize_alerts, select_web_hits
from logmoat.operators.cleaning import with_url_parts
from logmoat.operators.labelling import apply_signatures
from logmoat.operators.request_features import with_request_features
from logmoat.operators.scoring import score_requests
from logmoat.primitives.ordering import top_n_rows
from logmoat.rules.web import Signature
from logmoat.scratch import materialize
from logmoat.session import run_concurrently
from logmoat.sinks.files import write_csv, write_json, write_parquet
from logmoat.sources.records import FIELD_DEFAULTS

EVIDENCE_COLUMNS = (
    "request_id",
    "ts",
    "ip",
    "method",
    "url",
    "status",
    "label",
    "score",
    "severity",
    "ml_prob",
    "anomaly",
)


def score_stored_requests(requests: DataFrame, bundle: Bundle | None) -> DataFrame:
    """Score stored, labelled and featurized requests. Identical features share one prediction."""
    if bundle is None:
        return score_requests(with_model_outputs(requests, None))
    features = [name for name in bundle.features if name in requests.columns]
    apply_models = partial(with_model_outputs, bundle=bundle)
    return score_requests(
        score_stored(requests, bundle.models.values(), features, apply_models)
    )


def score_feature_table(
    features: DataFrame, output_path: str, bundle: Bundle | None
) -> DataFrame:
    """Write the scored requests, their alerts and the top evidence, and return the alerts."""
    scored = write_parquet(
        score_stored_requests(features, bundle), f"{output_path}/requests"
    )
    export_evidence(scored, f"{output_path}/evidence")
    alerts = sessionize_alerts(select_web_hits(scored), ["request_id"]).drop("alert_no")
    return write_parquet(alerts, f"{output_path}/alerts")


def scan_urls(
    urls: DataFrame,
    bundle: Bundle | None = None,
    signatures: Sequence[Signature] | None = None,
) -> DataFrame:
    """Score each distinct ``url`` as a GET request from a typical browser.

    The query string is everything after the URL's first question mark, including any fragment.
    """
    defaults = {
        name: F.lit(FIELD_DEFAULTS[name]) for name in ("method", "status", "ua")
    }
    query = after_question_mark(F.col("decoded_url"))
    requests = with_url_parts(urls.select("url").distinct()).withColumns(
        {**defaults, "referrer": F.lit(None).cast("string"), "query": query}
    )
    features = with_request_features(apply_signatures(requests, signatures))
    return score_requests(with_model_outputs(features, bundle)).withColumnRenamed(
        "raw_url", "url"
    )


def export_evidence(scored: DataFrame, output_path: str, limit: int = 250) -> DataFrame:
    """Write the highest-scoring requests as CSV and as JSON, and return the CSV as read back."""
    candidates = scored.withColumnRenamed("raw_url", "url").select(*EVIDENCE_COLUMNS)
    order = [F.desc("score"), F.asc_nulls_last("ts"), "request_id"]
    evidence = materialize(
        top_n_rows(candidates, order, limit).select("place", *EVIDENCE_COLUMNS)
    )
    writes = {
        "csv": partial(write_csv, evidence, f"{output_path}/csv"),
        "json": partial(write_json, evidence, f"{output_path}/json"),
    }
    return run_concurrently(scored.sparkSession, writes)["csv"]
