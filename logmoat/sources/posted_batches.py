"""Validate JSON batches posted to the ingest service and parse their events into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.logic import all_of, empty_array, first_matching_case
from logmoat.functions.text import null_if_empty, or_default, to_integer
from logmoat.functions.times import utc_time
from logmoat.primitives.columns import compute_once
from logmoat.rules.endpoint import DEFAULT_SEVERITY

AGENT_ROUTE, WEBLOG_ROUTE = "agent", "weblog"
# Maximum number of events per batch.
BATCH_LIMITS = {AGENT_ROUTE: 1000, WEBLOG_ROUTE: 2000}
ACCEPTED = "ok"
WEB_HOST = "web-server"

# Optional agent event fields, by type.
_STRING_FIELDS = (
    "ts",
    "actor",
    "target",
    "name",
    "parent_name",
    "exe",
    "cmdline",
    "remote_ip",
    "agent_id",
)
_INTEGER_FIELDS = ("pid", "ppid", "remote_port", "local_severity")
# Default values for missing fields.
_AGENT_DEFAULTS = {"source": "agent_unknown", "host": "localhost", "target": ""}
_HIT_DEFAULTS = {"id": "RULE", "name": "Signature match", "mitre": ""}
_WEBLOG_DEFAULTS = {
    "host": WEB_HOST,
    "ip": "unknown",
    "method": "GET",
    "raw_url": "",
    "path": "/",
    "ua": None,
    "label": "benign",
}


def validate_batches(batches: DataFrame) -> DataFrame:
    """Validate each batch as a whole, without a shuffle.

    Adds ``verdict`` (bad_route, bad_json, no_events, too_many, bad_event or ok), ``event_count``,
    the body's ``agent_id``, and its ``events`` as an array of variants.
    """
    route = F.col("route")
    document = F.col("_document")
    events = F.col("events")
    count = F.array_size(events)
    limit = first_matching_case(
        [(route == name, size) for name, size in BATCH_LIMITS.items()], None
    )
    all_valid = F.when(
        route == AGENT_ROUTE, F.forall(events, _is_agent_event)
    ).otherwise(F.forall(events, js.is_object))
    verdict = first_matching_case(
        [
            (limit.isNull(), "bad_route"),
            (~js.is_object(document), "bad_json"),
            (events.isNull(), "no_events"),
            (count > limit, "too_many"),
            (~all_valid, "bad_event"),
        ],
        ACCEPTED,
    )
    df = compute_once(batches, "_document", js.parse_json_variant(F.col("body")))
    df = compute_once(df, "events", js.array_elements(js.get_field(document, "events")))
    return (
        compute_once(df, "verdict", verdict)
        .withColumns(
            {
                "event_count": F.when(limit.isNotNull(), count),
                "agent_id": null_if_empty(
                    js.as_string(js.get_field(document, "agent_id"))
                ),
            }
        )
        .drop("_document")
    )


def _is_agent_event(event: Column) -> Column:
    def get_field_type(name: str, default: str = "VOID") -> Column:
        return or_default(js.variant_type(js.get_field(event, name)), default)

    def is_optional_integer(name: str) -> Column:
        value = js.get_field(event, name)
        is_int = F.coalesce(
            js.as_number(value) % 1 == 0, js.as_string(value).rlike(r"\A\d+\z")
        )
        return get_field_type(name).isin("VOID", "BIGINT") | is_int

    hits = js.array_elements(js.get_field(event, "rule_hits"))
    is_valid = all_of(
        [
            get_field_type("action") == "STRING",
            *(
                get_field_type(name, default="STRING") == "STRING"
                for name in ("source", "host")
            ),
            *(get_field_type(name).isin("VOID", "STRING") for name in _STRING_FIELDS),
            *(is_optional_integer(name) for name in _INTEGER_FIELDS),
            js.is_object(js.get_field(event, "attrs"))
            | (get_field_type("attrs") == "VOID"),
            F.forall(hits, js.is_object) | (get_field_type("rule_hits") == "VOID"),
        ]
    )
    return or_default(is_valid, False)


def get_rejected_batches(validated: DataFrame) -> DataFrame:
    """Return the batches that failed validation, with their ``body`` and ``verdict``."""
    rejected = validated.filter(F.col("verdict") != ACCEPTED)
    return rejected.select("batch_id", "route", "received_at", "verdict", "body")


def _explode_accepted_events(
    validated: DataFrame, route: str, fields: dict[str, Column]
) -> DataFrame:
    """Explode the route's accepted batches to one row per event, with receipt time as ``ts``."""
    return (
        validated.filter((F.col("route") == route) & (F.col("verdict") == ACCEPTED))
        .select(
            "batch_id",
            "received_at",
            "agent_id",
            F.posexplode("events").alias("no", "event"),
        )
        .select(
            "batch_id",
            (F.col("no") + 1).alias("event_no"),
            F.col("received_at").alias("ts"),
            *[value.alias(name) for name, value in fields.items()],
        )
    )


def _text(name: str, parent: Column | str = "event") -> Column:
    return js.get_field_text(parent, name)


def agent_events(validated: DataFrame) -> DataFrame:
    """Return the events from accepted agent batches. ``sent_ts`` is the sender's timestamp."""

    def parse_rule_hit(hit: Column) -> Column:
        severity = or_default(
            js.as_number(js.get_field(hit, "severity")), DEFAULT_SEVERITY
        )
        string_fields = [
            or_default(_text(name, hit), value).alias(name)
            for name, value in _HIT_DEFAULTS.items()
        ]
        return F.struct(*string_fields, severity.alias("severity"))

    hits = F.coalesce(
        js.array_elements(js.get_field("event", "rule_hits")), empty_array("variant")
    )
    fields = {name: _text(name) for name in ("action", *_STRING_FIELDS)}
    fields |= {
        name: or_default(_text(name), value) for name, value in _AGENT_DEFAULTS.items()
    }
    fields |= {
        name: F.try_variant_get("event", f"$.{name}", "bigint")
        for name in _INTEGER_FIELDS
    }
    fields |= {
        "sent_ts": utc_time(fields.pop("ts")),
        "actor": or_default(null_if_empty(fields["actor"]), "unknown"),
        "agent_id": F.coalesce(null_if_empty(fields["agent_id"]), "agent_id"),
        "attrs_json": or_default(_text("attrs"), "{}"),
        "rule_hits": F.transform(hits, parse_rule_hit),
    }
    return _explode_accepted_events(validated, AGENT_ROUTE, fields)


def weblog_records(validated: DataFrame) -> DataFrame:
    """Return the records from accepted web-log batches."""
    rule_ids = F.transform(
        js.array_elements(js.get_field("event", "rule_ids")), js.as_text
    )
    fields = {
        name: or_default(_text(name), value) for name, value in _WEBLOG_DEFAULTS.items()
    }
    fields["status"] = or_default(to_integer(_text("status"), "int"), 200)
    fields["rule_ids"] = F.coalesce(F.array_compact(rule_ids), empty_array())
    return _explode_accepted_events(validated, WEBLOG_ROUTE, fields)
