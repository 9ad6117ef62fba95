"""Parse Windows security event log XML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import empty_array, first_matching_case
from logmoat.functions.text import (
    null_if_empty,
    or_default,
    to_integer,
    trim_whitespace,
)
from logmoat.functions.times import MICROS_PER_SECOND, micros_between, utc_time

# Maps Windows security log event IDs to actions.
EVENT_ACTIONS = {
    4624: "logon_success",
    4625: "logon_failed",
    4688: "process_created_audit",
    4720: "user_account_created",
    4732: "group_member_added",
}
OTHER_ACTION = "eventlog_entry"
SYSTEM_ACCOUNT = "SYSTEM"
WATCH_SECONDS = 20

_SCHEMA = """
    Event array<struct<
        System: struct<
            EventID: struct<_VALUE: string, _Qualifiers: string>,
            TimeCreated: struct<_SystemTime: string>>,
        EventData: struct<Data: array<struct<_Name: string, _VALUE: string>>>>>,
    Seal bigint,
    _corrupt_record string
"""
_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
# Group 1 captures CDATA sections and tags, which are preserved. Comments and processing
# instructions are stripped, because Spark's parser would drop the text preceding them.
_XML_COMMENT_OR_PI = r"""(?sx)
    (<!\[CDATA\[.*?(?:\]\]>|\z) | <[^!?][^>]*+) | <!--(?:(?!--).)*+--> | <\?(?!xml\s)\w[^<]*?\?>
"""


def parse_security_events(
    polls: DataFrame, watch_seconds: int = WATCH_SECONDS
) -> DataFrame:
    """Parse ``eventlog`` polls into one normalised row per event. Malformed XML yields no rows.

    ``watched`` flags events with a known ID that are at most ``watch_seconds`` older than the poll.
    """
    xml = F.col("event_xml")
    document = F.col("document")
    has_comment_or_pi = xml.contains("<!--") | xml.contains("<?")
    content = F.when(
        has_comment_or_pi, F.regexp_replace(xml, _XML_COMMENT_OR_PI, "$1")
    ).otherwise(xml)
    # Append a checksum as a sentinel: the parser never reaches it if the XML closes the root early.
    checksum = F.xxhash64(xml)
    wrapped_xml = F.format_string(
        "<PolledEvents>%s<Seal>%s</Seal></PolledEvents>", content, checksum
    )
    is_well_formed = document["_corrupt_record"].isNull() & (
        document["Seal"] == checksum
    )
    events = F.when(is_well_formed, document["Event"])

    system = F.col("event.System")
    code_text = or_default(
        null_if_empty(trim_whitespace(system["EventID"]["_VALUE"])), "0"
    )
    created_at = utc_time(system["TimeCreated"]["_SystemTime"])
    attrs = F.transform(
        F.filter("event.EventData.Data", lambda data: data["_Name"] != ""),
        lambda data: F.struct(
            data["_Name"].alias("name"), or_default(data["_VALUE"], "").alias("value")
        ),
    )
    code = F.col("event_code")
    action_cases = [
        (code == known_code, action) for known_code, action in EVENT_ACTIONS.items()
    ]
    actor = F.coalesce(
        _first_attr_value("TargetUserName"),
        _first_attr_value("SubjectUserName"),
        F.lit(SYSTEM_ACCOUNT),
    )
    is_recent = micros_between("ts", "polled_at") <= watch_seconds * MICROS_PER_SECOND
    return (
        polls.filter(F.col("collector") == "eventlog")
        .withColumn("document", F.from_xml(wrapped_xml, _SCHEMA, _OPTIONS))
        .select(
            "poll_id", "host", "polled_at", F.posexplode(events).alias("index", "event")
        )
        .withColumns(
            {
                "event_code": to_integer(code_text, "int"),
                "ts": F.coalesce(created_at, "polled_at"),
                "attrs": F.coalesce(
                    attrs, empty_array("struct<name:string,value:string>")
                ),
            }
        )
        .filter(system.isNotNull() & code.isNotNull())
        .select(
            "poll_id",
            (F.col("index") + 1).alias("item_no"),
            "host",
            "ts",
            code,
            first_matching_case(action_cases, OTHER_ACTION).alias("action"),
            F.format_string("EventID:%d", code).alias("target"),
            actor.alias("actor"),
            "attrs",
            (code.isin(*EVENT_ACTIONS) & is_recent).alias("watched"),
        )
    )


def _first_attr_value(name: str) -> Column:
    """Return the first non-empty value in ``attrs`` with the given name."""
    matches = F.filter(
        "attrs", lambda attr: (attr["name"] == name) & (attr["value"] != "")
    )
    return F.get(matches, 0)["value"]
