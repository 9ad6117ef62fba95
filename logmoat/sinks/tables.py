"""Definitions of the platform's stored tables."""

from logmoat.operators.endpoint_rules import RULE_HIT_TYPE
from logmoat.operators.novelty import BASELINE_KEYS
from logmoat.sinks.store import Table
from logmoat.sources.tables import SCHEMAS

# Scored events from all feeds. origin_id and item_no identify a batch and position, or a log line.
# event_key is set only for events that a later load may update.
EVENTS = Table(
    "events",
    """feed string, origin_id bigint, item_no bigint, log_file string, ts timestamp, source string,
    host string, actor string, action string, target string, attrs_json string, label string,
    rule_id string, novel boolean, ml_prob double, anomaly double, score double, severity string,
    reasons array<string>, opens_alert boolean, event_key string""",
    keys=("event_key",),
    time_column="ts",
    optional_key=True,
)
# ts is the time of the latest hit; feed, origin_id and item_no identify the event that opened the
# alert. outcome is the action taken by the last detection load that affected the alert.
ALERTS = Table(
    "alerts",
    f"""{SCHEMAS["stored_alerts"]},
    first_ts timestamp, feed string, origin_id bigint, item_no bigint, outcome string,
    previous_status string, last_remark string, updated_at timestamp, feedback_count bigint,
    log_file string, mitre string, novel boolean""",
    keys=("alert_id",),
    tracked=("alert_id",),
)
NOTIFICATIONS = Table(
    "notifications",
    """alert_id bigint, ts timestamp, host string, rule_id string, target string, severity string,
    score double, top_reasons array<string>""",
)
# Delivery status of each notification. Notifications sent together share a delivery number.
NOTIFIED = Table(
    "notified",
    f"{NOTIFICATIONS.schema}, sent boolean, delivery bigint, sent_micros bigint",
    looked_up_by=("alert_id",),
    tracked=("alert_id", "delivery", "sent_micros"),
)

# Host attributes. The table's remaining columns track which report each value came from.
HOST_COLUMNS = (
    "host",
    "agent_id",
    "last_heartbeat",
    "status",
    "cpu_percent",
    "ram_mb",
    "os",
)
_reported_value_type = (
    "struct<ts:timestamp,batch_id:bigint,event_no:int,value:{}>".format
)
HOSTS = Table(
    "hosts",
    f"""host string, agent_id string, last_heartbeat timestamp, status string, cpu_percent double,
    ram_mb double, os string, first_agent {_reported_value_type("string")}, heartbeat_agent {_reported_value_type("string")},
    cpu_report {_reported_value_type("double")}, ram_report {_reported_value_type("double")},
    os_report {_reported_value_type("string")}""",
    keys=("host",),
    looked_up_by=("host",),
)
HOST_BASELINES = Table(
    "host_baselines",
    "host string, item_type string, item_value string, first_seen timestamp",
    looked_up_by=("host",),
)
LIVE_BASELINES = Table(
    "live_baselines",
    "host string, item_type string, item_value string, first_seen timestamp, event_id bigint",
    keys=BASELINE_KEYS,
    looked_up_by=("host",),
)
TELEMETRY = Table(
    "telemetry",
    f"""source string, origin_id bigint, item_no bigint, host string, ts timestamp, actor string,
    action string, target string, name string, pid bigint, ppid bigint, parent_name string,
    exe string, cmdline string, remote_ip string, remote_port int, attrs_json string,
    rule_hits array<{RULE_HIT_TYPE}>, rule_ids array<string>, local_severity int,
    passed_rules array<string>""",
    keys=("source", "origin_id", "item_no"),
    time_column="ts",
)

FEEDBACK_HISTORY = Table("feedback_history", SCHEMAS["alert_feedback"])
UNMATCHED_FEEDBACK = Table("unmatched_feedback", SCHEMAS["alert_feedback"])
QUARANTINE = Table("quarantine", SCHEMAS["ingest_batches"] + ", verdict string")

# Inputs that have already been processed, tracked to make loads idempotent.
LOADED_BATCHES = Table(
    "loaded_batches", "batch_id bigint, route string, verdict string"
)
LOADED_UPLOADS = Table(
    "loaded_uploads", "log_file string, fingerprint bigint", looked_up_by=("log_file",)
)
MERGED_HITS = Table("merged_hits", "event_id bigint")
