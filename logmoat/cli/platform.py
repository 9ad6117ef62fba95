"""Commands that update and query the store of events, hosts and alerts."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.cli.options import (
    BUNDLE_HELP,
    LOGS_HELP,
    RULES_HELP,
    add_follow_options,
    read_log_stream,
    instant,
)
from logmoat.jobs import alert_store, fleet, ingest
from logmoat.ml.bundle import load_scoring_bundle
from logmoat.operators.notifications import urgent_alerts
from logmoat.operators.triage import build_triage_queue
from logmoat.reports.endpoint_views import get_latest_events
from logmoat.rules.endpoint import load_endpoint_rules
from logmoat.rules.web import load_signatures
from logmoat.sinks import tables
from logmoat.sinks.store import Store
from logmoat.sources.tables import read_table, stream_table
from logmoat.sources.text_files import read_log_lines
from logmoat.streaming import alerts, endpoint, web
from logmoat.streaming.ingest import (
    watch_access_log,
    watch_posted_batches,
    watch_urgent_alerts,
)

# Streaming job name -> (source table, start function, supported options).
LIVE_JOBS = {
    "ingest": ("ingest_batches", watch_posted_batches, {"bundle"}),
    "notify": ("ingest_batches", watch_urgent_alerts, {"outbox"}),
    "brute-force": ("web_requests", web.watch_brute_force, {"max_lateness"}),
    "clients": ("web_requests", web.watch_clients, {"max_lateness"}),
    "baselines": ("agent_events", endpoint.watch_baselines, set()),
    "logons": ("agent_events", endpoint.watch_logons, set()),
    "churn": ("file_events", endpoint.watch_churn, set()),
    "alerts": ("agent_events", alerts.watch_alerts, {"rules"}),
}


def register(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the store subcommands."""

    def add_store_command(
        name: str, run: Callable, reads_tables: bool = True
    ) -> ArgumentParser:
        command = add_command(name, run)
        command.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        if reads_tables:
            command.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return command

    add_store_command("ingest", ingest_batches).add_argument(
        "--bundle", help=BUNDLE_HELP
    )
    add_store_command("import-alerts", import_alerts)
    add_store_command("merge-alerts", merge_alerts).add_argument(
        "--rules", help=RULES_HELP
    )
    add_store_command("feedback", feedback)

    command = add_store_command("detect", detect)
    command.add_argument("--rules", help=RULES_HELP)
    command.add_argument(
        "--alerts", action="store_true", help="also score events and raise alerts"
    )

    command = add_store_command("ingest-logs", ingest_logs, reads_tables=False)
    command.add_argument("logs", nargs="+", help=LOGS_HELP)
    command.add_argument("--bundle", help=BUNDLE_HELP)
    command.add_argument("--rules", help=RULES_HELP)
    add_follow_options(command)

    command = add_store_command("watch", watch)
    command.add_argument("job", choices=LIVE_JOBS)
    command.add_argument(
        "--interval", help='such as "10 seconds"; by default, catch up and stop'
    )
    command.add_argument(
        "--max-lateness", help='such as "12 hours"; bounds the web jobs\' state'
    )
    command.add_argument("--rules", help=RULES_HELP)
    command.add_argument("--bundle", help=BUNDLE_HELP)
    command.add_argument("--outbox", help="folder for the notifications")

    command = add_store_command("notify", notify, reads_tables=False)
    command.add_argument("--outbox", required=True, help="folder for the notifications")

    command = add_store_command("events", list_events, reads_tables=False)
    command.add_argument("--limit", type=int, default=50)
    command.add_argument("--min-score", type=float, default=0.0)
    command.add_argument("--host")

    command = add_store_command("alerts", list_alerts, reads_tables=False)
    command.add_argument("--limit", type=int, default=50)
    command.add_argument("--status")
    command.add_argument("--severity", nargs="+")

    command = add_store_command("hosts", list_hosts, reads_tables=False)
    command.add_argument(
        "--since", type=instant, help="only hosts heard from after this time"
    )


def ingest_batches(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest the posted agent and web-log batches that are not yet in the store."""
    batches = read_table(spark, arguments.data, "ingest_batches", spread=True)
    bundle = load_scoring_bundle(spark, arguments.bundle)
    ingest.ingest_batches(Store(spark, arguments.store), batches, bundle)


def ingest_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest events and alerts from log files, in batch mode or by tailing access logs."""
    store = Store(spark, arguments.store)
    signatures = load_signatures(arguments.rules)
    bundle = load_scoring_bundle(spark, arguments.bundle)
    if arguments.follow:
        lines = read_log_stream(spark, arguments)
        watch_access_log(
            lines, store, arguments.interval, bundle, signatures
        ).awaitTermination()
    else:
        ingest.ingest_uploads(
            store, read_log_lines(spark, arguments.logs), bundle, signatures
        )


def detect(spark: SparkSession, arguments: Namespace) -> None:
    """Process raw collector output and store telemetry, rule matches and, optionally, alerts."""
    run_detection = fleet.alert_on_fleet if arguments.alerts else fleet.detect_on_fleet
    run_detection(
        Store(spark, arguments.store),
        read_table(spark, arguments.data, "host_polls"),
        read_table(spark, arguments.data, "file_events"),
        load_endpoint_rules(arguments.rules),
    )


def import_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Initialise a store from an existing alert table."""
    existing_alerts = read_table(spark, arguments.data, "stored_alerts")
    alert_store.import_alerts(Store(spark, arguments.store), existing_alerts)


def merge_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Run detection on endpoint events and merge the results into the stored alerts."""
    events = read_table(spark, arguments.data, "agent_events")
    rules = load_endpoint_rules(arguments.rules)
    alert_store.merge_detections(Store(spark, arguments.store), events, rules)


def feedback(spark: SparkSession, arguments: Namespace) -> None:
    """Apply analysts' status changes to the stored alerts."""
    status_changes = read_table(spark, arguments.data, "alert_feedback")
    alert_store.merge_feedback(Store(spark, arguments.store), status_changes)


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job that processes new files in an input table."""
    table, start_query, supported_options = LIVE_JOBS[arguments.job]
    options = {}
    if arguments.max_lateness:
        options["max_lateness"] = arguments.max_lateness
    if arguments.rules:
        options["rules"] = load_endpoint_rules(arguments.rules)
    if arguments.bundle:
        options["bundle"] = load_scoring_bundle(spark, arguments.bundle)
    if arguments.outbox:
        options["outbox"] = arguments.outbox
    if unsupported := options.keys() - supported_options:
        raise ArgumentTypeError(
            f"{arguments.job} does not take {', '.join(sorted(unsupported))}"
        )
    stream = stream_table(spark, arguments.data, table)
    start_query(
        stream, Store(spark, arguments.store), arguments.interval, **options
    ).awaitTermination()


def notify(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write rate-limited notifications for urgent stored alerts with no previous notification."""
    store = Store(spark, arguments.store)
    prior_notifications = store.read(tables.NOTIFIED)
    urgent = urgent_alerts(store.read(tables.ALERTS))
    alert_store.send_notifications(store, urgent, arguments.outbox)
    new_notifications = store.read(tables.NOTIFIED).join(
        prior_notifications, "alert_id", "left_anti"
    )
    return new_notifications.groupBy("sent").count()


def list_events(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the latest stored events."""
    events = Store(spark, arguments.store).read(tables.EVENTS)
    latest = get_latest_events(
        events,
        arguments.limit,
        arguments.min_score,
        arguments.host,
        ("ts", "origin_id", "item_no"),
    )
    return latest.select(
        "ts", "source", "host", "actor", "action", "target", "score", "reasons"
    )


def list_alerts(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the latest stored alerts."""
    stored_alerts = Store(spark, arguments.store).read(tables.ALERTS)
    return build_triage_queue(
        stored_alerts, arguments.status, arguments.severity, arguments.limit
    )


def list_hosts(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the monitored hosts."""
    hosts = Store(spark, arguments.store).read(tables.HOSTS)
    if arguments.since:
        hosts = hosts.filter(F.col("last_heartbeat") > arguments.since)
    return hosts.select(*tables.HOST_COLUMNS).orderBy("host")
