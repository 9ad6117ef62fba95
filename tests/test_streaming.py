"""Streaming jobs converge to the batch result regardless of arrival order, batching or restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logmoat.rules.endpoint import EndpointRule
from logmoat.sinks.store import Store
from logmoat.sinks.tables import LIVE_BASELINES
from logmoat.sources import growing_files
from logmoat.sources.growing_files import follow_log_lines
from logmoat.sources.tables import stream_table, table_path
from logmoat.streaming import alerts, endpoint, web
from tests.builders import make_access_line, make_arrow_table, at, read_table_rows
from tests.comparison import (
    assert_same_rows,
    capture_parquet_scans,
    collect_rows,
    run_reference_sql,
)

JOBS = {
    "stream_brute_force": (
        "web_requests",
        web.watch_brute_force,
        web.BRUTE_FORCE_VERDICTS,
    ),
    "stream_client_windows": ("web_requests", web.watch_clients, web.CLIENT_BUCKETS),
    "stream_host_novelty": ("agent_events", endpoint.watch_baselines, LIVE_BASELINES),
    "stream_logon_bursts": (
        "agent_events",
        endpoint.watch_logons,
        endpoint.LOGON_BURSTS,
    ),
    "stream_file_churn": ("file_events", endpoint.watch_churn, endpoint.CHURN_BURSTS),
    "stream_endpoint_alerts": ("agent_events", alerts.watch_alerts, alerts.LIVE_ALERTS),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Add a Parquet file to a job's input, restart the job, and return its output once caught up."""

    def run(job, rows, **options):
        input_table, start_query, output_table = JOBS[job]
        input_dir = Path(table_path(tmp_path, input_table))
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(input_table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        store = Store(spark, tmp_path / "store")
        start_query(
            stream_table(spark, tmp_path, input_table), store, **options
        ).awaitTermination()
        return collect_rows(store.read(output_table))

    return run


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_input_with_restarts_matches_batch_result(
    deliver, awkward_dir, job
):
    rows = read_table_rows(awkward_dir, JOBS[job][0])
    random.Random(1).shuffle(rows)
    midpoint = len(rows) // 2
    for batch in (rows[:midpoint], rows[midpoint:-12], rows[-12:]):
        result = deliver(job, batch)
    assert_same_rows(result, run_reference_sql(job, awkward_dir))


def test_batch_replay_is_idempotent(deliver, monkeypatch):
    original_commit = Store.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Store, "commit", commit_then_crash)
        deliver("stream_client_windows", [{"url": "/a"}, {"url": "/b"}])
    (bucket,) = deliver("stream_client_windows", [{"url": "/A"}])
    assert (bucket["requests"], bucket["unique_paths"]) == (3, 2)


def test_brute_force_verdict_is_emitted_on_fifth_distinct_post(deliver):
    posts = [
        {"method": "POST", "url": "/login", "ts": at(second)} for second in range(5)
    ]
    assert deliver("stream_brute_force", posts[1:] * 2, max_lateness="1 hour") == []
    (verdict,) = deliver("stream_brute_force", posts, max_lateness="1 hour")
    assert (verdict["auth_posts"], verdict["first_ts"]) == (5, at(0))


def test_max_lateness_closes_old_buckets_and_counts_late_rows(spark, deliver, tmp_path):
    for seconds in ((0, 7_200), (1, 1, 2, 7_000)):
        rows = [{"ts": at(second)} for second in seconds]
        buckets = deliver("stream_client_windows", rows, max_lateness="1 hour")
    counts = {row["bucket_start"]: row["requests"] for row in buckets}
    assert counts == {at(0): 1, at(6_900): 1, at(7_200): 1}
    late_counts = collect_rows(Store(spark, tmp_path / "store").read(web.LATE_ROWS))
    assert late_counts == [
        {"output": "client_buckets", "period_start": at(0), "late_rows": 3}
    ]


def test_late_changes_update_published_bursts(deliver):
    def make_changes(change_ids, second):
        return [{"change_id": change_id, "ts": at(second)} for change_id in change_ids]

    def ingest_and_get_burst_ids(rows):
        return sorted(row["change_id"] for row in deliver("stream_file_churn", rows))

    assert ingest_and_get_burst_ids(make_changes(range(1, 41), -1)) == [40]
    assert ingest_and_get_burst_ids(make_changes([100], -2)) == [39]
    assert ingest_and_get_burst_ids(make_changes(range(41, 80), 9)) == [39, 79]


def test_replay_recomputes_entire_session_without_scanning_later_rows(spark, deliver):
    session_changes = [{"ts": at(i / 5)} for i in range(20_000)]
    changes = session_changes + [{"ts": at(200_000 + i * 60)} for i in range(150_000)]
    deliver("stream_file_churn", changes)
    with capture_parquet_scans(spark) as scans:
        bursts = deliver("stream_file_churn", [{"change_id": 0, "ts": at(-1)}])
    assert sorted(row["change_id"] for row in bursts) == list(
        range(39, len(session_changes), 40)
    )
    # A sort scans its input twice; the first pass samples the range partition boundaries.
    assert max(scan.rows for scan in scans) <= 2 * len(session_changes)


def test_late_events_merge_alerts_and_retract_novelty(deliver):
    rules = [
        EndpointRule("CHURN", "Churn", 90, "", {"action": "file_churn"}),
        EndpointRule(
            "IF-NOVEL", "Alarming only if new", 60, "", {"name_in": ["tool.exe"]}
        ),
    ]
    file_churn = {"action": "file_churn"}
    process_start = {"action": "process_start", "name": "tool.exe"}

    def ingest_and_get_hit_counts(events):
        rows = [
            {"event_id": event_id, "ts": at(second), **fields}
            for event_id, (second, fields) in events.items()
        ]
        published_alerts = deliver("stream_endpoint_alerts", rows, rules=rules)
        return {alert["event_id"]: alert["hit_count"] for alert in published_alerts}

    first_batch = {
        1: (0, file_churn),
        2: (1_200, file_churn),
        3: (300_000, process_start),
    }
    assert ingest_and_get_hit_counts(first_batch) == {1: 1, 2: 1, 3: 1}
    assert ingest_and_get_hit_counts(
        {1: first_batch[1], 4: (600, file_churn), 5: (5, process_start)}
    ) == {1: 3, 5: 1}


@pytest.fixture
def follow(spark, tmp_path):
    """Tail the ``logs`` directory, or a file in it; return all request paths forwarded so far."""
    (tmp_path / "logs").mkdir()

    def run(file_name="", **options):
        lines_df = follow_log_lines(
            spark, tmp_path / "logs" / file_name, split_bytes=150, **options
        )
        web.forward_requests(lines_df, tmp_path / "out").awaitTermination()
        forwarded_df = spark.read.schema("path string").parquet(str(tmp_path / "out"))
        return sorted(row.path for row in forwarded_df.collect())

    return run


def append(path, text):
    with path.open("a") as file:
        file.write(text)


def test_tailing_handles_partial_lines_and_rotation(follow, tmp_path):
    log_path = tmp_path / "logs" / "access.log"
    lines = {name: make_access_line(f"/{name}") + "\n" for name in "abcde"}
    append(log_path, lines["a"] + "not a request\n" + lines["b"] * 2 + lines["c"][:-9])
    assert follow() == ["/a", "/b", "/b"]
    append(log_path, lines["c"][-9:] + lines["d"])
    log_path.rename(log_path.with_suffix(".1"))
    append(log_path, lines["e"] * 7)
    assert follow() == follow() == ["/a", "/b", "/b", "/c", "/d"] + ["/e"] * 7


@pytest.mark.parametrize("followed", ["", "access.log"])
def test_tailing_distinguishes_rotated_files_with_same_first_line(
    follow, tmp_path, followed
):
    def make_lines(*paths):
        return "".join(make_access_line(path) + "\n" for path in paths)

    log_path = tmp_path / "logs" / "access.log"
    append(log_path, "# access log\n" + make_lines("/a1", "/a2"))
    assert follow(followed) == ["/a1", "/a2"]
    append(log_path, make_lines("/a3"))
    log_path.rename(log_path.with_suffix(".1"))
    append(log_path, "# access log\n" + make_lines("/b1", "/b2", "/b3"))
    assert follow(followed) == ["/a1", "/a2", "/a3", "/b1", "/b2", "/b3"]


@pytest.mark.parametrize("followed", ["", "log"])
@pytest.mark.parametrize("rotate", [Path.rename, shutil.copy])
def test_lines_are_read_exactly_once_across_appends_and_rotations(
    tmp_path, followed, rotate
):
    rng, log_path = random.Random(4), tmp_path / "log"
    reader = growing_files._GrowingFilesStreamReader(
        str(tmp_path / followed), from_end=False, split_bytes=7
    )
    offset = reader.initialOffset()
    lines_written = []
    lines_read = []

    def write_lines(*lines):
        lines_written.extend(lines)
        append(log_path, "".join(f"{line}\n" for line in lines))

    write_lines("header", "first")
    for step in range(60):
        write_lines(*(f"{step}.{i}" for i in range(rng.randrange(3))))
        if step and rng.random() < 0.4:
            rotate(log_path, log_path.with_suffix(f".{step}"))
            log_path.write_text("")
            write_lines("header", *(f"{step}+{i}" for i in range(rng.randint(1, 6))))
        start_offset = offset
        offset = reader.latestOffset()
        partitions = reader.partitions(start_offset, offset)
        batches = [
            batch for partition in partitions for batch in reader.read(partition)
        ]
        lines_read += [
            line.decode() for batch in batches for line in batch["line"].tolist()
        ]
        assert sorted(lines_read) == sorted(lines_written)


def test_unchanged_files_are_not_reopened(tmp_path, monkeypatch):
    append(tmp_path / "log", "line\n")
    reader = growing_files._GrowingFilesStreamReader(
        str(tmp_path), from_end=False, split_bytes=100
    )
    offset = reader.latestOffset()
    monkeypatch.setattr(reader, "_checksum", None)
    assert reader.partitions(offset, reader.latestOffset()) == []


def test_tailing_from_end_skips_existing_lines(follow, tmp_path):
    log_path = tmp_path / "logs" / "access.log"
    append(log_path, make_access_line("/old") + "\n")
    assert follow(from_end=True) == []
    append(log_path, make_access_line("/new") + "\r\n")
    assert follow(from_end=True) == ["/new"]
