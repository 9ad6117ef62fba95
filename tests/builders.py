"""Builders for small input tables. Omitted columns use defaults; IDs are sequential from 1."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmoat.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 10, tzinfo=UTC)

_DEFAULTS = {
    "web_requests": {
        "ip": "198.18.0.1",
        "ts": START,
        "method": "GET",
        "url": "/",
        "status": 200,
        "bytes": 0,
        "ua": "Browser/1",
    },
    "agent_events": {"ts": START, "source": "agent_process", "host": "desk-1"},
    "ingest_batches": {"route": "agent", "received_at": START},
    "host_polls": {"host": "desk-1", "polled_at": START},
    "file_events": {
        "host": "desk-1",
        "ts": START,
        "event_type": "modified",
        "src_path": "C:\\notes.txt",
        "is_directory": False,
    },
    "stored_alerts": {
        "ts": START,
        "host": "desk-1",
        "rule_id": "EP-FILE-001",
        "target": "share",
        "severity": "HIGH",
        "score": 61.0,
        "status": "open",
        "hit_count": 1,
    },
    "alert_feedback": {"ts": START},
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test week."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    defaults = _DEFAULTS.get(table_name, {})
    records = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(table_name: str, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def log_lines(**lines_by_file: list[str]) -> list[dict]:
    return [
        {"log_file": file_name, "line_no": line_no, "line": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_access_line(
    url="/", ip="198.18.0.1", second=0, method="GET", status=200, ua="Browser/1"
) -> str:
    timestamp = f"{at(second):%d/%b/%Y:%H:%M:%S %z}"
    return f'{ip} - - [{timestamp}] "{method} {url} HTTP/1.1" {status} 10 "-" "{ua}"'


def make_posted_batch(
    *events: object, second: float = 0, route: str = "agent", **body_fields: object
) -> dict:
    body = json.dumps({**body_fields, "events": events})
    return {"route": route, "received_at": at(second), "body": body}
