"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from logmoat import filesystem

SCHEMAS = {
    "web_requests": """request_id bigint, ip string, remote_user string, ts timestamp,
        method string, url string, proto string, status int, bytes bigint, referrer string,
        ua string""",
    "log_lines": "line_id bigint, log_file string, line_no bigint, line string",
    "http_captures": "capture_id bigint, label string, content string",
    "attack_windows": """window_id bigint, attacker_ip string, start_ts timestamp,
        end_ts timestamp, attack_type string""",
    "geo_ranges": "range_id bigint, ip_from bigint, ip_to bigint, country string, iso_code string",
    "site_rules": """rule_no bigint, rule_id string, name string, label string, severity int,
        mitre string, target string, regex string""",
    "agent_events": """event_id bigint, ts timestamp, source string, host string, agent_id string,
        actor string, action string, target string, name string, pid bigint, ppid bigint,
        parent_name string, exe string, cmdline string, remote_ip string, remote_port int,
        attrs_json string""",
    "ingest_batches": "batch_id bigint, route string, received_at timestamp, body string",
    "host_polls": """poll_id bigint, host string, polled_at timestamp, collector string,
        processes array<struct<pid bigint, ppid bigint, name string, exe string,
            cmdline array<string>, username string, create_time double>>,
        connections array<struct<pid bigint, status string, local_ip string, local_port int,
            remote_ip string, remote_port int>>,
        autoruns array<struct<hive string, subkey string, name string, command string>>,
        event_xml string""",
    "file_events": """change_id bigint, host string, ts timestamp, event_type string,
        src_path string, is_directory boolean""",
    "stored_alerts": """alert_id bigint, ts timestamp, host string, rule_id string, target string,
        severity string, score double, status string, hit_count bigint, reasons_json string,
        evidence_json string""",
    "alert_feedback": """feedback_id bigint, alert_id bigint, action string, remark string,
        ts timestamp""",
}
DEFAULT_BATCH_BYTES = 16 * 2**30

_REPARTITION_MIN_BYTES = 2**17
_REPARTITION_MAX_BYTES_PER_CORE = 2**25


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set ``spread`` before expensive per-row work; see :func:`_repartition_small_table`.
    """
    return read_parquet_table(spark, data_dir, name, SCHEMAS[name], spread)


def read_parquet_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a table like :func:`read_table`, but with an explicit schema."""
    path = _require_table_path(spark, data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    return _repartition_small_table(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream. If it is a directory, files added to it later are picked up."""
    path = _require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a single file only when its path is a glob pattern.
    df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return _repartition_small_table(df, path) if spread else df


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No such table: {path}")
    return path


def _repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table across all cores.

    A row group is read by one task, so a table with few row groups would leave most cores idle.
    Tables with enough files or bytes for every core are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(filesystem.file_sizes(df.sparkSession, path), cores))
    is_small = (
        _REPARTITION_MIN_BYTES <= sum(sizes) < cores * _REPARTITION_MAX_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small and len(sizes) < cores else df
