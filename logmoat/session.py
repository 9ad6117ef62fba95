"""Spark session setup."""

import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Required for correct results. Spark does not support setting these per expression.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are small but expensive to match, so coalesce shuffle partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches repeat the same stages; caching generated code avoids JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Microsecond timestamps have Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streams checkpoint in every batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column operator dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).parent
_SHIPPING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("logmoat")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so it need not be installed."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}.zip"
    )
    with _SHIPPING_LOCK:
        # A package that is not a directory was submitted as an archive and is already distributed.
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for file in _PACKAGE_DIR.rglob("*"):
                if file.suffix in (".py", ".toml"):
                    zip_file.writestr(
                        str(file.relative_to(_PACKAGE_DIR.parent)), file.read_bytes()
                    )
        spark.sparkContext.addPyFile(str(archive_path))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


@contextmanager
def in_background(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate its error."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def resolve_future(value: Result | Future[Result]) -> Result:
    """Wait for a future and return its result. Return any other value unchanged."""
    return value.result() if isinstance(value, Future) else value
