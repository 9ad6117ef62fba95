"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROOT_LOCK = threading.Lock()
_MATERIALIZED_FRAMES: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="logmoat-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint.

    A DataFrame already materialized by this function or :func:`stage` is returned unchanged.
    """
    checkpoint_root(rows.sparkSession)
    return (
        rows if rows in _MATERIALIZED_FRAMES else _mark_materialized(rows.checkpoint())
    )


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so reads of wide rows can use column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    return _mark_materialized(spark.read.schema(rows.schema).parquet(path))


def _mark_materialized(rows: DataFrame) -> DataFrame:
    _MATERIALIZED_FRAMES.add(rows)
    return rows
