"""Reader for the manually maintained CSV file of attack windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.text import trim_column
from logmoat.functions.times import utc_time
from logmoat.primitives.ordering import number_rows
from logmoat.sources.text_files import Paths, validate_paths


def read_attack_windows(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``attacker_ip``, ``start_ts``, ``end_ts`` and, if present, ``attack_type``.

    Timestamps are ISO 8601 and default to UTC. If there is no ``window_id`` column, IDs are
    assigned in file order, so that a later entry overrides an earlier one.
    """
    files = validate_paths(spark, paths)
    df = spark.read.csv(files, header=True, escape='"', enforceSchema=False)
    if "window_id" not in df.columns:
        file_order = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        df = number_rows(
            df.withColumn("file_order", file_order), ["file_order"], "index"
        )
        df = df.withColumn("window_id", F.col("index") + 1)
    attack_type = F.col("attack_type") if "attack_type" in df.columns else F.lit(None)
    return df.select(
        F.col("window_id").cast("bigint"),
        "attacker_ip",
        utc_time(trim_column("start_ts")).alias("start_ts"),
        utc_time(trim_column("end_ts")).alias("end_ts"),
        attack_type.cast("string").alias("attack_type"),
    )
