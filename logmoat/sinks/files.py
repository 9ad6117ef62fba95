"""File sinks. All writers except :func:`overwrite_daily_table` fail if the target path exists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.functions.times import utc_day

DAY_COLUMN = "day"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# RFC 4180 quoting with whitespace trimming disabled, so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIMESTAMP_FORMAT,
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return the written table."""
    rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def overwrite_daily_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by the UTC day of ``ts``, overwriting the previous run's output.

    Fails if the directory contains anything else, so a mistyped path cannot delete unrelated data.
    """
    spark = rows.sparkSession
    allowed_prefixes = (f"{DAY_COLUMN}=", "_SUCCESS", "_temporary")
    for name in filesystem.list_names(spark, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} is not the output of an earlier run: it holds {name}"
            )
    dated_df = rows.withColumn(DAY_COLUMN, utc_day("ts"))
    # Force static overwrite regardless of the session config, so stale partitions are removed.
    writer = dated_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(str(path), mode="overwrite", partitionBy=DAY_COLUMN)
    return spark.read.schema(dated_df.schema).parquet(str(path)).drop(DAY_COLUMN)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header and return the written table."""
    rows.write.options(**_CSV_OPTIONS).csv(str(path))
    # Use a null sentinel that cannot occur, so quoted empty cells are read as "" instead of null.
    reader = rows.sparkSession.read.options(**_CSV_OPTIONS, nullValue="\ufffe")
    return reader.schema(rows.schema).csv(str(path))


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row and return the written table."""
    rows.write.json(
        str(path), timestampFormat=_TIMESTAMP_FORMAT, ignoreNullFields=False
    )
    return rows.sparkSession.read.json(
        str(path), rows.schema, timestampFormat=_TIMESTAMP_FORMAT
    )


def write_lines(rows: DataFrame, path: str, *columns: str) -> None:
    """Write the given columns as tab-separated text lines."""
    rows.select(F.concat_ws("\t", *columns)).write.text(str(path))
