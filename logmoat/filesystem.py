"""Small-file I/O using the Hadoop FileSystem API, to support any path Spark can read."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of a file, or of each file in a directory tree."""
    fs, hadoop_path = _resolve(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    while file_statuses.hasNext():
        yield file_statuses.next().getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a small UTF-8 file, failing if it already exists unless ``replace`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(f"Already exists: {path}")
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Already exists: {target}")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")
