"""File-system queries through the session's Hadoop configuration (works for any Hadoop URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, dict]:
    """(path, options) for streaming a table: its own folder when it has one, else the parent
    folder filtered to the table's file name (new files of that name are picked up as they land)."""
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if is_dir(spark, table):
        return table, {}
    return folder, {"pathGlobFilter": f"{name}.parquet"}


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a ``column=value`` partition level directly under ``path`` (a listing, no scan)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)
