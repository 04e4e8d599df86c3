"""Tables of the session's catalogue, replaced whole and read by their schema-qualified name.

A snapshot is written to a folder of its own first; then one change in the catalogue points the
table to it. Readers see the old rows or the new ones, and a failed write leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Make ``df`` the whole contents of table ``name`` (``schema.table``), and return the table.

    Snapshots are kept under ``folder``. A missing schema or table is created. The columns of an
    existing table are matched by name and type; others refuse the load.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists:
        kinds = {f.name: f.dataType for f in df.schema}
        columns = spark.table(name).schema
        if kinds != {f.name: f.dataType for f in columns}:
            raise ValueError(f"columns of {name} are {columns.simpleString()}, not {df.schema.simpleString()}")
        df = df.select(columns.names)
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if exists:
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION {_text(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(name.rpartition('.')[0])} LOCATION {_text(folder)}")
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet LOCATION {_text(path)}")
    return spark.table(name)


def empty_table(spark: SparkSession, schema: str, name: str, folder: str) -> DataFrame:
    """The table ``name`` without rows, unless it exists already."""
    return spark.table(name) if spark.catalog.tableExists(name) else replace_table(spark.createDataFrame([], schema), name, folder)
