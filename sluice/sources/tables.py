"""Loading the feed's tables and resolving run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def latest_run(df: DataFrame, column: str = "run_date") -> dt.date:
    """The latest run date present in ``df``: a one-column scan reduced to a single value.

    An empty table has no run; the date given for it, 1970-01-01, selects an empty batch.
    """
    return df.agg(F.max(column)).first()[0] or dt.date(1970, 1, 1)


def latest_runs(df: DataFrame, n: int, column: str = "run_date") -> list[dt.date]:
    """The ``n`` latest distinct run dates, oldest first (one row per run date reaches the driver).

    For an empty table, the same date as ``latest_run``.
    """
    rows = df.select(column).distinct().orderBy(F.col(column).desc()).limit(n).collect()
    return sorted(r[0] for r in rows) or [dt.date(1970, 1, 1)]


def resolve_run(df: DataFrame, run_date: str | dt.date | None, column: str = "run_date") -> dt.date:
    """``run_date`` as a date; when omitted, the latest run present in ``df``."""
    return latest_run(df, column) if run_date is None else as_date(run_date)
