"""Key handling: blocklists, key extraction, batch union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_keys(df: DataFrame, blocked: DataFrame, key: str = "appid", blocked_key: str | None = None) -> DataFrame:
    """Rows whose key is not on the blocklist; rows with a null key pass.

    A ``left_anti`` join: listing an id twice blocks it once, and adaptive execution broadcasts the
    blocklist only when its measured size is under the broadcast threshold.
    """
    bk = blocked_key or key
    ids = blocked.select(F.col(bk).alias("_blocked_key")).where(F.col("_blocked_key").isNotNull()).distinct()
    return df.join(ids, df[key] == ids["_blocked_key"], "left_anti")


def extract_keys(df: DataFrame, key: str = "appid") -> DataFrame:
    """The key column of every row, null keys dropped, repeats kept."""
    return df.select(key).where(F.col(key).isNotNull())


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name; a column missing from a batch is filled with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
