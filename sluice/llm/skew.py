"""Joining rows to what is known about their key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of the rows are joined apart from the others.
SHARE = 1000


def join_counted(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``known``, a stored table that has each ``key`` once and counts its rows as ``n``.

    Fewer than 1000 keys can have more than a thousandth of the rows each. Those are broadcast, so
    their rows stay where they are; the others are shuffled and fill no task much beyond its share.
    """
    total = known.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(known.where(F.col("n") * SHARE > total))
    rare = known.where(F.col("n") * SHARE <= total)
    return rows.join(common, key).unionByName(rows.join(common.select(key), key, "left_anti").join(rare, key))
