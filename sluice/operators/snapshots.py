"""Snapshot deduplication and history.

* ``daily_history``: one row per (app, run), the latest fetch; late arrivals stay under their run.
* ``current_catalog``: the same for one run, the input of every catalog report.
* ``consecutive_pairs``: each history row beside the same app's previous row.

Deduplication uses ``max_by`` in a grouped aggregate rather than a window: the aggregate combines
on the map side, so a key repeated many times is reduced before the shuffle instead of landing in
one task. Windows are used only per app over the run dates, a group bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of preference among fetches of one app and run: latest fetch, then more players, then name.
LATEST_ORDER = ("fetched_at", "ccu", "name")


def snapshot_order(df: DataFrame, keys: list[str]) -> list:
    """``LATEST_ORDER`` followed by every other column, so the choice is deterministic even between
    distinct rows that tie on the preferred columns (a map ranks by presence, then size)."""
    rest: list = []
    for f in df.schema.fields:
        if f.name in keys or f.name in LATEST_ORDER:
            continue
        if f.dataType.simpleString().startswith("map"):
            rest += [F.col(f.name).isNotNull().alias(f"{f.name}_present"), F.size(f.name).alias(f"{f.name}_size")]
        else:
            rest.append(f.name)
    return [c for c in LATEST_ORDER if c in df.columns] + rest


def latest_per_key(df: DataFrame, keys: list[str], order) -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct. Column order is preserved."""
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*[F.col(k) if k in keys else F.col("_row")[k].alias(k) for k in df.columns])


def daily_history(snapshots: DataFrame) -> DataFrame:
    """One row per (appid, run_date), the latest fetch; rows without an app id are dropped."""
    keys = ["appid", "run_date"]
    return latest_per_key(snapshots.where(F.col("appid").isNotNull()), keys, snapshot_order(snapshots, keys))


def current_catalog(snapshots: DataFrame, run_date) -> DataFrame:
    """The catalog as of one run: one row per app of that run, the latest fetch.

    The run filter reaches the Parquet scan as a pushed filter.
    """
    batch = snapshots.where((F.col("run_date") == F.lit(run_date)) & F.col("appid").isNotNull())
    return latest_per_key(batch, ["appid"], snapshot_order(batch, ["appid"]))


def app_window(order: str = "run_date") -> Window:
    return Window.partitionBy("appid").orderBy(order)


def consecutive_pairs(history: DataFrame, columns: list[str], order: str = "run_date") -> DataFrame:
    """Each history row with ``prev_<c>`` of the same app's row at the greatest earlier ``order``.

    An app's first row has no predecessor and is dropped. Gaps between runs do not break a pair.
    """
    w = app_window(order)
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in [order, *columns]]
    return (
        history.select("appid", order, *columns, *prev)
        .where(F.col(f"prev_{order}").isNotNull())
    )


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, null equal to null."""
    return ~a.eqNullSafe(b)
