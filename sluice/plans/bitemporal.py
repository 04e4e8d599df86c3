"""What was believed when: the type-2 history of every app with the time each version was known."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sluice import catalog
from sluice.operators import beliefs
from sluice.operators.snapshots import latest_per_key, snapshot_order
from sluice.plans.common import snapshots

# the sweep travels with the task, so executors need not have this package installed
cloudpickle.register_pickle_by_value(beliefs)


def bitemporal_app_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each app's owners, price, discount and players, with the period they were known.

    The rows known at a moment are the type-2 history that the fetches up to then give; those
    without ``known_to`` are today's history. A version that late data removes and later data
    brings back has two rows. Fetches without an app id or a time are left out.

    Repeated fetches are combined before the shuffle by app; each task then passes its apps in the
    order of arrival and holds one app's days at a time.
    """
    tracked = catalog.TRACKED_COLUMNS
    keys = ["appid", "run_date", "fetched_at"]
    snaps = snapshots(spark, folder).select(*keys, "name", "ccu", "owners", "price", "discount").dropna(subset=keys)
    fetches = latest_per_key(snaps, keys, snapshot_order(snaps, keys)).select("appid", "fetched_at", "run_date", *tracked)
    kinds = dict(fetches.dtypes)
    columns = {
        "appid": "appid", "valid_from": "run_date", "valid_to": "run_date", **{c: c for c in tracked},
        "known_from": "fetched_at", "known_to": "fetched_at",
    }
    ordered = fetches.repartition("appid").sortWithinPartitions("appid", "fetched_at")
    return ordered.mapInArrow(beliefs.believed_versions, ", ".join(f"{name} {kinds[source]}" for name, source in columns.items()))


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

_VALUES = ", ".join(catalog.TRACKED_COLUMNS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in catalog.TRACKED_COLUMNS)

# the whole history is worked out anew for every moment at which something arrived
BITEMPORAL_APP_HISTORY_SQL = f"""
WITH moments AS (SELECT appid, fetched_at AS moment, row_number() OVER (PARTITION BY appid ORDER BY fetched_at) AS nr
                 FROM (SELECT DISTINCT appid, fetched_at FROM app_snapshots WHERE appid IS NOT NULL)),
known AS (
  SELECT m.moment, m.nr, s.appid, s.run_date, {_VALUES} FROM moments m JOIN app_snapshots s ON s.appid = m.appid AND s.fetched_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY s.appid, m.nr, s.run_date ORDER BY s.fetched_at DESC, ccu DESC NULLS LAST,
    name DESC NULLS LAST, owners DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST) = 1),
starts AS (SELECT *, lag(run_date) OVER w IS NULL OR {_CHANGED} AS opens FROM known WINDOW w AS (PARTITION BY appid, nr ORDER BY run_date)),
versions AS (SELECT appid, moment, nr, run_date AS valid_from, {_VALUES},
               lead(run_date) OVER (PARTITION BY appid, nr ORDER BY run_date) AS valid_to FROM starts WHERE opens),
periods AS (SELECT *, nr - row_number() OVER (PARTITION BY appid, valid_from, valid_to, {_VALUES} ORDER BY nr) AS period FROM versions),
believed AS (SELECT appid, valid_from, valid_to, {_VALUES}, min(moment) AS known_from, max(nr) AS last_nr
             FROM periods GROUP BY appid, valid_from, valid_to, {_VALUES}, period)
SELECT b.appid, valid_from, valid_to, {_VALUES}, known_from, m.moment AS known_to
FROM believed b LEFT JOIN moments m ON m.appid = b.appid AND m.nr = b.last_nr + 1
"""
