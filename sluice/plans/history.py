"""Jobs over the snapshot history: dedup, late arrivals, type-2 history, day-over-day changes.

All per-app work is a window partitioned by ``appid`` and ordered by ``run_date`` over the daily
history, where an app has at most one row per run: the group size is bounded by the number of
runs, whatever the skew of the raw rows. The daily history is computed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.numbers import int_from_text
from sluice.operators.snapshots import app_window, consecutive_pairs, current_catalog, null_safe_differs, snapshot_order
from sluice.plans.common import band_index, distinct_codes, history, language_codes, snapshots
from sluice.plans.sqlparts import BANDS_SQL, DAILY_HISTORY, LATEST_RUN, codes_sql, daily_history_cte, int_text
from sluice.sources.tables import latest_runs


def latest_snapshot_per_app_day(spark: SparkSession, folder: str) -> DataFrame:
    """One record per app and run: the latest fetch, late arrivals kept under their run."""
    return history(spark, folder)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows landed a day or more after their run date, with whole days late."""
    days = F.datediff(F.to_date("fetched_at"), F.col("run_date"))
    return (
        snapshots(spark, folder)
        .select("appid", "run_date", "fetched_at", days.cast("int").alias("days_late"))
        .where(F.col("days_late") >= 1)
    )


def version_starts(hist: DataFrame, tracked: list[str]) -> DataFrame:
    """History rows that open a type-2 version: an app's first row, or a change of a tracked value."""
    w = app_window()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | null_safe_differs(F.col(c), F.lag(c).over(w))
    first = F.lag("run_date").over(w).isNull()
    return hist.select("appid", "run_date", *tracked, (first | changed).alias("_opens")).where("_opens").drop("_opens")


def scd2_from_starts(starts: DataFrame, tracked: list[str]) -> DataFrame:
    """Number versions and close each at the next version's start."""
    w = app_window()
    nxt = F.lead("run_date").over(w)
    return starts.select(
        "appid",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("run_date").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *tracked,
    )


def app_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of owners, price, discount and ccu: one row per period of unchanged values."""
    tracked = catalog.TRACKED_COLUMNS
    return scd2_from_starts(version_starts(history(spark, folder, tracked), tracked), tracked)


def ccu_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Change in concurrent players of each app from its previous snapshot."""
    pairs = consecutive_pairs(history(spark, folder, ["ccu"]), ["ccu"])
    return pairs.select(
        "appid", "run_date", "prev_run_date", "ccu", "prev_ccu", (F.col("ccu") - F.col("prev_ccu")).alias("delta")
    )


def owner_band_jumps(spark: SparkSession, folder: str, min_bands: int = 2) -> DataFrame:
    """Apps rising ``min_bands`` or more owner bands between consecutive snapshots."""
    pairs = consecutive_pairs(history(spark, folder, ["owners"]), ["owners"])
    up = band_index("owners") - band_index("prev_owners")
    return pairs.select(
        "appid", F.col("prev_run_date").alias("from_date"), F.col("run_date").alias("to_date"),
        F.col("prev_owners").alias("from_owners"), F.col("owners").alias("to_owners"), up.cast("int").alias("bands_up"),
    ).where(F.col("bands_up") >= min_bands)


def owner_band_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How apps move between owner labels from one snapshot to the next (unchanged pairs included)."""
    pairs = consecutive_pairs(history(spark, folder, ["owners"]), ["owners"])
    return (
        pairs.where(F.col("owners").isNotNull() & F.col("prev_owners").isNotNull())
        .groupBy(F.col("prev_owners").alias("from_owners"), F.col("owners").alias("to_owners"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of an app's price (cents) between consecutive snapshots with a readable price."""
    priced = history(spark, folder, ["price"]).select("appid", "run_date", int_from_text("price").alias("p")).where(
        F.col("p").isNotNull()
    )
    w = app_window()
    return (
        priced.select("appid", "run_date", F.lag("p").over(w).alias("old_price"), F.col("p").alias("new_price"))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    )


def discount_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sales periods: maximal runs of consecutive calendar days on which an app was discounted.

    Gaps and islands: among an app's discounted days, ``run_date - row_number`` is constant
    exactly along consecutive dates.
    """
    d = int_from_text("discount")
    discounted = history(spark, folder, ["discount"]).select("appid", "run_date", d.alias("d")).where((F.col("d") >= 1) & (F.col("d") <= 100))
    island = F.date_sub(F.col("run_date"), F.row_number().over(app_window()).cast("int"))
    return (
        discounted.withColumn("_island", island)
        .groupBy("appid", "_island")
        .agg(
            F.min("run_date").alias("start_date"), F.max("run_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"), F.max("d").cast("int").alias("max_discount"),
        )
        .drop("_island")
    )


def discount_player_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sales bring players: mean players during each discount period and in the week before.

    Days on sale do not count towards the week before. ``owners_before`` and ``owners_after`` are
    the owner bands of the last row before the period and of its last day.
    """
    d = int_from_text("discount")
    daily = history(spark, folder, ["discount", "owners"]).withColumn("d", d).withColumn("sale", F.coalesce(d.between(1, 100), F.lit(False)))
    week = Window.partitionBy("appid").orderBy(F.unix_date("run_date")).rangeBetween(-7, -1)
    sales = daily.select(
        "appid", "run_date", "ccu", "owners", "d", "sale",
        F.avg(F.when(~F.col("sale"), F.col("ccu"))).over(week).alias("before"),
        F.lag("owners").over(app_window()).alias("last_owners"),
    ).where("sale")
    island = F.date_sub(F.col("run_date"), F.row_number().over(app_window()).cast("int"))
    periods = sales.withColumn("_island", island).groupBy("appid", "_island").agg(
        F.min("run_date").alias("start_date"), F.max("run_date").alias("end_date"), F.max("d").cast("int").alias("max_discount"),
        F.min_by("before", "run_date").alias("before_ccu"), F.avg("ccu").alias("during_ccu"),
        F.min_by("last_owners", "run_date").alias("owners_before"), F.max_by("owners", "run_date").alias("owners_after"),
    )
    return periods.select(
        "appid", "start_date", "end_date", "max_discount", "before_ccu", "during_ccu",
        F.try_divide("during_ccu", "before_ccu").alias("lift"), "owners_before", "owners_after",
    )


def late_restatement_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """How late arrivals change a run: its apps and players as known when its day ended, and now.

    Both states come from one aggregate over the raw rows; repeated rows change nothing.
    """
    values = ["owners", "price", "discount", "ccu"]
    keys = ["appid", "run_date"]
    snaps = snapshots(spark, folder).select(*keys, "name", "fetched_at", "ccu", "owners", "price", "discount").where("appid is not null")
    order = F.struct(*snapshot_order(snaps, keys))
    in_time = F.col("fetched_at") < F.date_add("run_date", 1).cast("timestamp_ntz")
    states = snaps.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.when(in_time, order)).alias("first"), F.max_by(F.struct(*values), order).alias("final")
    )
    known = F.col("first").isNotNull()
    return states.groupBy("run_date").agg(
        F.count_if(known).alias("apps_first"), F.count(F.lit(1)).alias("apps_final"),
        F.coalesce(F.sum("first.ccu"), F.lit(0)).cast("long").alias("ccu_first"),
        F.coalesce(F.sum("final.ccu"), F.lit(0)).cast("long").alias("ccu_final"),
        F.count_if(~known).alias("added"),
        F.count_if(known & null_safe_differs(F.col("first"), F.col("final"))).alias("revised"),
    )


def snapshot_diff_between_runs(spark: SparkSession, folder: str, run_a=None, run_b=None) -> DataFrame:
    """Apps added, removed or changed between two runs (default: the two latest runs)."""
    snaps = snapshots(spark, folder)
    if run_a is None or run_b is None:
        runs = latest_runs(snaps, 2)
        run_a, run_b = runs[0], runs[-1]
    cols = catalog.DIFF_COLUMNS
    sel = ["appid", *cols]

    def side(run, tag):
        latest = current_catalog(snaps.select(*[c for c in snaps.columns if c in {"appid", "run_date", "fetched_at", "ccu", *cols}]), run).select(*sel)
        return latest.select("appid", *[F.col(c).alias(f"{tag}_{c}") for c in cols], F.lit(True).alias(f"{tag}_present"))

    a, b = side(run_a, "a"), side(run_b, "b")
    j = a.join(b, "appid", "full_outer")

    def comparable(c, tag):
        v = F.col(f"{tag}_{c}")
        return F.array_sort(F.map_entries(v)) if c == "tags" else v

    diffs = F.filter(
        F.array(*[F.when(null_safe_differs(comparable(c, "a"), comparable(c, "b")), F.lit(c)) for c in sorted(cols)]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("a_present").isNull(), "added").when(F.col("b_present").isNull(), "removed").otherwise("changed")
    )
    out = j.select("appid", change.alias("change"), diffs.alias("_d"))
    return out.select(
        "appid", "change",
        F.when(F.col("change") == "changed", F.col("_d")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    ).where((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def catalog_growth_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: apps present, apps seen for the first time, apps missing since the previous run."""
    present = snapshots(spark, folder).where(F.col("appid").isNotNull()).select("appid", "run_date").distinct()
    # one row per run date: a table bounded by the number of runs, ordered in a single small task
    runs = present.select("run_date").distinct()
    runs = runs.select("run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_run"))
    w = app_window()
    flagged = present.select(
        "appid", "run_date",
        F.lag("run_date").over(w).isNull().alias("is_new"),
        F.lead("run_date").over(w).alias("app_next"),
    ).join(runs, "run_date")
    # each presence counts toward its own run; a presence not followed at the next run counts as
    # gone at that next run: one aggregate over both kinds of event
    gone = F.col("next_run").isNotNull() & (F.col("app_next").isNull() | (F.col("app_next") != F.col("next_run")))
    events = F.array(
        F.struct(F.col("run_date").alias("d"), F.lit(1).alias("a"), F.col("is_new").cast("int").alias("n"), F.lit(0).alias("g")),
        F.when(gone, F.struct(F.col("next_run").alias("d"), F.lit(0).alias("a"), F.lit(0).alias("n"), F.lit(1).alias("g"))),
    )
    return (
        flagged.select(F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(F.col("e.d").alias("run_date"))
        .agg(
            F.sum("e.a").cast("bigint").alias("apps"),
            F.sum("e.n").cast("bigint").alias("new_apps"),
            F.sum("e.g").cast("bigint").alias("gone_apps"),
        )
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

LATEST_SNAPSHOT_PER_APP_DAY_SQL = f"WITH {DAILY_HISTORY} SELECT * FROM daily"

LATE_ARRIVALS_SQL = """
SELECT appid, run_date, fetched_at, (CAST(fetched_at AS DATE) - run_date)::INTEGER AS days_late
FROM app_snapshots WHERE fetched_at >= run_date + INTERVAL 1 DAY
"""

APP_HISTORY_SCD2_SQL = f"""
WITH {daily_history_cte(["owners", "price", "discount"])},
f AS (
  SELECT appid, run_date, owners, price, discount, ccu,
    lag(run_date) OVER w IS NULL
    OR owners IS DISTINCT FROM lag(owners) OVER w OR price IS DISTINCT FROM lag(price) OVER w
    OR discount IS DISTINCT FROM lag(discount) OVER w OR ccu IS DISTINCT FROM lag(ccu) OVER w AS opens
  FROM daily WINDOW w AS (PARTITION BY appid ORDER BY run_date)),
s AS (SELECT * FROM f WHERE opens)
SELECT appid, (row_number() OVER w)::INTEGER AS version, run_date AS valid_from, lead(run_date) OVER w AS valid_to,
  lead(run_date) OVER w IS NULL AS is_current, owners, price, discount, ccu
FROM s WINDOW w AS (PARTITION BY appid ORDER BY run_date)
"""

CCU_DAY_OVER_DAY_SQL = f"""
WITH {daily_history_cte([])},
p AS (SELECT appid, run_date, lag(run_date) OVER w AS prev_run_date, ccu, lag(ccu) OVER w AS prev_ccu
      FROM daily WINDOW w AS (PARTITION BY appid ORDER BY run_date))
SELECT appid, run_date, prev_run_date, ccu, prev_ccu, ccu - prev_ccu AS delta FROM p WHERE prev_run_date IS NOT NULL
"""

OWNER_BAND_JUMPS_SQL = f"""
WITH {daily_history_cte(["owners"])},
p AS (SELECT appid, lag(run_date) OVER w AS from_date, run_date AS to_date, lag(owners) OVER w AS from_owners,
        owners AS to_owners FROM daily WINDOW w AS (PARTITION BY appid ORDER BY run_date)),
b AS (SELECT *, list_position({BANDS_SQL}, from_owners) AS fi, list_position({BANDS_SQL}, to_owners) AS ti
      FROM p WHERE from_date IS NOT NULL)
SELECT appid, from_date, to_date, from_owners, to_owners, (ti - fi)::INTEGER AS bands_up FROM b
WHERE fi IS NOT NULL AND ti IS NOT NULL AND ti - fi >= 2
"""

OWNER_BAND_TRANSITION_MATRIX_SQL = f"""
WITH {daily_history_cte(["owners"])},
p AS (SELECT lag(run_date) OVER w AS prev_run, lag(owners) OVER w AS from_owners, owners AS to_owners
      FROM daily WINDOW w AS (PARTITION BY appid ORDER BY run_date))
SELECT from_owners, to_owners, count(*)::BIGINT AS pairs FROM p
WHERE prev_run IS NOT NULL AND from_owners IS NOT NULL AND to_owners IS NOT NULL GROUP BY 1, 2
"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH {daily_history_cte(["price"])},
k AS (SELECT appid, run_date, {int_text('price')} AS p FROM daily),
l AS (SELECT appid, run_date, lag(p) OVER (PARTITION BY appid ORDER BY run_date) AS old_price, p AS new_price
      FROM k WHERE p IS NOT NULL)
SELECT * FROM l WHERE old_price IS NOT NULL AND old_price <> new_price
"""

DISCOUNT_EPISODES_SQL = f"""
WITH {daily_history_cte(["discount"])},
d AS (SELECT appid, run_date, {int_text('discount')} AS d FROM daily),
k AS (SELECT *, run_date - CAST(row_number() OVER (PARTITION BY appid ORDER BY run_date) AS INTEGER) AS island
      FROM d WHERE d BETWEEN 1 AND 100)
SELECT appid, min(run_date) AS start_date, max(run_date) AS end_date, count(*)::INTEGER AS days, max(d)::INTEGER AS max_discount
FROM k GROUP BY appid, island
"""

DISCOUNT_PLAYER_LIFT_SQL = f"""
WITH {daily_history_cte(["discount", "owners"])},
d AS (SELECT appid, run_date, ccu, owners, {int_text('discount')} AS d FROM daily),
k AS (SELECT *, run_date - CAST(row_number() OVER (PARTITION BY appid ORDER BY run_date) AS INTEGER) AS island
      FROM d WHERE d BETWEEN 1 AND 100),
e AS (SELECT appid, min(run_date) AS start_date, max(run_date) AS end_date, max(d)::INTEGER AS max_discount, avg(ccu) AS during_ccu
      FROM k GROUP BY appid, island),
b AS (SELECT e.appid, e.start_date, avg(d.ccu) AS before_ccu FROM e JOIN d ON d.appid = e.appid
        AND d.run_date >= e.start_date - 7 AND d.run_date < e.start_date AND (d.d BETWEEN 1 AND 100) IS NOT TRUE GROUP BY ALL),
o AS (SELECT e.appid, e.start_date, arg_max_null(d.owners, d.run_date) AS owners_before
      FROM e JOIN d ON d.appid = e.appid AND d.run_date < e.start_date GROUP BY ALL)
SELECT e.appid, e.start_date, e.end_date, max_discount, before_ccu, during_ccu,
  during_ccu / nullif(before_ccu, 0) AS lift, owners_before, d.owners AS owners_after
FROM e LEFT JOIN b USING (appid, start_date) LEFT JOIN o USING (appid, start_date)
JOIN d ON d.appid = e.appid AND d.run_date = e.end_date
"""

_RESTATED = ["owners", "price", "discount"]
LATE_RESTATEMENT_PER_RUN_SQL = f"""
WITH {daily_history_cte(_RESTATED)},
{daily_history_cte(_RESTATED, "first_state", "fetched_at < CAST(run_date + 1 AS TIMESTAMP)")}
SELECT d.run_date, count(f.appid)::BIGINT AS apps_first, count(*)::BIGINT AS apps_final,
  coalesce(sum(f.ccu), 0)::BIGINT AS ccu_first, coalesce(sum(d.ccu), 0)::BIGINT AS ccu_final,
  (count(*) - count(f.appid))::BIGINT AS added,
  count(*) FILTER (f.appid IS NOT NULL AND (f.owners IS DISTINCT FROM d.owners OR f.price IS DISTINCT FROM d.price
    OR f.discount IS DISTINCT FROM d.discount OR f.ccu IS DISTINCT FROM d.ccu))::BIGINT AS revised
FROM daily d LEFT JOIN first_state f ON f.appid = d.appid AND f.run_date = d.run_date GROUP BY d.run_date
"""

CATALOG_GROWTH_PER_RUN_SQL = """
WITH p AS (SELECT DISTINCT appid, run_date FROM app_snapshots WHERE appid IS NOT NULL),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM p)),
firsts AS (SELECT appid, min(run_date) AS first_run FROM p GROUP BY appid)
SELECT r.run_date,
  (SELECT count(*) FROM p WHERE p.run_date = r.run_date)::BIGINT AS apps,
  (SELECT count(*) FROM firsts f WHERE f.first_run = r.run_date)::BIGINT AS new_apps,
  coalesce((SELECT count(*) FROM p a WHERE a.run_date = r.prev
            AND NOT EXISTS (SELECT 1 FROM p b WHERE b.appid = a.appid AND b.run_date = r.run_date)), 0)::BIGINT AS gone_apps
FROM runs r
"""

_RUN_A = "(SELECT max(run_date) FROM app_snapshots WHERE run_date < (SELECT max(run_date) FROM app_snapshots))"

SNAPSHOT_DIFF_BETWEEN_RUNS_SQL = f"""
WITH {daily_history_cte(list(catalog.DIFF_COLUMNS))},
a AS (SELECT * FROM daily WHERE run_date = {_RUN_A}),
b AS (SELECT * FROM daily WHERE run_date = {LATEST_RUN}),
j AS (SELECT coalesce(a.appid, b.appid) AS appid, a.appid IS NOT NULL AS in_a, b.appid IS NOT NULL AS in_b,
  list_filter([{", ".join(
      f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" if c != "tags" else
      "CASE WHEN list_sort(map_entries(a.tags)) IS DISTINCT FROM list_sort(map_entries(b.tags)) THEN 'tags' END"
      for c in sorted(catalog.DIFF_COLUMNS))}], lambda x: x IS NOT NULL) AS d
  FROM a FULL OUTER JOIN b ON a.appid = b.appid)
SELECT appid, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_a AND in_b THEN d ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT (in_a AND in_b) OR len(d) > 0
"""


def language_support_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and language code: apps of that run supporting it (each app once per code).

    The trend companion of ``games_per_language``, over the daily history rather than one run;
    blocked apps are not removed, since the blocklist is a fetch-time decision of later runs.
    """
    hist = history(spark, folder, ["languages"])
    return (
        hist.select("run_date", F.explode(distinct_codes(language_codes())).alias("language"))
        .groupBy("run_date", "language")
        .agg(F.count(F.lit(1)).alias("apps"))
    )


LANGUAGE_SUPPORT_TREND_SQL = f"""
WITH {daily_history_cte(["languages"])},
c AS (SELECT run_date, unnest({codes_sql()}) AS language FROM daily)
SELECT run_date, language, count(*)::BIGINT AS apps FROM c GROUP BY run_date, language
"""
