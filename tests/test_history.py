"""History jobs: incremental merges equal the batch history, gaps and islands, pairs."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from sluice.plans import history, merges
from tests.conftest import spark_rows

FOLDER = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_scd2_merge_equals_batch_history_and_is_idempotent(spark, scratch):
    batch = spark_rows(history.app_history_scd2(spark, FOLDER))
    merged = merges.scd2_daily_merge(spark, FOLDER, root=f"{scratch}/h")
    assert spark_rows(merged) == batch
    store = merges.Scd2Store(spark, f"{scratch}/h")
    hist = history.history(spark, FOLDER).select("appid", "run_date", "owners", "price", "discount", "ccu")
    last = hist.agg(F.max("run_date")).first()[0]
    store.merge(hist.where(F.col("run_date") == F.lit(last)), last)
    assert spark_rows(store.read()) == batch


def test_upsert_keeps_latest_row_per_app(spark, scratch):
    got = {r["appid"]: r for r in merges.serving_table_upsert(spark, FOLDER, root=f"{scratch}/u").collect()}
    h = history.history(spark, FOLDER)
    latest = h.groupBy("appid").agg(F.max("run_date").alias("d")).collect()
    assert len(got) == len(latest)
    for r in latest:
        assert got[r["appid"]]["last_run_date"] == r["d"]


def made_up_days(spark, folder, rows):
    """``app_snapshots`` of one invented app: day of March, hours after midnight, discount, ccu, owners."""
    snaps = [
        (1, dt.date(2024, 3, d), dt.datetime(2024, 3, d) + dt.timedelta(hours=h), "game", discount, ccu, owners, "999")
        for d, h, discount, ccu, owners in rows
    ]
    schema = "appid bigint, run_date date, fetched_at timestamp_ntz, name string, discount string, ccu bigint, owners string, price string"
    spark.createDataFrame(snaps, schema).write.parquet(f"{folder}/app_snapshots.parquet")


def test_discounts_break_on_gaps_and_compare_with_the_week_before(spark, scratch):
    days = [(1, 1, "10", 4, "a"), (2, 1, " 20", 8, None), (4, 1, "5", 3, "b"), (5, 1, "0", 2, "c"), (6, 1, "100", 5, "d"), (7, 1, "50", 6, "e"), (8, 1, "150", 9, "f")]
    made_up_days(spark, scratch, days)
    episodes = history.discount_episodes(spark, scratch).collect()
    assert sorted((r["start_date"].day, r["end_date"].day, r["days"], r["max_discount"]) for r in episodes) == [(1, 2, 2, 20), (4, 4, 1, 5), (6, 7, 2, 100)]
    lifts = history.discount_player_lift(spark, scratch).orderBy("start_date").drop("appid", "start_date", "end_date", "max_discount")
    assert [tuple(r) for r in lifts.collect()] == [(None, 6.0, None, None, None), (None, 3.0, None, None, "b"), (2.0, 5.5, 2.75, "c", "e")]


def test_late_rows_restate_a_run(spark, scratch):
    made_up_days(spark, scratch, [(1, 1, "0", 4, "a"), (1, 24, "0", 5, "a"), (2, 23, "0", 7, None), (2, 30, "0", 7, None), (3, 24, "0", None, "a")])
    got = history.late_restatement_per_run(spark, scratch).orderBy("run_date").drop("run_date").collect()
    assert [tuple(r) for r in got] == [(1, 1, 4, 5, 0, 1), (1, 1, 7, 7, 0, 0), (0, 1, 0, 0, 1, 0)]


def test_pairs_skip_missing_days_without_breaking(spark):
    pairs = history.ccu_day_over_day(spark, FOLDER)
    first_rows = history.history(spark, FOLDER).groupBy("appid").count()
    assert pairs.count() == history.history(spark, FOLDER).count() - first_rows.count()
