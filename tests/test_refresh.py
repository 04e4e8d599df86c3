"""Daily refresh: publish behind the gate, reruns, restarts after every step, width refusal."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sluice import catalog
from sluice.operators.quality import GateFailed
from sluice.plans.refresh import STEPS, DailyRefresh, StopAfter
from sluice.sources.serving import SnapshotTable, WidthViolation

R1, R2 = dt.date(2024, 3, 16), dt.date(2024, 3, 17)
TS = dt.datetime(2024, 3, 16, 1, 0)


def body(appid, discount="0", owners="0 .. 20,000", name=None, languages="English, French"):
    # a made-up detail record
    return json.dumps({
        "appid": appid, "name": name or f"game {appid}", "developer": "d", "publisher": "p", "score_rank": "",
        "positive": 5, "negative": 1, "userscore": 0, "owners": owners, "average_forever": 0, "average_2weeks": 0,
        "median_forever": 0, "median_2weeks": 0, "price": "999", "initialprice": "999", "discount": discount,
        "ccu": 3, "languages": languages, "genre": "Indie", "tags": {"RPG": 2} if appid % 20 else [],
    })


def build_feed(spark, folder, r2_discount="0", wide_name=False):
    pages, responses, rid = [], [], 0
    for pid, (run, ids) in enumerate([(R1, [10, 20, 30, 40]), (R2, [10, 20, 30, 50])]):
        page = json.dumps({str(i): {"appid": i, "name": f"game {i}"} for i in ids})
        pages.append((pid * 2, run, 0, TS, 200, page, None))
        pages.append((pid * 2 + 1, run, 1, TS, 503, None, "503 Service Unavailable"))
        for i in ids:
            rid += 1
            responses.append((rid, run, i, TS, 1, 500, None, "500"))
            rid += 1
            disc = r2_discount if (run == R2 and i == 20) else "0"
            name = "x" * 300 if (wide_name and run == R2 and i == 30) else None
            responses.append((rid, run, i, TS + dt.timedelta(minutes=1), 2, 200, body(i, disc, name=name), None))
    spark.createDataFrame(pages, "page_fetch_id bigint, run_date date, page_no int, fetched_at timestamp_ntz, "
                          "http_status int, body string, error string").write.mode("overwrite").parquet(f"{folder}/catalog_pages.parquet")
    spark.createDataFrame(responses, "request_id bigint, run_date date, appid bigint, requested_at timestamp_ntz, attempt int, "
                          "http_status int, body string, error string").write.mode("overwrite").parquet(f"{folder}/detail_responses.parquet")
    spark.createDataFrame([(40, "test", TS)], "appid bigint, reason string, blocked_at timestamp_ntz").write.mode(
        "overwrite").parquet(f"{folder}/blocked_apps.parquet")
    rules = [
        (1, "catalog", "not_null", "appid", None, None, None, 1.0, "id could not be null"),
        (2, "catalog", "between", "discount", 0.0, 100.0, None, 1.0, None),
        (3, "catalog", "in_set", "owners", None, None, catalog.OWNER_BANDS, 1.0, None),
    ]
    spark.createDataFrame(rules, "rule_id bigint, suite_name string, check_type string, column_name string, min_value double, "
                          "max_value double, value_set array<string>, mostly double, note string").write.mode(
        "overwrite").parquet(f"{folder}/check_rules.parquet")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_then_gate_failure_keeps_table(spark, scratch):
    folder = f"{scratch}/feed"
    build_feed(spark, folder, r2_discount="150")
    root = f"{scratch}/out"
    first = DailyRefresh(spark, folder, R1, root).run_all()
    assert sorted(r["appid"] for r in first.collect()) == [10, 20, 30]  # 40 is blocked
    assert {r["languagesAbbs"] for r in first.collect()} == {"EN,FR"}
    assert first.columns == catalog.CURATED_COLUMNS
    job = DailyRefresh(spark, folder, R2, root)
    with pytest.raises(GateFailed):
        job.run_all()
    assert job.serving.current_version() == f"run_date={R1}"
    hist = spark.read.parquet(f"{root}/validation")
    assert hist.where(f"run_date = '{R2}'").count() == 3
    assert hist.where(f"run_date = '{R2}' AND NOT success").count() == 1


def test_rerun_gives_same_table(spark, scratch):
    folder = f"{scratch}/feed"
    build_feed(spark, folder)
    a = rows(DailyRefresh(spark, folder, R2, f"{scratch}/a").run_all())
    b = rows(DailyRefresh(spark, folder, R2, f"{scratch}/a").run_all())
    assert a == b and len(a) == 4


def test_restart_after_every_step_equals_one_run(spark, scratch):
    folder = f"{scratch}/feed"
    build_feed(spark, folder)
    once = rows(DailyRefresh(spark, folder, R2, f"{scratch}/once").run_all())
    job = DailyRefresh(spark, folder, R2, f"{scratch}/restarted")
    for step in STEPS:
        with pytest.raises(StopAfter):
            job.run_all(stop_after=step)
    final = rows(job.run_all())
    assert final == once
    assert spark.read.parquet(f"{scratch}/restarted/validation").count() == 3
    assert spark.read.json(f"{scratch}/restarted/serving/_commits").count() == 1


def test_wide_value_refuses_whole_load(spark, scratch):
    folder = f"{scratch}/feed"
    build_feed(spark, folder, wide_name=True)
    root = f"{scratch}/w"
    DailyRefresh(spark, folder, R1, root).run_all()
    with pytest.raises(WidthViolation):
        DailyRefresh(spark, folder, R2, root).run_all()
    assert SnapshotTable(spark, f"{root}/serving").current_version() == f"run_date={R1}"


def test_empty_snapshot_is_refused(spark, scratch):
    folder = f"{scratch}/feed"
    build_feed(spark, folder)
    spark.createDataFrame([(i, "all", TS) for i in (10, 20, 30, 50)], "appid bigint, reason string, blocked_at timestamp_ntz").write.mode(
        "overwrite").parquet(f"{folder}/blocked_apps.parquet")
    job = DailyRefresh(spark, folder, R2, f"{scratch}/e")
    with pytest.raises(GateFailed):
        job.run_all()
    assert job.serving.current_version() is None


def test_loading_a_version_again_replaces_its_rows(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table")
    for name in ("first", "corrected"):
        table.replace(spark.createDataFrame([(1, name)], "appid bigint, name string"), "run_date=2024-03-17")
        assert rows(table.read()) == [(1, name)]
