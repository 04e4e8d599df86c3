"""Each step of the daily run that can lose an app, on made-up rows, and every app of the stored runs."""

from __future__ import annotations

import datetime as dt
import json

from sluice.plans import dumps, ingest
from sluice.plans.losses import lost_apps_by_stage
from sluice.sources.tables import read_table
from tests.conftest import data_root

RUN = dt.date(2024, 3, 1)

# made-up dump lines by app; apps 1 and 2 are lost before the dump, and 3 has an unreadable line
LINES = {
    3: ["{'appid': 3, 'name': 'cut"],
    4: ["{'appid': 4, 'name': None, 'owners': 'few'},"],
    5: ["{'appid': 5, 'discount': '150', 'owners': 'few'},", "{'appid': 5, 'discount': '10', 'owners': None, 'name': None},"],
    6: ["{'appid': 6, 'discount': '10', 'name': '" + "x" * 256 + "'},", "{'appid': 6, 'discount': 'n/a'},"],
    7: ["{'appid': 7, 'discount': '150'},", "{'appid': 7, 'discount': '10', 'name': '" + "x" * 255 + "'},"] * 2,
}


def made_up_run(spark, folder):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    listing = json.dumps({str(i): {"appid": i} for i in range(1, 8)} | {"none": {"name": "no id"}})
    moment = dt.datetime(2024, 3, 1)
    save("catalog_pages", [(n, RUN, n, moment, 200, listing, None) for n in (1, 2)],
         "page_fetch_id bigint, run_date date, page_no int, fetched_at timestamp_ntz, http_status int, body string, error string")
    save("blocked_apps", [(1,), (1,), (None,)], "appid bigint")
    save("detail_responses", [(i, RUN, i, moment, 200, "{}" if i != 2 else "[]") for i in range(1, 8)],
         "request_id bigint, run_date date, appid bigint, requested_at timestamp_ntz, http_status int, body string")
    save("check_rules", [(1, "catalog", "between", "discount", 0.0, 100.0, None, 1.0, None)],
         "rule_id bigint, suite_name string, check_type string, column_name string, min_value double, max_value double, value_set array<string>, mostly double, note string")
    lines = [line for own in LINES.values() for line in own]
    # the same lines in a file of another day, and without one, belong to no listed run
    files = [(f"landing/run_date={RUN}/a.json", lines), ("landing/run_date=2024-03-02/a.json", LINES[7]), ("landing/a.json", ["{'appid': 3},"])]
    save("dump_lines", [(i, name, i, line) for i, (name, line) in enumerate((n, x) for n, own in files for x in own)],
         "line_id bigint, file_name string, line_no int, line string")


def test_each_step_can_lose_an_app(spark, scratch):
    made_up_run(spark, scratch)
    rows = lost_apps_by_stage(spark, scratch).collect()
    assert len(rows) == 7 and {r["run_date"] for r in rows} == {RUN}
    assert {r["appid"]: r["lost_at"] for r in rows} == {1: "blocked", 2: "detail", 3: "dump", 4: "transform", 5: "check", 6: "width", 7: None}


def test_agrees_with_the_jobs_of_the_run(spark):
    folder = str(data_root() / "sf0.001")
    lost = {(r["run_date"], r["appid"]): r["lost_at"] for r in lost_apps_by_stage(spark, folder).collect()}
    run = max(day for day, _ in lost)
    status = {r["appid"]: r["status"] for r in ingest.detail_fetch_landing(spark, folder, run).collect()}
    blocked = {r["appid"] for r in read_table(spark, folder, "blocked_apps").collect()}
    read = {r["appid"] for r in dumps.lossless_dump_ingest(spark, folder).where(f"file_name like '%run_date={run}%'").collect()}
    curated = {r["appid"] for r in dumps.dump_to_curated_parquet(spark, folder).collect()}
    for (day, app), stage in lost.items():
        if day == run:
            steps = [("blocked", app in blocked), ("detail", status.get(app) != "ok"), ("dump", app not in read), ("transform", app not in curated)]
            expected = next((name for name, gone in steps if gone), None)
            assert stage == expected if expected else stage in ("check", "width", None)
