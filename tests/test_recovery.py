"""Rebuilding snapshots from landed responses, and jobs on empty tables. All rows are made up for the tests."""

import datetime as dt
import json

from sluice.plans import dumps, history, ingest
from sluice.plans.recovery import rebuild_history_from_landing

RUN, EARLIER = dt.date(2024, 3, 17), dt.date(2024, 3, 1)
RESPONSE = "request_id bigint, run_date date, appid bigint, requested_at timestamp_ntz, http_status int, body string"
SNAPSHOT = (
    "appid bigint, run_date date, fetched_at timestamp_ntz, name string, owners string, price string, discount string, "
    "ccu bigint, languages string, genre string, tags map<string, bigint>, publisher string"
)


def _body(**fields):
    return json.dumps({"name": "A", "ccu": 5, "price": "100", "tags": {"x": 1, "y": 2}} | fields)


def test_every_difference_from_the_stored_history_is_named(spark, scratch):
    at = [dt.datetime(2024, 3, 17, hour) for hour in range(4)]
    spark.createDataFrame([
        (1, RUN, 1, at[1], 200, _body()),
        (2, RUN, 2, at[1], 200, _body(ccu=1)),
        (3, RUN, 2, at[2], 200, _body(ccu=9, price=None)),
        (4, RUN, 2, at[3], 200, _body()[:-1]),
        (5, RUN, 3, at[1], 200, _body(tags=[])),
        (6, RUN, 4, at[1], 200, _body()),
        (7, RUN, 5, at[1], 502, None),
        (8, RUN, None, at[1], 200, _body()),
    ], RESPONSE).write.parquet(f"{scratch}/detail_responses.parquet")

    def stored(appid, run=RUN, tags=None):
        return appid, run, at[0], "A", None, "100", None, 5, None, None, tags, None

    tags = {"y": 2, "x": 1}
    spark.createDataFrame([
        stored(1, tags=tags), stored(2, tags=tags), stored(3), stored(5), stored(6, EARLIER), stored(None),
    ], SNAPSHOT).write.parquet(f"{scratch}/app_snapshots.parquet")
    expected = [(1, "same", []), (2, "changed", ["ccu", "price"]), (3, "same", []), (4, "restored", []), (5, "lost", [])]
    for _ in range(2):  # a rerun doubles nothing
        found = rebuild_history_from_landing(spark, scratch, f"{scratch}/rebuilt")
        assert [(r.appid, r.outcome, r.changed_fields) for r in found.orderBy("appid").collect()] == expected
        assert spark.read.parquet(f"{scratch}/rebuilt").count() == 4


def test_a_run_without_valid_responses_any_more_loses_its_old_records(spark, scratch):
    at = dt.datetime(2024, 3, 17, 1)
    spark.createDataFrame([(1, RUN, at, "A")], "appid bigint, run_date date, fetched_at timestamp_ntz, name string").selectExpr(
        "*", "null owners", "'100' price", "null discount", "5L ccu", "null languages", "null genre", "map('x', 1L, 'y', 2L) tags").write.parquet(
        f"{scratch}/app_snapshots.parquet")
    for body, outcome in ((_body(), "same"), (_body()[:-1], "lost")):
        spark.createDataFrame([(1, RUN, 1, at, 200, body)], RESPONSE).write.mode("overwrite").parquet(f"{scratch}/detail_responses.parquet")
        assert [r.outcome for r in rebuild_history_from_landing(spark, scratch, f"{scratch}/rebuilt").collect()] == [outcome]


def test_empty_tables_give_no_rows(spark, scratch):
    spark.createDataFrame([], RESPONSE).write.parquet(f"{scratch}/detail_responses.parquet")
    spark.createDataFrame([], SNAPSHOT).write.parquet(f"{scratch}/app_snapshots.parquet")
    spark.createDataFrame([], "line_id bigint, file_name string, line_no int, line string").write.parquet(f"{scratch}/dump_lines.parquet")
    assert rebuild_history_from_landing(spark, scratch).count() == 0
    assert ingest.extract_app_keys(spark, scratch).count() == 0
    assert history.snapshot_diff_between_runs(spark, scratch).count() == 0
    assert dumps.lossless_dump_ingest(spark, scratch).count() == 0
    assert dumps.dump_quarantine(spark, scratch).count() == 0
