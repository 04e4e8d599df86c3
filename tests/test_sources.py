"""Landed pages and responses: validity, unnesting, escapes, keys, outcomes."""

from __future__ import annotations

import datetime as dt
import json

from sluice.sources.details import fetch_outcomes, latest_valid_per_key, status_of, with_parsed_body
from sluice.sources.pages import page_errors, unnest_pages

TS = dt.datetime(2024, 3, 17, 1, 0)
PAGE_SCHEMA = "page_fetch_id bigint, run_date date, page_no int, fetched_at timestamp_ntz, http_status int, body string, error string"
RESP_SCHEMA = ("request_id bigint, run_date date, appid bigint, requested_at timestamp_ntz, attempt int, http_status int, "
               "body string, error string")
RUN = dt.date(2024, 3, 17)


def test_unnest_keeps_keys_escapes_and_null_ids(spark):
    # made-up page bodies: one with \u escapes, one cut short, one failed fetch, one record with a null id
    escaped = '{"10": {"appid": 10, "name": "Caf\\u00e9 \\u4e2d\\u6587", "price": 999, "discount": "5"}, "0": {"appid": null}}'
    plain = json.dumps({"20": {"appid": 20, "name": "Café 中文", "price": "0"}}, ensure_ascii=False)
    pages = spark.createDataFrame([
        (1, RUN, 0, TS, 200, escaped, None),
        (2, RUN, 1, TS, 200, plain, None),
        (3, RUN, 2, TS, 200, '{"30": {"appid": 30, "na', None),
        (4, RUN, 3, TS, 502, None, "502 Bad Gateway"),
        (5, RUN, 4, TS, 200, "[1, 2]", None),
    ], PAGE_SCHEMA)
    recs = {(r["page_fetch_id"], r["record_key"]): r for r in unnest_pages(pages).collect()}
    assert set(recs) == {(1, "10"), (1, "0"), (2, "20")}
    assert recs[(1, "10")]["name"] == "Café 中文" == recs[(2, "20")]["name"]
    assert recs[(1, "10")]["price"] == "999" and recs[(1, "10")]["discount"] == "5"
    assert recs[(1, "0")]["appid"] is None
    assert sorted(r["page_fetch_id"] for r in page_errors(pages).collect()) == [3, 4, 5]


def test_detail_outcomes(spark):
    ok = json.dumps({"appid": 1, "name": "a", "tags": []})
    later = json.dumps({"appid": 1, "name": "b", "tags": {"RPG": 3}})
    resp = spark.createDataFrame([
        (1, RUN, 1, TS, 1, 429, None, "429"),
        (2, RUN, 1, TS + dt.timedelta(seconds=5), 2, 200, ok, None),
        (3, RUN, 1, TS + dt.timedelta(seconds=9), 3, 200, later, None),
        (4, RUN, 2, TS, 1, 200, '{"appid": 2, "na', None),
        (5, RUN, 3, TS, 1, 500, None, "500"),
        (6, RUN, None, TS, 1, 200, ok, None),
    ], RESP_SCHEMA)
    out = {r["appid"]: r for r in fetch_outcomes(resp).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["attempts"] == 3 and out[1]["latest_valid_body"] == later
    status = {
        k: r for k, r in (
            (r["appid"], r["s"]) for r in fetch_outcomes(resp).select(
                "appid", status_of("attempts", "any_valid", "any_200").alias("s")).collect()
        )
    }
    assert status == {1: "ok", 2: "bad_body", 3: "failed"}
    latest = {r["appid"]: r["request_id"] for r in latest_valid_per_key(resp).collect()}
    assert latest == {1: 3}
    valid = {r["request_id"]: r["valid"] for r in with_parsed_body(resp).collect()}
    assert valid == {1: False, 2: True, 3: True, 4: False, 5: False, 6: True}


def test_text_after_the_json_value_is_not_valid(spark):
    from sluice.functions.json import is_single_value
    from sluice.sources.pages import unnest_pages

    cases = {'{"appid":1}': True, ' {"a":"]"} \n': True, '{"appid":1} xyz': False, '{"appid":1}}': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False, '{"a":': False}
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_single_value(df["body"])).collect()} == cases
    page = (1, dt.date(2024, 3, 1), 0, dt.datetime(2024, 3, 1), 200, '{"1":{"appid":1},"2":"oops","3":{"appid":3}}', None)
    pages = spark.createDataFrame([page], "page_fetch_id long, run_date date, page_no int, fetched_at timestamp, http_status int, body string, error string")
    assert sorted(r["appid"] for r in unnest_pages(pages).collect()) == [1, 3]


def test_number_text_has_no_line_break(spark):
    from sluice.functions.numbers import decimal_from_text

    df = spark.createDataFrame([("20\n",), ("20",)], "v string")
    assert [r[0] for r in df.select(decimal_from_text("v")).collect()] == [None, 20.0]


def test_text_that_looks_like_a_record_is_none(spark):
    # made up: one record, and two texts that begin like one
    body = r'{"1":{"appid":1},"2":"{oops","3":"{\"appid\": 5}"}'
    pages = spark.createDataFrame([(1, RUN, 0, TS, 200, body, None)], PAGE_SCHEMA)
    assert [(r["record_key"], r["appid"]) for r in unnest_pages(pages).collect()] == [("1", 1)]
