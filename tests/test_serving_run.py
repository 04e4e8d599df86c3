"""The run from the source to a named table: landing, stops, quarantine, and whole replacement."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice import catalog
from sluice.operators.quality import GateFailed
from sluice.plans.serving_run import DETAILS, PAGES, ApiSource, ServingRun
from sluice.sources.fetch import paged_source
from sluice.sources.named import replace_table
from tests.test_fetch import FileTransport

RUN = dt.date(2024, 3, 17)


def put(folder: Path, name: str, record: dict | str) -> None:
    (folder / f"{name}.json").write_text(record if isinstance(record, str) else json.dumps(record))


@pytest.fixture
def api(scratch) -> Path:
    """A made-up API as files: app 30 fails, 40 has a bad discount, 50 a wide name, 60 is blocked, 70 is cut short."""
    folder = Path(scratch) / "api"
    folder.mkdir()
    put(folder, "page-0", {str(k): {"appid": k} for k in (10, 20, 30, 40)})
    put(folder, "page-1", {"10": {"appid": 10}, "0": {"appid": None}, "50": {"appid": 50}, "60": {"appid": 60}, "70": {"appid": 70}})
    good = {"discount": "5", "owners": catalog.OWNER_BANDS[0], "languages": "English, French", "name": "a game"}
    put(folder, "app-10", good)
    put(folder, "app-20", good | {"name": None})
    put(folder, "app-40", good | {"discount": "150"})
    put(folder, "app-50", good | {"name": "x" * 256})
    put(folder, "app-60", good)
    put(folder, "app-70", '{"name": "cut')
    return folder


def serving_run(spark, api, scratch, table, source=None):
    rules = spark.createDataFrame(
        [(1, "catalog", "not_null", "appid", None, None, None, 1.0, None), (2, "catalog", "between", "discount", 0.0, 100.0, None, 1.0, None),
         (3, "catalog", "in_set", "owners", None, None, catalog.OWNER_BANDS, 1.0, None)],
        "rule_id bigint, suite_name string, check_type string, column_name string, min_value double, max_value double, "
        "value_set array<string>, mostly double, note string")
    source = source or ApiSource("file://api/page-{key}", "file://api/app-{key}", FileTransport(str(api)), retries=1)
    return ServingRun(spark, source, spark.range(3).withColumnRenamed("id", "key"), spark.createDataFrame([(60,)], "appid bigint"),
                      rules, RUN, table, f"{scratch}/run")


class Stopping:
    """Passes requests on, notes their keys, and fails once a number of calls is reached."""

    def __init__(self, source, calls: int | None = None):
        self.source, self.calls, self.asked = source, calls, {PAGES: [], DETAILS: []}

    def request(self, kind, keys):
        if self.calls is not None:
            self.calls -= 1
            if self.calls < 0:
                raise ConnectionError("stopped for the test")
        self.asked[kind] += [r["key"] for r in keys.collect()]
        return self.source.request(kind, keys)


def test_good_rows_replace_the_table_and_bad_ones_are_explained(spark, api, scratch):
    job = serving_run(spark, api, scratch, "serving_test.first")
    rows = {r["appid"]: r for r in job.execute().collect()}
    assert set(rows) == {10, 20} and rows[10]["languagesAbbs"] == "EN,FR"
    assert spark.table("serving_test.first").columns == catalog.CURATED_COLUMNS
    _, quarantined = job.curate()
    assert {r["appid"]: r["reasons"] for r in quarantined.collect()} == {40: ["between discount"], 50: ["wider than 255: name"]}
    unanswered = spark.read.parquet(job.path("unanswered")).collect()
    assert {(r["kind"], r["key"]) for r in unanswered} == {(PAGES, 2), (DETAILS, 30), (DETAILS, 70)}
    assert job.answers(DETAILS).where("key = 30").count() == 2  # failed answers are landed too
    assert job.check(job.curate()[0]).where("success").count() == 3


def test_after_a_stop_only_what_has_no_valid_answer_is_requested(spark, api, scratch):
    source = serving_run(spark, api, scratch, "serving_test.stops").source
    first = Stopping(source, calls=3)  # the pages and two parts of the details
    with pytest.raises(ConnectionError):
        serving_run(spark, api, scratch, "serving_test.stops", first).execute()
    assert not spark.catalog.tableExists("serving_test.stops")
    second = Stopping(source)
    serving_run(spark, api, scratch, "serving_test.stops", second).execute()
    assert second.asked[PAGES] == [2]
    valid = {10, 20, 40, 50}
    assert not valid & set(first.asked[DETAILS]) & set(second.asked[DETAILS])
    assert valid <= set(first.asked[DETAILS]) | set(second.asked[DETAILS])
    third = Stopping(source)
    again = serving_run(spark, api, scratch, "serving_test.stops", third).execute()
    assert {r["appid"] for r in again.collect()} == {10, 20}
    assert (third.asked[PAGES], sorted(third.asked[DETAILS])) == ([2], [30, 70])


def test_landing_counts_its_answers(spark, api, scratch):
    job = serving_run(spark, api, scratch, "serving_test.counts")
    assert job.land(PAGES, job.pages) == {"answers": 4, "failed": 2}
    assert job.land(PAGES, job.pages) == {"answers": 2, "failed": 2}


def test_a_run_without_good_rows_keeps_the_old_table(spark, api, scratch):
    serving_run(spark, api, scratch, "serving_test.kept").execute()
    for k in (10, 20):
        put(api, f"app-{k}", {"discount": "n/a"})
    with pytest.raises(GateFailed):
        serving_run(spark, api, f"{scratch}/next", "serving_test.kept").execute()
    assert {r["appid"] for r in spark.table("serving_test.kept").collect()} == {10, 20}


def test_a_load_that_fails_leaves_the_table_alone(spark, scratch):
    rows = spark.range(4).withColumn("name", F.lit("a"))
    assert replace_table(rows, "serving_test.whole", f"{scratch}/t").count() == 4
    with pytest.raises(Exception, match="made to fail"):
        replace_table(rows.withColumn("name", F.when(F.col("id") == 3, F.raise_error(F.lit("made to fail"))).otherwise("b").cast("string")),
                      "serving_test.whole", f"{scratch}/t")
    with pytest.raises(ValueError, match="columns"):
        replace_table(rows.drop("name"), "serving_test.whole", f"{scratch}/t")
    assert spark.table("serving_test.whole").where("name = 'a'").count() == 4
    assert replace_table(rows.select("name", "id").limit(1), "serving_test.whole", f"{scratch}/t").columns == ["id", "name"]
    assert spark.table("serving_test.whole").count() == 1


def test_pages_load_as_a_data_source(spark, api):
    spark.dataSource.register(paged_source(FileTransport(str(api))))
    pages = spark.read.format("paged_listing").options(url="file://api/page-{key}", pages="3", retries="1").load()
    assert pages.rdd.getNumPartitions() == 3
    found = {(r["page_no"], r["attempt"]): (r["http_status"], r["body"] is not None, r["error"]) for r in pages.collect()}
    assert found == {(0, 1): (200, True, None), (1, 1): (200, True, None),
                     (2, 1): (503, False, "503 Service Unavailable"), (2, 2): (503, False, "503 Service Unavailable")}
