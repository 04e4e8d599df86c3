"""A daily run from the source to a named table.

Pages and details are requested and every answer is landed, failed ones too. What is requested is
worked out from the landed answers: a run that was stopped asks again only for what has no valid
answer yet. The details become curated rows; rows that break a rule or do not fit the table's columns
are quarantined with their reasons, and the others replace the table if they pass the suite.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.numbers import timestamp_ntz_literal
from sluice.operators.keys import exclude_keys
from sluice.operators.quality import GateFailed, check_condition, load_suite, publish_if_passed, validate
from sluice.plans.common import curate
from sluice.plans.refresh import curated_rows_sql
from sluice.plans.sqlparts import PAGE_RUN, VALID_BODY, VALID_PAGES, suite_cells_sql
from sluice.session import work_path
from sluice.sources.details import record_columns, with_parsed_body
from sluice.sources.fetch import Transport, fetch
from sluice.sources.fs import exists
from sluice.sources.landing import write_counted
from sluice.sources.named import empty_table, replace_table
from sluice.sources.pages import unnest_pages
from sluice.sources.results import ResultHistory, run_name_of
from sluice.sources.tables import read_table, resolve_run

ANSWERS = "key bigint, attempt int, answered_at timestamp_ntz, http_status int, body string, error string"
PAGES, DETAILS = "pages", "details"
#: Details are requested in this many parts; a stop loses the answers of one part at most.
PARTS = 4
_CURATED = ", ".join(
    f"{name} {dict(catalog.DETAIL_FIELDS).get(name, 'string')}" for name in catalog.CURATED_COLUMNS)


class Source(Protocol):
    """What pages and details are requested from."""

    def request(self, kind: str, keys: DataFrame) -> DataFrame:
        """Every answer (``ANSWERS``) to requests for the column ``key``, each repeated until one is valid."""


class ApiSource:
    """Requests over a transport; the URLs have ``{key}`` for the page number and the app id."""

    def __init__(self, page_url: str, detail_url: str, transport: Transport, partitions: int = 4, retries: int = 2, backoff: float = 0.0):
        self.urls = {PAGES: page_url, DETAILS: detail_url}
        self.transport, self.partitions, self.retries, self.backoff = transport, partitions, retries, backoff

    def request(self, kind: str, keys: DataFrame) -> DataFrame:
        found = fetch(keys, "key", self.urls[kind], self.transport, self.partitions, self.retries, self.backoff)
        return found.select(
            F.col("key").cast("bigint").alias("key"), "attempt", F.col("requested_at").alias("answered_at"), "http_status", "body", "error")


class KeptSource:
    """Answers kept from earlier requests, given again one by one in their order.

    ``answers`` has a table for each kind, with ``key``, ``answered_at``, ``id`` (which orders answers
    of the same time), ``http_status``, ``body`` and ``error``.
    """

    def __init__(self, answers: dict[str, DataFrame]):
        self.answers = answers

    def request(self, kind: str, keys: DataFrame) -> DataFrame:
        order = Window.partitionBy("key").orderBy("answered_at", "id")
        earlier = F.max("valid").over(order.rowsBetween(Window.unboundedPreceding, -1))
        given = with_parsed_body(self.answers[kind].join(keys, "key", "left_semi")).withColumns(
            {"attempt": F.row_number().over(order), "answered": F.coalesce(earlier, F.lit(False))})
        return given.where(~F.col("answered")).select("key", "attempt", "answered_at", "http_status", "body", "error")


def quarantine_reasons(rows: DataFrame, checks, width: int) -> Column:
    """Per row, the rules that find it unexpected and the text columns that are too wide, as texts."""
    broken = [F.when(check_condition(c, rows)[1], F.lit(f"{c.check_type} {c.column}")) for c in checks]
    wide = [F.when(F.char_length(name) > width, F.lit(f"wider than {width}: {name}")) for name, kind in rows.dtypes if kind == "string"]
    return F.array_compact(F.array(*broken, *wide))


class ServingRun:
    """One run; with the same ``root`` a second one resumes or repeats it."""

    def __init__(self, spark: SparkSession, source: Source, pages: DataFrame, blocked: DataFrame, rules: DataFrame,
                 run: dt.date, table: str, root: str, suite: str = catalog.GATE_SUITE):
        self.spark, self.source, self.run, self.table, self.root = spark, source, run, table, root.rstrip("/")
        self.pages, self.blocked, self.suite = pages, blocked, suite
        self.checks = load_suite(rules, suite)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run_date={self.run}"

    def answers(self, kind: str) -> DataFrame:
        """Everything landed so far, with ``valid`` and ``parsed``."""
        path = self.path(kind)
        landed = self.spark.read.schema(ANSWERS).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], ANSWERS)
        return with_parsed_body(landed)

    def valid_answers(self, kind: str) -> DataFrame:
        """The latest valid answer for each key."""
        valid = self.answers(kind).where("valid")
        rest = [c for c in valid.columns if c != "key"]
        return valid.groupBy("key").agg(F.max_by(F.struct(*rest), F.struct("answered_at", "attempt")).alias("r")).select("key", "r.*")

    def land(self, kind: str, keys: DataFrame, parts: int = 1) -> dict[str, int]:
        """Request the keys that have no valid landed answer, and land what comes; returns how many came, and failed."""
        counts = {"answers": F.count(F.lit(1)), "failed": F.count_if(F.col("http_status") != 200)}
        total = dict.fromkeys(counts, 0)
        for part in range(parts):
            wanted = keys.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
            wanted = wanted.join(self.answers(kind).where("valid").select("key"), "key", "left_anti")
            landed = write_counted(self.source.request(kind, wanted), self.path(kind), counts)
            total = {name: total[name] + landed[name] for name in counts}
        return total

    def listed_apps(self) -> DataFrame:
        """Each app id on a valid page once, without blocked ones, as ``key``."""
        pages = self.valid_answers(PAGES).select(
            F.col("key").alias("page_fetch_id"), F.lit(self.run).alias("run_date"), F.col("key").alias("page_no"),
            F.col("answered_at").alias("fetched_at"), "http_status", "body", "error")
        apps = unnest_pages(pages, [("appid", "bigint")]).where("appid is not null").select("appid").distinct()
        return exclude_keys(apps, self.blocked, "appid").withColumnRenamed("appid", "key")

    def report_unanswered(self, apps: DataFrame) -> DataFrame:
        """Store and return ``kind``, ``key`` and ``last_error`` of pages and apps without a valid answer."""
        def missing(kind: str, keys: DataFrame) -> DataFrame:
            per_key = self.answers(kind).groupBy("key").agg(
                F.max("valid").alias("valid"), F.max_by("error", F.struct("answered_at", "attempt")).alias("last_error"))
            return keys.join(per_key, "key", "left").where("valid is null or not valid").select(F.lit(kind).alias("kind"), "key", "last_error")

        missing(PAGES, self.pages).unionByName(missing(DETAILS, apps)).write.mode("overwrite").parquet(self.path("unanswered"))
        return self.spark.read.parquet(self.path("unanswered"))

    def curate(self) -> tuple[DataFrame, DataFrame]:
        """The rows that may be published, and the quarantined ones with their ``reasons``; both stored."""
        details = self.valid_answers(DETAILS).select(F.col("key").alias("appid"), *record_columns("parsed", catalog.DETAIL_FIELDS[1:]))
        rows = curate(details.join(self.listed_apps().withColumnRenamed("key", "appid"), "appid", "left_semi"))
        judged = rows.withColumn("reasons", quarantine_reasons(rows, self.checks, catalog.SERVING_WIDTH)).withColumn(
            "quarantined", F.size("reasons") > 0)
        judged.write.mode("overwrite").partitionBy("quarantined").parquet(self.path("curated"))
        stored = self.spark.read.schema(judged.schema).parquet(self.path("curated"))
        return stored.where("not quarantined").drop("quarantined", "reasons"), stored.where("quarantined").drop("quarantined")

    def check(self, rows: DataFrame) -> DataFrame:
        """The suite's result on ``rows``, stored under the run's name."""
        run_ts = dt.datetime.combine(self.run, dt.time())
        history = ResultHistory(self.spark, f"{self.root}/validation")
        history.write(validate(rows, self.checks, suite=self.suite).withColumns({
            "run_date": F.lit(self.run), "run_name": F.lit(run_name_of(run_ts)), "run_ts": timestamp_ntz_literal(run_ts)}))
        return history.read().where(F.col("run_date") == F.lit(self.run))

    def execute(self) -> DataFrame:
        """Do the whole run and return the table; ``GateFailed`` leaves the table as it was."""
        self.land(PAGES, self.pages)
        apps = self.listed_apps()
        self.land(DETAILS, apps, PARTS)
        self.report_unanswered(apps)
        rows, _ = self.curate()
        publish_if_passed(self.check(rows), lambda: replace_table(rows, self.table, f"{self.root}/snapshots"))
        return self.spark.table(self.table)


def fetch_to_serving_table(spark: SparkSession, folder: str, run_date=None, table: str | None = None, root: str | None = None) -> DataFrame:
    """A whole run over the kept answers of ``catalog_pages`` and ``detail_responses``; returns the named table.

    A run that fails its suite, or has no row left, leaves the table as it was: empty, if it is new.
    Without ``table`` and ``root`` the run has its own.
    """
    pages, details = read_table(spark, folder, "catalog_pages"), read_table(spark, folder, "detail_responses")
    run = resolve_run(pages, run_date)
    tag = uuid.uuid4().hex
    root, table = root or work_path(spark, folder, "serving_run", tag), table or f"serving.apps_{tag}"

    def kept(answers: DataFrame, key: str, at: str, number: str) -> DataFrame:
        return answers.where(F.col("run_date") == F.lit(run)).select(
            F.col(key).cast("bigint").alias("key"), F.col(at).alias("answered_at"), F.col(number).alias("id"), "http_status", "body", "error")

    answers = {PAGES: kept(pages, "page_no", "fetched_at", "page_fetch_id"), DETAILS: kept(details, "appid", "requested_at", "request_id")}
    job = ServingRun(spark, KeptSource(answers), answers[PAGES].select("key").distinct(), read_table(spark, folder, "blocked_apps"),
                     read_table(spark, folder, "check_rules"), run, table, root)
    empty_table(spark, _CURATED, table, f"{root}/snapshots")
    try:
        return job.execute()
    except GateFailed:
        return spark.table(table)


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

_APP = "TRY_CAST(json_extract_string(e.value, '$.appid') AS BIGINT)"

FETCH_TO_SERVING_TABLE_SQL = f"""
WITH pages AS (SELECT page_no, arg_min(body, (fetched_at, page_fetch_id)) AS body FROM catalog_pages
               WHERE run_date = {PAGE_RUN} AND {VALID_PAGES} GROUP BY page_no),
ck AS (SELECT DISTINCT {_APP} AS appid FROM pages, json_each(pages.body) e
       WHERE {_APP} IS NOT NULL AND {_APP} NOT IN (SELECT appid FROM blocked_apps WHERE appid IS NOT NULL)),
latest AS (SELECT appid, arg_min(request_id, (requested_at, request_id)) AS request_id FROM detail_responses
           WHERE run_date = {PAGE_RUN} AND appid IS NOT NULL AND {VALID_BODY} GROUP BY appid),
{curated_rows_sql()},
checked AS (SELECT *, NULL::TIMESTAMP AS fetched_at, {PAGE_RUN} AS run_date FROM curated),
{suite_cells_sql(catalog.GATE_SUITE, "TRUE", "checked", catalog.CURATED_COLUMNS)}
SELECT * FROM curated c WHERE appid NOT IN (SELECT appid FROM flags WHERE unexpected)
  AND NOT ({" OR ".join(f"coalesce(length(c.{col}) > {catalog.SERVING_WIDTH}, FALSE)" for col in catalog.SERVING_TEXT_COLUMNS)})
"""
