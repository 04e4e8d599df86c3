"""Ingest jobs over landed catalog pages and detail responses: unnest, keys, lookups, outcomes.

The landed responses are the fetch's output; these jobs read them back instead of requesting
again. Body validity is decided on the whole text (see ``sluice.functions.json``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.json import object_keys
from sluice.operators.keys import exclude_keys, extract_keys, union_batches
from sluice.sources.details import (
    fetch_outcomes, latest_valid_per_key, record_columns, status_of, valid_responses, with_parsed_body,
)
from sluice.plans.sqlparts import (
    CATALOG_KEYS, LATEST_RUN, PAGE_RECORDS, PAGE_RUN, RUN_RESPONSES, VALID_BODY, json_field_sql,
)
from sluice.session import work_path
from sluice.sources.landing import land_bodies
from sluice.sources.pages import catalog_keys, page_errors, parse_pages, unnest_pages
from sluice.sources.tables import read_table, resolve_run


def _pages(spark, folder):
    return read_table(spark, folder, "catalog_pages")


def _responses(spark, folder):
    return read_table(spark, folder, "detail_responses")


def _blocked(spark, folder):
    return read_table(spark, folder, "blocked_apps")


def catalog_page_records(spark: SparkSession, folder: str, errors: str | None = None) -> DataFrame:
    """Every valid catalog page body as one row per listed record (all runs, repeats kept).

    Pages that yield nothing (failed fetches, bodies that are not a JSON object) are written to an
    error output (``page_fetch_id``, ``http_status``, ``error``) instead of vanishing.
    """
    pages = _pages(spark, folder)
    page_errors(pages).select("page_fetch_id", "http_status", "error").write.mode("overwrite").parquet(
        errors or work_path(spark, folder, "catalog_page_errors")
    )
    recs = unnest_pages(pages)
    return recs.select(
        "page_fetch_id", "record_key", "run_date", "page_no", "appid", "name", "developer", "publisher", "owners",
        "positive", "negative", "price", "discount", "ccu",
    )


def catalog_page_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The error output of the page unnest: pages that were not fetched or whose body is not an object."""
    return page_errors(_pages(spark, folder)).select("page_fetch_id", "http_status", "error")


def catalog_key_list(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """App ids listed on the valid catalog pages of one run, blocked ids removed, repeats kept."""
    pages = _pages(spark, folder)
    run = resolve_run(pages, run_date)
    return catalog_keys(pages, _blocked(spark, folder), run).select("appid", "page_fetch_id", "page_no")


def distinct_catalog_keys(spark: SparkSession, folder: str, run) -> DataFrame:
    """Distinct app ids listed on the valid catalog pages of ``run``, blocked ids removed."""
    pages = _pages(spark, folder)
    return catalog_keys(pages, _blocked(spark, folder), run).select("appid").distinct()


def detail_key_lookup(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Each distinct catalog key of a run joined to its latest valid detail record (inner join)."""
    pages = _pages(spark, folder)
    run = resolve_run(pages, run_date)
    keys = distinct_catalog_keys(spark, folder, run)
    responses = _responses(spark, folder).where(F.col("run_date") == F.lit(run))
    latest = latest_valid_per_key(responses)
    fields = [(n, t) for n, t in catalog.DETAIL_FIELDS if n in ("name", "owners", "discount", "ccu", "languages")]
    return keys.join(latest, "appid").select(
        "appid", "request_id", "requested_at", *record_columns("parsed", fields)
    )


def detail_outcomes(spark: SparkSession, folder: str, run) -> DataFrame:
    """Per catalog key of a run: status, attempts and the body to land."""
    keys = distinct_catalog_keys(spark, folder, run)
    responses = _responses(spark, folder).where(F.col("run_date") == F.lit(run))
    outcomes = fetch_outcomes(responses)
    j = keys.join(outcomes, "appid", "left")
    status = status_of("attempts", "any_valid", "any_200")
    return j.select(
        "appid", status.alias("status"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.when(status == "ok", F.col("latest_valid_body")).alias("body"),
    )


def detail_fetch_landing(spark: SparkSession, folder: str, run_date=None, landing: str | None = None) -> DataFrame:
    """Outcome of each catalog key's detail requests; the 'ok' bodies are landed as JSON lines.

    The landing folder of the run is replaced as a whole; each line is the strict JSON body. The
    outcomes are stored beside it, so they are worked out once.
    """
    run = resolve_run(_pages(spark, folder), run_date)
    target = landing or work_path(spark, folder, "landing", f"run_date={run}")
    outcomes = detail_outcomes(spark, folder, run)
    path = f"{target}-outcomes-{uuid.uuid4().hex}"
    outcomes.write.parquet(path)
    out = spark.read.schema(outcomes.schema).parquet(path)
    land_bodies(out.where(F.col("status") == "ok").select("body"), target)
    return out


def catalog_detail_reconciliation(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Keys never detailed and details never listed, for one run."""
    run = resolve_run(_pages(spark, folder), run_date)
    keys = distinct_catalog_keys(spark, folder, run).withColumn("in_catalog", F.lit(True))
    responses = _responses(spark, folder).where(F.col("run_date") == F.lit(run))
    outcomes = fetch_outcomes(responses)
    j = keys.join(outcomes, "appid", "full_outer")
    status = status_of("attempts", "any_valid", "any_200")
    return j.select("appid", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), status.alias("detail_status"))


def catalog_detail_value_drift(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Apps whose catalog listing and detail record of the same run disagree on owners or players."""
    pages = _pages(spark, folder)
    run = resolve_run(pages, run_date)
    recs = unnest_pages(pages.where(F.col("run_date") == F.lit(run)), [("appid", "bigint"), ("owners", "string"), ("ccu", "bigint")])
    recs = exclude_keys(recs.where(F.col("appid").isNotNull()), _blocked(spark, folder))
    listing = recs.groupBy("appid").agg(
        F.max_by(
            F.struct("owners", "ccu"), F.struct(F.col("fetched_at"), (-F.col("page_no")).alias("neg_page"))
        ).alias("c")
    ).select("appid", F.col("c.owners").alias("catalog_owners"), F.col("c.ccu").alias("catalog_ccu"))
    detail = detail_key_lookup(spark, folder, run).select(
        "appid", F.col("owners").alias("detail_owners"), F.col("ccu").alias("detail_ccu")
    )
    j = listing.join(detail, "appid")
    differs = F.filter(
        F.array(
            F.when(~F.col("catalog_ccu").eqNullSafe(F.col("detail_ccu")), F.lit("ccu")),
            F.when(~F.col("catalog_owners").eqNullSafe(F.col("detail_owners")), F.lit("owners")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select(
        "appid", "catalog_owners", "detail_owners", "catalog_ccu", "detail_ccu", differs.alias("differs")
    ).where(F.size("differs") > 0)


def page_overlap_repeats(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Apps listed under two or more distinct page numbers within a run."""
    pages = _pages(spark, folder)
    run = resolve_run(pages, run_date)
    recs = unnest_pages(pages.where(F.col("run_date") == F.lit(run)), [("appid", "bigint")]).where(F.col("appid").isNotNull())
    return (
        recs.groupBy("appid")
        .agg(
            F.count_distinct("page_no").cast("int").alias("pages"),
            F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"),
        )
        .where(F.col("pages") >= 2)
    )


def union_record_batches(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Records of both endpoints for a run, aligned by field name; missing fields are null."""
    pages = _pages(spark, folder)
    run = resolve_run(pages, run_date)
    cat = unnest_pages(pages.where(F.col("run_date") == F.lit(run))).select(
        F.lit("catalog").alias("source"), "run_date", "appid", "name", "owners", "ccu"
    )
    det = valid_responses(_responses(spark, folder).where(F.col("run_date") == F.lit(run)))
    tags_raw = F.col("parsed.tags")
    entries = F.from_json(tags_raw, "map<string,string>", {"mode": "PERMISSIVE"})
    # an object gives its entry count; an empty list (or any non-object) counts as no tags
    tag_count = F.when(entries.isNotNull(), F.size(entries)).when(tags_raw.isNotNull(), F.lit(0))
    det = det.select(
        F.lit("detail").alias("source"), "run_date",
        *record_columns("parsed", [(n, t) for n, t in catalog.DETAIL_FIELDS if n in ("appid", "name", "owners", "ccu", "languages")]),
        tag_count.cast("int").alias("tag_count"),
    )
    return union_batches(cat, det).select("source", "run_date", "appid", "name", "owners", "ccu", "languages", "tag_count")


def fetch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint, run and HTTP status, with distinct keys and unparseable bodies."""
    pages = parse_pages(_pages(spark, folder)).select(
        F.lit("catalog").alias("source"), "run_date", "http_status", F.col("page_no").cast("bigint").alias("key"),
        ((F.col("http_status") == 200) & F.col("records").isNull()).alias("invalid"),
    )
    det = with_parsed_body(_responses(spark, folder)).select(
        F.lit("detail").alias("source"), "run_date", "http_status", F.col("appid").alias("key"),
        ((F.col("http_status") == 200) & ~F.col("valid")).alias("invalid"),
    )
    return pages.unionByName(det).groupBy("source", "run_date", "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if("invalid").alias("invalid_bodies"),
    )


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: keys that succeeded first time, after retries, or never."""
    r = with_parsed_body(_responses(spark, folder))
    per_key = r.where(F.col("appid").isNotNull()).groupBy("run_date", "appid").agg(
        F.max("valid").alias("ok"),
        F.min_by(F.col("valid"), F.struct("requested_at", "request_id")).alias("first_ok"),
    )
    keys = per_key.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("keys_requested"),
        F.count_if(F.col("ok") & F.col("first_ok")).alias("ok_first_try"),
        F.count_if(F.col("ok") & ~F.col("first_ok")).alias("ok_after_retry"),
        F.count_if(~F.col("ok")).alias("never_ok"),
    )
    requests = r.groupBy("run_date").agg(F.count(F.lit(1)).alias("requests"))
    return requests.join(keys, "run_date", "left").select(
        "run_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("keys_requested", "ok_first_try", "ok_after_retry", "never_ok")],
        "requests",
    )


def body_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and top-level field: valid detail bodies carrying it, and their share of the run."""
    valid = valid_responses(_responses(spark, folder)).select("run_date", "request_id", object_keys("body").alias("keys"))
    per_run = valid.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"))
    fields = valid.select("run_date", "request_id", F.explode(F.array_distinct("keys")).alias("field"))
    counts = fields.groupBy("run_date", "field").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(per_run, "run_date").select(
        "run_date", "field", "records", (F.col("records") / F.col("n")).alias("share")
    )


def exclude_blocked_apps(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """A run's snapshot batch without blocklisted apps; rows without an id pass."""
    snaps = read_table(spark, folder, "app_snapshots")
    run = resolve_run(snaps, run_date)
    return exclude_keys(snaps.where(F.col("run_date") == F.lit(run)), _blocked(spark, folder))


def extract_app_keys(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """The app id of every record of a run's batch, null ids dropped, repeats kept."""
    snaps = read_table(spark, folder, "app_snapshots")
    run = resolve_run(snaps, run_date)
    return extract_keys(snaps.where(F.col("run_date") == F.lit(run)), "appid")


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

EXTRACT_APP_KEYS_SQL = f"""
SELECT appid FROM app_snapshots WHERE run_date = {LATEST_RUN} AND appid IS NOT NULL
"""

EXCLUDE_BLOCKED_APPS_SQL = f"""
SELECT * FROM app_snapshots WHERE run_date = {LATEST_RUN}
  AND (appid IS NULL OR appid NOT IN (SELECT appid FROM blocked_apps WHERE appid IS NOT NULL))
"""

CATALOG_KEY_LIST_SQL = f"""
WITH {PAGE_RECORDS},
k AS (SELECT TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) AS appid, page_fetch_id, page_no FROM recs
      WHERE run_date = {PAGE_RUN})
SELECT appid, page_fetch_id, page_no FROM k
WHERE appid IS NOT NULL AND appid NOT IN (SELECT appid FROM blocked_apps WHERE appid IS NOT NULL)
"""

PAGE_OVERLAP_REPEATS_SQL = f"""
WITH {PAGE_RECORDS},
k AS (SELECT TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) AS appid, page_no FROM recs WHERE run_date = {PAGE_RUN})
SELECT appid, count(DISTINCT page_no)::INTEGER AS pages, min(page_no) AS first_page, max(page_no) AS last_page
FROM k WHERE appid IS NOT NULL GROUP BY appid HAVING count(DISTINCT page_no) >= 2
"""


FETCH_STATUS_COUNTS_SQL = f"""
SELECT 'catalog' AS source, run_date, http_status, count(*)::BIGINT AS requests, count(DISTINCT page_no)::BIGINT AS distinct_keys,
  count(*) FILTER (WHERE http_status = 200 AND NOT coalesce({VALID_BODY}, FALSE))::BIGINT AS invalid_bodies
FROM catalog_pages GROUP BY run_date, http_status
UNION ALL
SELECT 'detail', run_date, http_status, count(*)::BIGINT, count(DISTINCT appid)::BIGINT,
  count(*) FILTER (WHERE http_status = 200 AND NOT coalesce({VALID_BODY}, FALSE))::BIGINT
FROM detail_responses GROUP BY run_date, http_status
"""

RETRY_OUTCOMES_SQL = f"""
WITH r AS (SELECT *, coalesce({VALID_BODY}, FALSE) AS ok FROM detail_responses),
k AS (SELECT run_date, appid, bool_or(ok) AS ok, arg_min(ok, (requested_at, request_id)) AS first_ok
      FROM r WHERE appid IS NOT NULL GROUP BY run_date, appid),
kk AS (SELECT run_date, count(*) AS keys_requested, count(*) FILTER (WHERE ok AND first_ok) AS ok_first_try,
        count(*) FILTER (WHERE ok AND NOT first_ok) AS ok_after_retry, count(*) FILTER (WHERE NOT ok) AS never_ok
       FROM k GROUP BY run_date),
rq AS (SELECT run_date, count(*) AS requests FROM r GROUP BY run_date)
SELECT rq.run_date, coalesce(keys_requested, 0)::BIGINT AS keys_requested, coalesce(ok_first_try, 0)::BIGINT AS ok_first_try,
  coalesce(ok_after_retry, 0)::BIGINT AS ok_after_retry, coalesce(never_ok, 0)::BIGINT AS never_ok, requests::BIGINT AS requests
FROM rq LEFT JOIN kk USING (run_date)
"""

BODY_FIELD_COUNTS_SQL = f"""
WITH v AS (SELECT run_date, request_id, body FROM detail_responses WHERE {VALID_BODY}),
n AS (SELECT run_date, count(*) AS n FROM v GROUP BY run_date),
f AS (SELECT DISTINCT run_date, request_id, unnest(json_keys(body)) AS field FROM v)
SELECT f.run_date, field, count(*)::BIGINT AS records, count(*) / any_value(n.n) AS share
FROM f JOIN n USING (run_date) GROUP BY f.run_date, field
"""

CATALOG_PAGE_RECORDS_SQL = f"""
WITH {PAGE_RECORDS}
SELECT page_fetch_id, record_key, run_date, page_no,
  {", ".join(json_field_sql("rec", n, dict(catalog.CATALOG_FIELDS)[n]) + " AS " + n
             for n in ("appid", "name", "developer", "publisher", "owners", "positive", "negative", "price", "discount", "ccu"))}
FROM recs
"""

DETAIL_KEY_LOOKUP_SQL = f"""
WITH {PAGE_RECORDS}, {CATALOG_KEYS}, {RUN_RESPONSES},
latest AS (SELECT appid, arg_max(request_id, (requested_at, request_id)) AS request_id FROM rr WHERE ok GROUP BY appid)
SELECT ck.appid, r.request_id, r.requested_at,
  {", ".join(json_field_sql("r.body", n, dict(catalog.DETAIL_FIELDS)[n]) + " AS " + n for n in ("name", "owners", "discount", "ccu", "languages"))}
FROM ck JOIN latest USING (appid) JOIN detail_responses r ON r.request_id = latest.request_id
"""

_OUTCOMES = """
oc AS (SELECT appid, count(*) AS attempts, bool_or(ok) AS any_ok, bool_or(http_status = 200) AS any_200,
              arg_max(body, (ok, requested_at, request_id)) FILTER (WHERE ok) AS latest_body FROM rr GROUP BY appid)"""

_STATUS = """CASE WHEN coalesce(any_ok, FALSE) THEN 'ok' WHEN coalesce(any_200, FALSE) THEN 'bad_body'
       WHEN coalesce(attempts, 0) > 0 THEN 'failed' ELSE 'missing' END"""

DETAIL_FETCH_LANDING_SQL = f"""
WITH {PAGE_RECORDS}, {CATALOG_KEYS}, {RUN_RESPONSES}, {_OUTCOMES}
SELECT ck.appid, {_STATUS} AS status, coalesce(attempts, 0)::BIGINT AS attempts,
  CASE WHEN coalesce(any_ok, FALSE) THEN latest_body END AS body
FROM ck LEFT JOIN oc USING (appid)
"""

CATALOG_DETAIL_RECONCILIATION_SQL = f"""
WITH {PAGE_RECORDS}, {CATALOG_KEYS}, {RUN_RESPONSES}, {_OUTCOMES}
SELECT coalesce(ck.appid, oc.appid) AS appid, ck.appid IS NOT NULL AS in_catalog, {_STATUS} AS detail_status
FROM ck FULL OUTER JOIN oc ON ck.appid = oc.appid
"""

UNION_RECORD_BATCHES_SQL = f"""
WITH {PAGE_RECORDS}
SELECT 'catalog' AS source, run_date, {json_field_sql("rec", "appid", "bigint")} AS appid, {json_field_sql("rec", "name", "string")} AS name,
  {json_field_sql("rec", "owners", "string")} AS owners, {json_field_sql("rec", "ccu", "bigint")} AS ccu,
  NULL::VARCHAR AS languages, NULL::INTEGER AS tag_count
FROM recs WHERE run_date = {PAGE_RUN}
UNION ALL
SELECT 'detail', run_date, {json_field_sql("body", "appid", "bigint")}, {json_field_sql("body", "name", "string")},
  {json_field_sql("body", "owners", "string")}, {json_field_sql("body", "ccu", "bigint")}, {json_field_sql("body", "languages", "string")},
  CASE WHEN json_type(body, '$.tags') = 'OBJECT' THEN len(json_keys(body, '$.tags'))
       WHEN json_type(body, '$.tags') IS NULL OR json_type(body, '$.tags') = 'NULL' THEN NULL ELSE 0 END::INTEGER
FROM detail_responses WHERE run_date = {PAGE_RUN} AND {VALID_BODY}
"""

CATALOG_PAGE_ERRORS_SQL = f"""
SELECT page_fetch_id, http_status, error FROM catalog_pages WHERE NOT coalesce({VALID_BODY}, FALSE)
"""

CATALOG_DETAIL_VALUE_DRIFT_SQL = f"""
WITH {PAGE_RECORDS}, {CATALOG_KEYS}, {RUN_RESPONSES},
listing AS (
  SELECT appid, owners AS catalog_owners, ccu AS catalog_ccu FROM (
    SELECT TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) AS appid, json_extract_string(rec, '$.owners') AS owners,
      TRY_CAST(json_extract(rec, '$.ccu') AS BIGINT) AS ccu,
      row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT)
                         ORDER BY fetched_at DESC, page_no ASC) AS rn
    FROM recs WHERE run_date = {PAGE_RUN}) WHERE rn = 1 AND appid IN (SELECT appid FROM ck)),
latest AS (SELECT appid, arg_max(request_id, (requested_at, request_id)) AS request_id FROM rr WHERE ok GROUP BY appid),
detail AS (SELECT latest.appid, json_extract_string(r.body, '$.owners') AS detail_owners,
                  TRY_CAST(json_extract(r.body, '$.ccu') AS BIGINT) AS detail_ccu
           FROM latest JOIN detail_responses r ON r.request_id = latest.request_id WHERE latest.appid IN (SELECT appid FROM ck)),
j AS (SELECT *, list_filter([CASE WHEN catalog_ccu IS DISTINCT FROM detail_ccu THEN 'ccu' END,
                             CASE WHEN catalog_owners IS DISTINCT FROM detail_owners THEN 'owners' END], lambda x: x IS NOT NULL) AS differs
      FROM listing JOIN detail USING (appid))
SELECT appid, catalog_owners, detail_owners, catalog_ccu, detail_ccu, differs FROM j WHERE len(differs) > 0
"""
