"""Data-quality jobs: per-run checks, suite results, the publication gate, history and quarantine."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.operators.quality import between, failed_rules, gate, in_set, load_suite, not_null, validate
from sluice.plans.common import snapshots
from sluice.plans.sqlparts import BANDS_SQL, LATEST_RUN, decimal_text, suite_cells_sql, suite_counts_sql
from sluice.session import work_path
from sluice.sources.results import ResultHistory
from sluice.sources.tables import read_table, resolve_run

PER_RUN = ["run_date", "row_count", "considered", "unexpected", "success"]


def _single_check_per_run(spark, folder, check) -> DataFrame:
    return validate(snapshots(spark, folder), [check], by=["run_date"]).select(*PER_RUN)


def check_not_null_appid(spark: SparkSession, folder: str) -> DataFrame:
    """Missing app ids in each run's snapshot batch."""
    return _single_check_per_run(spark, folder, not_null("appid"))


def check_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts outside 0..100 in each run's batch, the text read as a number."""
    return _single_check_per_run(spark, folder, between("discount", 0.0, 100.0))


def check_owners_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Owner labels outside the fourteen bands in each run's batch."""
    return _single_check_per_run(spark, folder, in_set("owners", catalog.OWNER_BANDS))


def run_check_suite(spark: SparkSession, folder: str, suite: str = catalog.GATE_SUITE, run_date=None) -> DataFrame:
    """One named suite of rules on one run's batch (repeats included): one result row per rule."""
    snaps = snapshots(spark, folder)
    run = resolve_run(snaps, run_date)
    checks = load_suite(read_table(spark, folder, "check_rules"), suite)
    return validate(snaps.where(F.col("run_date") == F.lit(run)), checks, suite=suite)


def suite_per_run(spark: SparkSession, folder: str, suite: str) -> DataFrame:
    """A suite evaluated on every run at once: one aggregate grouped by run date."""
    checks = load_suite(read_table(spark, folder, "check_rules"), suite)
    return validate(snapshots(spark, folder), checks, by=["run_date"], suite=suite)


def quality_gate(spark: SparkSession, folder: str, suite: str = catalog.GATE_SUITE) -> DataFrame:
    """Per run, the publication verdict: every rule of the suite passes and the batch is not empty."""
    return gate(suite_per_run(spark, folder, suite), by=["run_date"]).select(
        "run_date", "row_count", "failed_rules", "passed"
    )


def lenient_suite_verdicts(spark: SparkSession, folder: str, suite: str = "catalog_lenient") -> DataFrame:
    """Suite ``catalog_lenient`` on every run, with each rule's share of conforming rows."""
    r = suite_per_run(spark, folder, suite)
    share = F.when(F.col("considered") > 0, (F.col("considered") - F.col("unexpected")) / F.col("considered"))
    return r.select("run_date", "rule_id", "considered", "unexpected", share.alias("pass_share"), "mostly", "success")


def validation_history(spark: SparkSession, folder: str, suite: str = catalog.GATE_SUITE, store: str | None = None) -> DataFrame:
    """Every run's suite result stored under a timestamped run name, partitioned by run.

    Re-running replaces only the runs written again (dynamic partition overwrite).
    """
    r = suite_per_run(spark, folder, suite)
    ts = F.to_timestamp_ntz(F.date_format("run_date", "yyyy-MM-dd 00:00:00"))
    named = r.withColumn("run_ts", ts).withColumn(
        "run_name", F.concat(F.date_format("run_ts", "yyyyMMdd-HHmmss"), F.lit(catalog.RUN_NAME_SUFFIX))
    )
    hist = ResultHistory(spark, store or work_path(spark, folder, "validation_history", suite))
    hist.write(named)
    return hist.read().select(
        "suite", "rule_id", "check", "column_name", "row_count", "considered", "unexpected", "mostly", "success", "note",
        "run_date", "run_name", "run_ts",
    )


def quarantine_invalid_snapshots(
    spark: SparkSession, folder: str, run_date=None, suite: str = catalog.GATE_SUITE, out: str | None = None
) -> DataFrame:
    """Split a run's batch into passing rows (curated) and quarantined rows naming their failed rules.

    Each row's failed rules are computed once; the split is written as two outputs of one
    partitioned write, then the quarantine is read back.
    """
    snaps = snapshots(spark, folder)
    run = resolve_run(snaps, run_date)
    checks = load_suite(read_table(spark, folder, "check_rules"), suite)
    batch = snaps.where(F.col("run_date") == F.lit(run))
    flagged = batch.withColumn("failed_rules", failed_rules(batch, checks)).withColumn(
        "outcome", F.when(F.size("failed_rules") > 0, "quarantine").otherwise("curated")
    )
    target = out or work_path(spark, folder, "quarantine_invalid_snapshots", str(run))
    flagged.write.mode("overwrite").partitionBy("outcome").parquet(target)
    return (
        spark.read.parquet(target)
        .where(F.col("outcome") == "quarantine")
        .select("appid", "fetched_at", "failed_rules")
    )


def shared_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The same rule kinds on order lines and events, to show the checks are generic."""
    suites = {
        "lineitem": [not_null("l_orderkey"), between("l_discount", 0.0, 0.1), in_set("l_returnflag", ["A", "N", "R"])],
        "events": [not_null("user_id"), in_set("event_type", ["click", "view", "purchase"])],
    }
    parts = []
    for table, checks in suites.items():
        r = validate(read_table(spark, folder, table), checks)
        parts.append(
            r.select(F.lit(table).alias("table_name"), "check", "column_name", "row_count", "considered", "unexpected", "success")
        )
    return parts[0].unionByName(parts[1])


# ---- reference SQL (DuckDB) --------------------------------------------------------------------


def _per_run_check_sql(considered: str, unexpected: str) -> str:
    return f"""
SELECT run_date, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {considered})::BIGINT AS considered,
  count(*) FILTER (WHERE {unexpected})::BIGINT AS unexpected,
  (count(*) FILTER (WHERE {considered}) = 0 OR count(*) FILTER (WHERE {unexpected}) = 0) AS success
FROM app_snapshots GROUP BY run_date
"""


CHECK_NOT_NULL_APPID_SQL = _per_run_check_sql("TRUE", "appid IS NULL")
CHECK_DISCOUNT_RANGE_SQL = _per_run_check_sql(
    "discount IS NOT NULL", f"discount IS NOT NULL AND coalesce(NOT ({decimal_text('discount')} BETWEEN 0 AND 100), TRUE)"
)
CHECK_OWNERS_BANDS_SQL = _per_run_check_sql("owners IS NOT NULL", f"owners IS NOT NULL AND NOT list_contains({BANDS_SQL}, owners)")

RUN_CHECK_SUITE_SQL = f"""
WITH {suite_counts_sql('catalog', f'run_date = {LATEST_RUN}')}
SELECT suite, rule_id, "check", column_name, row_count, considered, unexpected, mostly, success, note FROM suite
"""

QUALITY_GATE_SQL = f"""
WITH {suite_counts_sql('catalog')}
SELECT run_date, max(row_count)::BIGINT AS row_count, count(*) FILTER (WHERE NOT success)::INTEGER AS failed_rules,
  max(row_count) > 0 AND count(*) FILTER (WHERE NOT success) = 0 AS passed
FROM suite GROUP BY run_date
"""

LENIENT_SUITE_VERDICTS_SQL = f"""
WITH {suite_counts_sql('catalog_lenient')}
SELECT run_date, rule_id, considered, unexpected,
  CASE WHEN considered > 0 THEN (considered - unexpected) / considered END AS pass_share, mostly, success
FROM suite
"""

VALIDATION_HISTORY_SQL = f"""
WITH {suite_counts_sql('catalog')}
SELECT suite, rule_id, "check", column_name, row_count, considered, unexpected, mostly, success, note, run_date,
  strftime(CAST(run_date AS TIMESTAMP), '%Y%m%d-%H%M%S') || '{catalog.RUN_NAME_SUFFIX}' AS run_name,
  CAST(run_date AS TIMESTAMP) AS run_ts
FROM suite
"""

QUARANTINE_INVALID_SNAPSHOTS_SQL = f"""
WITH {suite_cells_sql('catalog', f'run_date = {LATEST_RUN}')}
SELECT appid, fetched_at, list_sort(list(rule_id) FILTER (WHERE unexpected)) AS failed_rules
FROM flags GROUP BY rid, appid, fetched_at HAVING count(*) FILTER (WHERE unexpected) > 0
"""

SHARED_TABLE_CHECKS_SQL = """
SELECT 'lineitem' AS table_name, 'not_null' AS "check", 'l_orderkey' AS column_name, count(*)::BIGINT AS row_count,
  count(*)::BIGINT AS considered, count(*) FILTER (WHERE l_orderkey IS NULL)::BIGINT AS unexpected,
  count(*) FILTER (WHERE l_orderkey IS NULL) = 0 AS success FROM lineitem
UNION ALL
SELECT 'lineitem', 'between', 'l_discount', count(*), count(l_discount),
  count(*) FILTER (WHERE l_discount IS NOT NULL AND NOT (l_discount BETWEEN 0 AND 0.1)),
  count(*) FILTER (WHERE l_discount IS NOT NULL AND NOT (l_discount BETWEEN 0 AND 0.1)) = 0 FROM lineitem
UNION ALL
SELECT 'lineitem', 'in_set', 'l_returnflag', count(*), count(l_returnflag),
  count(*) FILTER (WHERE l_returnflag IS NOT NULL AND l_returnflag NOT IN ('A', 'N', 'R')),
  count(*) FILTER (WHERE l_returnflag IS NOT NULL AND l_returnflag NOT IN ('A', 'N', 'R')) = 0 FROM lineitem
UNION ALL
SELECT 'events', 'not_null', 'user_id', count(*), count(*), count(*) FILTER (WHERE user_id IS NULL),
  count(*) FILTER (WHERE user_id IS NULL) = 0 FROM events
UNION ALL
SELECT 'events', 'in_set', 'event_type', count(*), count(event_type),
  count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')),
  count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')) = 0 FROM events
"""
