"""The daily refresh and its parts: keys, details, landing, curated snapshot, gate, publish.

One run for run date R:

1. keys      -- distinct app ids of R's valid catalog pages, blocked ids removed
2. landing   -- per key, the latest valid detail response of R, landed as strict JSON lines
3. curated   -- the landed records read back, tags and languages dropped, languagesAbbs added,
                written as Parquet at the run's own path
4. validate  -- suite ``catalog`` on the curated snapshot; the result stored under the run
5. publish   -- the serving table replaced by the snapshot, only if the gate passed

Every step writes to a path owned by the run and is skipped on restart once its output is
committed, so a run stopped after any step resumes without requesting landed keys again, and
the serving table is replaced whole or not at all. The gate runs *before* the publish.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.numbers import timestamp_ntz_literal
from sluice.operators.quality import GateFailed, load_suite, publish_if_passed, validate
from sluice.plans.common import curate
from sluice.plans.ingest import distinct_catalog_keys
from sluice.plans.sqlparts import CATALOG_KEYS, PAGE_RECORDS, PAGE_RUN, RUN_RESPONSES, recode_sql, suite_counts_sql
from sluice.session import work_path
from sluice.sources.details import latest_valid_per_key, record_columns
from sluice.sources.fs import committed
from sluice.sources.landing import land_records, read_landing
from sluice.sources.results import ResultHistory, run_name_of
from sluice.sources.serving import SnapshotTable, WidthViolation
from sluice.sources.tables import read_table, resolve_run

STEPS = ("keys", "landing", "curated", "validate", "publish")


class StopAfter(RuntimeError):
    """Raised on purpose after a step, to exercise restarts."""


def chosen_details(spark: SparkSession, folder: str, run) -> DataFrame:
    """Typed detail records: per catalog key of ``run``, its latest valid response (appid = the key)."""
    keys = distinct_catalog_keys(spark, folder, run)
    responses = read_table(spark, folder, "detail_responses").where(F.col("run_date") == F.lit(run))
    latest = latest_valid_per_key(responses)
    return keys.join(latest, "appid").select("appid", *record_columns("parsed", catalog.DETAIL_FIELDS[1:]))


@dataclass
class RefreshPaths:
    keys: str
    landing: str
    curated: str
    results: str
    serving: str


class DailyRefresh:
    """A re-runnable daily refresh of one run date."""
    def __init__(self, spark: SparkSession, folder: str, run_date=None, root: str | None = None, suite: str = catalog.GATE_SUITE):
        self.spark = spark
        self.folder = folder
        self.run = resolve_run(read_table(spark, folder, "catalog_pages"), run_date)
        base = root or work_path(spark, folder, "daily_refresh")
        r = f"run_date={self.run}"
        self.paths = RefreshPaths(
            keys=f"{base}/keys/{r}", landing=f"{base}/landing/{r}", curated=f"{base}/curated/{r}",
            results=f"{base}/validation", serving=f"{base}/serving",
        )
        self.suite = suite
        self.run_ts = dt.datetime.combine(self.run, dt.time())
        self.serving = SnapshotTable(spark, self.paths.serving, catalog.CURATED_COLUMNS)

    # -- steps ---------------------------------------------------------------------------------
    def step_keys(self) -> None:
        """Distinct catalog keys of the run, blocked ids removed."""
        if not committed(self.spark, self.paths.keys):
            distinct_catalog_keys(self.spark, self.folder, self.run).write.mode("overwrite").parquet(self.paths.keys)

    def step_landing(self) -> None:
        """Per key, the latest valid detail response, landed as strict JSON lines."""
        if committed(self.spark, self.paths.landing):
            return  # landed responses are reused, never requested again
        keys = self.spark.read.parquet(self.paths.keys)
        responses = read_table(self.spark, self.folder, "detail_responses").where(F.col("run_date") == F.lit(self.run))
        latest = latest_valid_per_key(responses.join(keys, "appid", "left_semi"))
        land_records(latest.select("appid", *record_columns("parsed", catalog.DETAIL_FIELDS[1:])), self.paths.landing)

    def step_curated(self) -> None:
        """The landed records read back and written as the run's curated Parquet snapshot."""
        if not committed(self.spark, self.paths.curated):
            curate(read_landing(self.spark, self.paths.landing)).write.mode("overwrite").parquet(self.paths.curated)

    def curated(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.curated)

    def step_validate(self) -> DataFrame:
        """The suite on the curated snapshot, stored under the run (a rerun replaces the run's result)."""
        checks = load_suite(read_table(self.spark, self.folder, "check_rules"), self.suite)
        results = validate(self.curated(), checks, suite=self.suite)
        named = results.withColumn("run_date", F.lit(self.run)).withColumn(
            "run_name", F.lit(run_name_of(self.run_ts))
        ).withColumn("run_ts", timestamp_ntz_literal(self.run_ts))
        history = ResultHistory(self.spark, self.paths.results)
        history.write(named)
        return history.read().where(F.col("run_date") == F.lit(self.run))

    def step_publish(self, results: DataFrame) -> None:
        """Replace the serving table with the snapshot if the gate passes; raise ``GateFailed`` otherwise."""
        version = f"run_date={self.run}"

        def publish() -> None:
            if self.serving.current_version() != version:
                self.serving.replace(self.curated(), version, max_width=catalog.SERVING_WIDTH)

        publish_if_passed(results, publish)

    # -- driver ----------------------------------------------------------------------------------
    def run_all(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) every step; raise ``GateFailed`` when the snapshot may not be published."""
        self.step_keys()
        self._maybe_stop("keys", stop_after)
        self.step_landing()
        self._maybe_stop("landing", stop_after)
        self.step_curated()
        self._maybe_stop("curated", stop_after)
        results = self.step_validate()
        self._maybe_stop("validate", stop_after)
        self.step_publish(results)
        self._maybe_stop("publish", stop_after)
        return self.serving.read()

    @staticmethod
    def _maybe_stop(step: str, stop_after: str | None) -> None:
        if stop_after == step:
            raise StopAfter(step)


def daily_catalog_refresh(spark: SparkSession, folder: str, run_date=None, root: str | None = None) -> DataFrame:
    """One daily run; returns the run's curated snapshot rows.

    The rows are published to the serving table only when suite ``catalog`` passes on them and
    they are not empty; otherwise the run fails with ``GateFailed`` (recorded, table kept) and the
    snapshot is still returned for inspection. Without ``root`` the run gets a fresh folder; pass
    the same ``root`` to resume or repeat a run.
    """
    job = DailyRefresh(spark, folder, run_date, root or work_path(spark, folder, "daily_refresh", uuid.uuid4().hex))
    try:
        job.run_all()
    except (GateFailed, WidthViolation):
        pass
    return job.curated()


def refresh_restart_after_stop(spark: SparkSession, folder: str, run_date=None, root: str | None = None) -> DataFrame:
    """The daily run stopped after each step in turn and restarted; the same rows as one run.

    Each restart resumes from the committed outputs of the earlier attempts.
    """
    base = root or work_path(spark, folder, "refresh_restart", uuid.uuid4().hex)
    job = DailyRefresh(spark, folder, run_date, base)
    for step in STEPS:
        try:
            job.run_all(stop_after=step)
        except (StopAfter, GateFailed, WidthViolation):
            pass
    try:
        job.run_all()
    except (GateFailed, WidthViolation):
        pass
    return job.curated()


def serving_table_replace(spark: SparkSession, folder: str, run_date=None, root: str | None = None) -> DataFrame:
    """Load a run's curated rows into a fresh serving table; a too-wide value refuses the whole load.

    Returns the table's rows after the load (none when the load was refused).
    """
    run = resolve_run(read_table(spark, folder, "catalog_pages"), run_date)
    rows = curate(chosen_details(spark, folder, run))
    table = SnapshotTable(spark, root or work_path(spark, folder, "serving_table_replace", uuid.uuid4().hex), catalog.CURATED_COLUMNS)

    try:
        table.replace(rows, f"run_date={run}", max_width=catalog.SERVING_WIDTH)
    except WidthViolation:
        pass
    current = table.read()
    return current if current is not None else spark.createDataFrame([], rows.select(*catalog.CURATED_COLUMNS).schema)


def serving_validation_checkpoint(spark: SparkSession, folder: str, run_date=None, fail: bool = False) -> DataFrame:
    """Suite ``catalog`` on a run's serving rows, stored under a timestamped run name.

    With ``fail=True`` the job raises ``GateFailed`` after storing the result when any rule fails.
    """
    run = resolve_run(read_table(spark, folder, "catalog_pages"), run_date)
    rows = curate(chosen_details(spark, folder, run))
    checks = load_suite(read_table(spark, folder, "check_rules"), catalog.GATE_SUITE)
    run_ts = dt.datetime.combine(run, dt.time())
    results = validate(rows, checks, suite=catalog.GATE_SUITE).withColumn("run_name", F.lit(run_name_of(run_ts))).withColumn(
        "run_ts", timestamp_ntz_literal(run_ts)
    )
    store = ResultHistory(spark, work_path(spark, folder, "checkpoint_results"))
    store.write(results.withColumn("run_date", F.lit(run)))
    stored = store.read().where(F.col("run_date") == F.lit(run)).drop("run_date")
    if fail and stored.where(~F.col("success")).limit(1).count() > 0:
        raise GateFailed(f"checkpoint for run {run} failed")
    return stored


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

_FIELDS_SQL = ", ".join(
    (f"json_extract_string(r.body, '$.\"{n}\"')" if t == "string" else f"TRY_CAST(json_extract(r.body, '$.\"{n}\"') AS BIGINT)")
    + f" AS {n}"
    for n, t in catalog.DETAIL_FIELDS[1:]
    if n not in ("tags",)
)



def curated_rows_sql() -> str:
    """``curated``: the curated rows of the apps in ``ck``, from the responses that ``latest`` names."""
    columns = ", ".join(c if c != "languagesAbbs" else recode_sql() + " AS languagesAbbs" for c in catalog.CURATED_COLUMNS)
    return f"""detail_rows AS (SELECT ck.appid, {_FIELDS_SQL} FROM ck JOIN latest USING (appid)
                JOIN detail_responses r ON r.request_id = latest.request_id),
curated AS (SELECT {columns} FROM detail_rows)"""


_REFRESH_ROWS = f"""{PAGE_RECORDS}, {CATALOG_KEYS}, {RUN_RESPONSES},
latest AS (SELECT appid, arg_max(request_id, (requested_at, request_id)) AS request_id FROM rr WHERE ok GROUP BY appid),
{curated_rows_sql()}"""

DAILY_CATALOG_REFRESH_SQL = f"WITH {_REFRESH_ROWS} SELECT * FROM curated"

REFRESH_RESTART_AFTER_STOP_SQL = DAILY_CATALOG_REFRESH_SQL

SERVING_VALIDATION_CHECKPOINT_SQL = f"""
WITH {_REFRESH_ROWS},
checked AS (SELECT *, NULL::TIMESTAMP AS fetched_at, {PAGE_RUN} AS run_date FROM curated),
{suite_counts_sql(catalog.GATE_SUITE, "TRUE", "checked", catalog.CURATED_COLUMNS)}
SELECT suite, rule_id, "check", column_name, row_count, considered, unexpected, mostly, success, note,
  strftime(CAST(run_date AS TIMESTAMP), '%Y%m%d-%H%M%S') || '{catalog.RUN_NAME_SUFFIX}' AS run_name,
  CAST(run_date AS TIMESTAMP) AS run_ts
FROM suite
"""

SERVING_TABLE_REPLACE_SQL = f"""
WITH {_REFRESH_ROWS}
SELECT * FROM curated
WHERE NOT EXISTS (
  SELECT 1 FROM curated c WHERE {" OR ".join(f"length(c.{col}) > {catalog.SERVING_WIDTH}" for col in catalog.SERVING_TEXT_COLUMNS)})
"""
