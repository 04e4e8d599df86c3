"""Incremental stores merged run by run: the type-2 history and the keyed serving table.

Both stores are written per run: a merge writes only the rows the run opens or changes into the
run's own partition (replacing an earlier merge of the same run), so merging a run twice is a
no-op and unchanged apps are never rewritten. Closing a version is expressed by its successor:
``valid_to`` and ``is_current`` are derived when the store is read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import catalog
from sluice.operators.snapshots import latest_per_key, null_safe_differs
from sluice.plans.common import catalog_of_run, language_codes, snapshots
from sluice.plans.history import APP_HISTORY_SCD2_SQL, scd2_from_starts
from sluice.plans.sqlparts import daily_history_cte, recode_sql
from sluice.session import work_path
from sluice.sources.fs import partition_values


class Scd2Store:
    """Type-2 history of tracked columns, merged run by run.

    ``run_date=R`` under ``root`` holds the open version of every app after merging R: in
    ``opened=1`` the versions that R opened, which together are the history, in ``opened=0`` those
    that it left as they were. Merging R reads the versions of the previous merged run (one row per
    app), never the whole history, and replaces R's own folder, so merging R again after a stop gives
    the same result. A version is closed by its successor: ``valid_to`` and ``is_current`` are
    derived on read.
    """

    def __init__(self, spark: SparkSession, root: str, tracked: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tracked = tracked or catalog.TRACKED_COLUMNS

    def _state_before(self, run, schema: StructType) -> DataFrame | None:
        earlier = [v for v in partition_values(self.spark, self.root, "run_date") if v < str(run)]
        if not earlier:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/run_date={earlier[-1]}")

    def merge(self, run_rows: DataFrame, run) -> None:
        """Open a version for each new app or app whose tracked values changed at ``run``."""
        rows = run_rows.select("appid", *self.tracked)
        first = rows.withColumns({"valid_from": F.lit(run), "opened": F.lit(1)})
        prior = self._state_before(run, first.schema)
        if prior is None:
            state = first
        else:
            # full outer: apps absent from the run keep their open version in the state
            j = rows.withColumn("_in_run", F.lit(True)).alias("n").join(prior.alias("c"), "appid", "full_outer")
            changed = F.col("c.valid_from").isNull()
            for c in self.tracked:
                changed = changed | null_safe_differs(F.col(f"n.{c}"), F.col(f"c.{c}"))
            judged = j.withColumn("_opens", F.col("n._in_run").isNotNull() & changed)
            state = judged.select(
                "appid",
                *[F.when(F.col("_opens"), F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in self.tracked],
                F.when(F.col("_opens"), F.lit(run)).otherwise(F.col("c.valid_from")).alias("valid_from"),
                F.col("_opens").cast("int").alias("opened"),
            )
        state.write.mode("overwrite").partitionBy("opened").parquet(f"{self.root}/run_date={run}")

    def openings(self) -> DataFrame:
        """Every version with the run that opened it."""
        return self.spark.read.parquet(self.root).where("opened = 1").drop("opened", "valid_from")

    def read(self) -> DataFrame:
        return scd2_from_starts(self.openings(), self.tracked)


def _runs(spark: SparkSession, folder: str) -> list:
    # one value per run date reaches the driver: the merge order
    dated = snapshots(spark, folder).where("appid is not null").select("run_date").distinct()
    return [r[0] for r in dated.orderBy("run_date").collect()] or [dt.date(1970, 1, 1)]


def scd2_daily_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge every run into the stored type-2 history, in run order; each merge reads its run's snapshots only."""
    store = Scd2Store(spark, root or work_path(spark, folder, "scd2_history", uuid.uuid4().hex))
    for run in _runs(spark, folder):
        store.merge(catalog_of_run(spark, folder, run, catalog.TRACKED_COLUMNS), run)
    return store.read()


SERVING_UPSERT_COLUMNS = ["appid", "last_run_date", "name", "owners", "price", "discount", "ccu", "languagesAbbs"]


class UpsertStore:
    """A serving table kept current by key.

    Merging a run writes the run's rows, keyed by app, into the run's own partition (a repeated
    merge of the run replaces it); the table is the row of the latest merged run per key, so new
    keys are inserted, present keys updated and absent keys keep their last row. Earlier
    partitions are never rewritten.
    """
    def __init__(self, spark: SparkSession, root: str, value_columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.values = value_columns

    def merge(self, run_rows: DataFrame, run) -> None:
        (
            run_rows.select("appid", *self.values)
            .withColumn("last_run_date", F.lit(run))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("last_run_date")
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.root)
        return latest_per_key(stored, ["appid"], ("last_run_date",))


def serving_table_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge each run into a keyed serving table, in run order; each merge reads its run's snapshots only."""
    values = ["name", "owners", "price", "discount", "ccu", "languagesAbbs"]
    store = UpsertStore(spark, root or work_path(spark, folder, "serving_upsert", uuid.uuid4().hex), values)
    for run in _runs(spark, folder):
        rows = catalog_of_run(spark, folder, run, ["owners", "price", "discount", "languages"])
        store.merge(rows.withColumn("languagesAbbs", language_codes("languages")), run)
    return store.read().select(*SERVING_UPSERT_COLUMNS)


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

SCD2_DAILY_MERGE_SQL = APP_HISTORY_SCD2_SQL

SERVING_TABLE_UPSERT_SQL = f"""
WITH {daily_history_cte(["owners", "price", "discount", "languages"])},
l AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY appid ORDER BY run_date DESC) = 1)
SELECT appid, run_date AS last_run_date, name, owners, price, discount, ccu, {recode_sql()} AS languagesAbbs FROM l
"""
