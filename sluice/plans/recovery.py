"""Rebuilding stored snapshots from the raw responses they were made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.operators.snapshots import latest_per_key, null_safe_differs
from sluice.plans.common import history
from sluice.session import work_path
from sluice.sources.details import record_columns, valid_responses
from sluice.sources.fs import exists
from sluice.sources.tables import read_table

COMPARED = ["ccu", "discount", "genre", "languages", "name", "owners", "price", "tags"]


def rebuilt_snapshots(responses: DataFrame) -> DataFrame:
    """One record per run and requested app, from its latest valid response."""
    keys = ["run_date", "appid"]
    valid = valid_responses(responses).where(F.col("appid").isNotNull()).select(*keys, "requested_at", "request_id", "parsed")
    fields = [(name, kind) for name, kind in catalog.DETAIL_FIELDS if name != "appid"]
    return latest_per_key(valid, keys, ("requested_at", "request_id")).select(*keys, *record_columns("parsed", fields))


def _comparable(side: str, name: str) -> Column:
    """A field's value; tags as sorted entries, so that neither order nor null for none matters."""
    value = F.col(f"{side}.{name}")
    return F.coalesce(F.array_sort(F.map_entries(value)), F.array()) if name == "tags" else value


def rebuild_history_from_landing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the snapshots of all runs with landed details, and compare them with the stored history.

    The rebuilt records are written by run, and a rerun replaces the runs it rebuilds. The result
    says for each run and app whether its record was ``restored`` (only rebuilt), is ``lost`` (only
    stored), ``changed`` (with the fields that differ) or the ``same``.
    """
    responses = read_table(spark, folder, "detail_responses")
    target = out or work_path(spark, folder, "rebuilt_snapshots")
    runs = responses.select("run_date").distinct()
    for row in runs.collect():  # a folder for each run, replaced even where no valid response is left
        of_run = responses.where(F.col("run_date") == F.lit(row["run_date"]))
        rebuilt_snapshots(of_run).drop("run_date").write.mode("overwrite").parquet(f"{target}/run_date={row['run_date']}")

    new = (spark.read.schema(rebuilt_snapshots(responses).schema).parquet(target) if exists(spark, target) else rebuilt_snapshots(responses)).join(
        runs, "run_date", "left_semi").withColumn("found", F.lit(True))
    old = history(spark, folder).join(runs, "run_date", "left_semi").withColumn("found", F.lit(True))
    both = new.alias("new").join(old.alias("old"), ["run_date", "appid"], "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(null_safe_differs(_comparable("new", name), _comparable("old", name)), F.lit(name)) for name in COMPARED
    ]))
    outcome = (
        F.when(F.col("old.found").isNull(), "restored").when(F.col("new.found").isNull(), "lost")
        .when(F.size(differing) > 0, "changed").otherwise("same")
    )
    return both.select("run_date", "appid", outcome.alias("outcome"), differing.alias("differing")).select(
        "run_date", "appid", "outcome",
        F.when(F.col("outcome") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
