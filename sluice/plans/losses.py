"""Why an app is missing from the published catalog: the step of the daily run that lost it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.operators.quality import Check, failed_rules, load_suite
from sluice.plans.common import language_codes
from sluice.sources.details import valid_responses
from sluice.sources.dump import normalize_dump, records_of, relaxed_record
from sluice.sources.pages import unnest_pages
from sluice.sources.tables import read_table


def dump_progress(lines: DataFrame, checks: list[Check]) -> DataFrame:
    """Per run and app with a readable dump line: whether one was transformed, passed the checks, and fits the table.

    The run is the date in the file's name. Lines are reduced to three flags before the shuffle.
    """
    records = records_of(normalize_dump(lines), source=["file_name", "line"]).where(F.col("appid").isNotNull())
    kept = relaxed_record(F.col("line")).isNotNull()
    valid = F.size(failed_rules(records, checks)) == 0
    texts = [language_codes() if c == "languagesAbbs" else F.col(c) for c in catalog.SERVING_TEXT_COLUMNS]
    fits = reduce(lambda a, b: a & b, [F.coalesce(F.char_length(t) <= catalog.SERVING_WIDTH, F.lit(True)) for t in texts])
    steps = records.select(
        F.regexp_extract("file_name", r"run_date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date").alias("run_date"),
        "appid", kept.alias("kept"), valid.alias("valid"), fits.alias("fits"),
    )
    return steps.groupBy("run_date", "appid").agg(
        F.max("kept").alias("transformed"),
        F.max(F.col("kept") & F.col("valid")).alias("checked"),
        F.max(F.col("kept") & F.col("valid") & F.col("fits")).alias("fitted"),
    )


def lost_apps_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Every app that a run's catalog pages list, with the first step that lost it (null: none did).

    ``blocked``: on the blocklist; ``detail``: no valid answer to its requests; ``dump``: no readable
    line in the run's dump; ``transform``: every line dropped by the relaxed reader; ``check``: every
    line left fails a rule of the publication suite; ``width``: every line left has a text too wide
    for the serving table.
    """
    keys = ["run_date", "appid"]
    listed = unnest_pages(read_table(spark, folder, "catalog_pages"), [("appid", "bigint")]).select(*keys).where(F.col("appid").isNotNull()).distinct()
    blocked = read_table(spark, folder, "blocked_apps").select("appid").distinct().withColumn("blocked", F.lit(True))
    answered = valid_responses(read_table(spark, folder, "detail_responses")).select(*keys).distinct().withColumn("answered", F.lit(True))
    checks = load_suite(read_table(spark, folder, "check_rules"), catalog.GATE_SUITE)
    dumped = dump_progress(read_table(spark, folder, "dump_lines"), checks)
    lost_at = (
        F.when(F.col("blocked"), "blocked").when(F.col("answered").isNull(), "detail").when(F.col("transformed").isNull(), "dump")
        .when(~F.col("transformed"), "transform").when(~F.col("checked"), "check").when(~F.col("fitted"), "width")
    )
    return listed.join(blocked, "appid", "left").join(answered, keys, "left").join(dumped, keys, "left").select(*keys, lost_at.alias("lost_at"))
