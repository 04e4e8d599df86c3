"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.lists import recode_list
from sluice.operators.quality import load_suite, validate
from sluice.operators.snapshots import daily_history
from tests.conftest import spark_rows

FOLDER = Path(os.environ["TEST_DATA_DIR"]) / "odd"


def as_text(df):
    return df.withColumn("tags", F.to_json("tags"))


def rec(df):
    return df.select("appid", "fetched_at", recode_list("languages", catalog.LANGUAGE_CODES).alias("r"))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dedup_checks_and_recode_ignore_partitioning(spark, parts):
    snaps = spark.read.parquet(str(FOLDER / "app_snapshots.parquet"))
    shuffled = snaps.repartition(parts).orderBy(F.rand(parts)).repartition(parts)
    assert spark_rows(as_text(daily_history(shuffled))) == spark_rows(as_text(daily_history(snaps)))
    checks = load_suite(spark.read.parquet(str(FOLDER / "check_rules.parquet")), "catalog")
    assert spark_rows(validate(shuffled, checks, by=["run_date"])) == spark_rows(validate(snaps, checks, by=["run_date"]))
    assert spark_rows(rec(shuffled)) == spark_rows(rec(snaps))
