"""Streams: restart after any micro-batch gives the batch result once; late rows update verdicts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice import catalog
from sluice.sources.dump import read_dump
from sluice.streaming.dump_stream import DumpStream
from sluice.streaming.gated_publish import GatedPublish
from tests.conftest import spark_rows

FOLDER = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


class Stop(RuntimeError):
    pass


def as_text(df):
    return df.withColumn("tags", F.to_json("tags"))


def split_into_files(spark, table, path, files, order):
    df = spark.read.parquet(str(FOLDER / f"{table}.parquet"))
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.mode("overwrite").parquet(path)
    return df


def test_dump_stream_restarts_without_loss_or_repeats(spark, scratch):
    lines = split_into_files(spark, "dump_lines", f"{scratch}/src", 5, "line_id")
    out = f"{scratch}/out"
    for stop_at in (0, 2):
        def stop(batch_id, stop_at=stop_at):
            if batch_id == stop_at:
                raise Stop(batch_id)

        with pytest.raises(Exception):
            DumpStream(spark, (f"{scratch}/src", {}), out).run(on_batch=stop)
    stream = DumpStream(spark, (f"{scratch}/src", {}), out)
    stream.run()
    records, rejects = read_dump(lines)
    assert spark_rows(as_text(stream.records())) == spark_rows(as_text(records))
    assert spark_rows(stream.quarantine()) == spark_rows(rejects)


def test_gated_publish_updates_verdicts_when_late_rows_arrive(spark, scratch):
    src = f"{scratch}/snaps"
    snaps = spark.read.parquet(str(FOLDER / "app_snapshots.parquet"))
    runs = sorted(r[0] for r in snaps.select("run_date").distinct().collect())
    last = runs[-1]
    clean = snaps.where(F.col("appid").isNotNull() & F.col("owners").isin(catalog.OWNER_BANDS) & (F.col("discount") == "0"))
    # first arrival: clean rows of the last run only, so it passes
    clean.where(F.col("run_date") == last).write.mode("overwrite").parquet(f"{src}/part=1")
    rules = spark.read.parquet(str(FOLDER / "check_rules.parquet"))
    job = GatedPublish(spark, (src, {"recursiveFileLookup": "true"}), rules, f"{scratch}/gp")
    job.run()
    v = {r["rule_id"]: r for r in job.verdicts().where(F.col("run_date") == last).collect()}
    assert all(r["published"] for r in v.values())
    assert job.published_rows().count() == clean.where(F.col("run_date") == last).count()
    # late rows of the same run arrive, one of them dirty: the run is withdrawn
    late = snaps.where((F.col("run_date") == last) & (F.col("discount") == "150")).limit(1)
    late.write.mode("overwrite").parquet(f"{src}/part=2")
    job.run()
    v = {r["rule_id"]: r for r in job.verdicts().where(F.col("run_date") == last).collect()}
    assert not any(r["published"] for r in v.values())
    assert job.published_rows().count() == 0


def test_rows_are_not_seen_before_a_verdict_counts_them(spark, scratch):
    run = spark.read.parquet(str(FOLDER / "app_snapshots.parquet")).where("run_date = date'2024-03-17'")
    clean = run.where(F.col("appid").isNotNull() & F.col("owners").isin(catalog.OWNER_BANDS) & (F.col("discount") == "0"))
    clean.write.parquet(f"{scratch}/snaps/part=1")
    rules = spark.read.parquet(str(FOLDER / "check_rules.parquet"))

    def job():
        return GatedPublish(spark, (f"{scratch}/snaps", {"recursiveFileLookup": "true"}), rules, f"{scratch}/out", files_per_batch=100)

    job().run()
    run.where("discount = '150'").limit(1).write.parquet(f"{scratch}/snaps/part=2")

    def stop(batch):
        raise Stop(batch)

    with pytest.raises(Exception):
        job().run(on_rows=stop)
    assert job().published_rows().count() == clean.count()  # as before the batch that was stopped
    job().run()
    assert job().published_rows().count() == 0
    assert job().verdicts().where("rule_id is not null").agg(F.max("row_count")).first()[0] == clean.count() + 1


def test_small_files_share_a_batch(spark, scratch):
    spark.range(6).selectExpr("id AS appid", "date'2024-03-17' AS run_date").repartition(6).write.parquet(f"{scratch}/snaps")
    rules = spark.read.parquet(str(FOLDER / "check_rules.parquet"))
    batches = []
    job = GatedPublish(spark, (f"{scratch}/snaps", {}), rules, f"{scratch}/out")
    job.run(on_rows=batches.append)
    assert batches == [0]
    assert {r["row_count"] for r in job.verdicts().collect()} == {6}
