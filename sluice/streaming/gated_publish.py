"""Snapshots read as a stream; each run is checked with a suite and published only while it passes.

A micro-batch is one step: its rows go to a folder of their own, its counts are added to those of the
batches before it, and the verdicts that follow are written last. Finishing that write is what makes
the batch count. Readers take the latest finished verdicts and only the rows these have counted, so
no row is ever seen under a verdict that does not know it. The state is a row for each run and rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import catalog
from sluice.operators.quality import load_suite, success_of, validate
from sluice.plans.sqlparts import suite_counts_sql
from sluice.session import work_path
from sluice.sources.fs import committed, partition_values, stream_source
from sluice.sources.tables import read_table

SNAPSHOT_SCHEMA = (
    "appid bigint, run_date date, fetched_at timestamp_ntz, name string, developer string, publisher string, "
    "score_rank string, positive bigint, negative bigint, userscore int, owners string, average_forever bigint, "
    "average_2weeks bigint, median_forever bigint, median_2weeks bigint, price string, initialprice string, "
    "discount string, ccu bigint, languages string, genre string, tags map<string,bigint>"
)
#: Bytes of files in a micro-batch. Each batch has a fixed cost of seconds, which many small files must not multiply.
BATCH_BYTES = 256 << 20


_VERDICTS = "run_date date, rule_id bigint, row_count bigint, considered bigint, unexpected bigint, mostly double, success boolean, published boolean"


class GatedPublish:
    """Snapshots streamed in, checked per run over all batches so far, published while passing."""

    def __init__(self, spark: SparkSession, source: tuple[str, dict], rules: DataFrame, out: str,
                 suite: str = catalog.GATE_SUITE, files_per_batch: int | None = None):
        """A micro-batch takes ``files_per_batch`` files, or else files of ``BATCH_BYTES`` in all."""
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.checks = load_suite(rules, suite)
        self.suite = suite
        self.files_per_batch = files_per_batch

    def _finished(self, before: int | None = None) -> int | None:
        """The latest batch whose verdicts are complete (below ``before``)."""
        batches = sorted((int(b) for b in partition_values(self.spark, f"{self.out}/verdicts", "batch")), reverse=True)
        return next((b for b in batches if (before is None or b < before) and committed(self.spark, f"{self.out}/verdicts/batch={b}")), None)

    def _verdicts_of(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], _VERDICTS)
        return self.spark.read.schema(_VERDICTS).parquet(f"{self.out}/verdicts/batch={batch}")

    def _publish(self, rows: DataFrame, batch: int, on_rows: Callable[[int], None] | None) -> None:
        """Store one batch's rows, then the verdicts over everything up to it; doing it again changes nothing."""
        rows.write.mode("overwrite").parquet(f"{self.out}/rows/batch={batch}")
        if on_rows:
            on_rows(batch)
        stored = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.out}/rows/batch={batch}")
        new = validate(stored, self.checks, by=["run_date"], suite=self.suite)
        columns = ["run_date", "rule_id", "row_count", "considered", "unexpected", "mostly"]
        counts = self._verdicts_of(self._finished(before=batch)).select(columns).unionByName(new.select(columns)).groupBy("run_date", "rule_id").agg(
            *[F.sum(c).alias(c) for c in columns[2:5]], F.max("mostly").alias("mostly"))
        judged = counts.withColumn("success", success_of(F.col("considered"), F.col("unexpected"), F.col("mostly")))
        passed = F.min(F.col("success").cast("int")).over(Window.partitionBy("run_date")) == 1
        judged.withColumn("published", passed & (F.col("row_count") > 0)).write.mode("overwrite").parquet(f"{self.out}/verdicts/batch={batch}")

    def run(self, on_rows: Callable[[int], None] | None = None) -> None:
        """Process everything available, then stop. ``on_rows`` is called between a batch's rows and its verdicts."""
        limit = {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
        rows = (
            self.spark.readStream.schema(SNAPSHOT_SCHEMA)
            .options(**self.source[1], **limit)
            .parquet(self.source[0])
        )
        rows.writeStream.foreachBatch(lambda batch, number: self._publish(batch, number, on_rows)).option(
            "checkpointLocation", f"{self.out}/_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def verdicts(self) -> DataFrame:
        """One row per run and rule with the counts, success and ``published``."""
        return self._verdicts_of(self._finished()).drop("mostly")

    def published_rows(self) -> DataFrame:
        """The rows that the latest verdicts have counted, of the runs that pass."""
        last = self._finished()
        if last is None:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        runs = self.verdicts().where("published").select("run_date").distinct()
        rows = self.spark.read.schema(f"{SNAPSHOT_SCHEMA}, batch int").parquet(f"{self.out}/rows")
        return rows.where(F.col("batch") <= last).drop("batch").join(runs, "run_date", "left_semi")


def streaming_gated_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the snapshot table through the gate; one row per run and rule with ``published``."""
    job = GatedPublish(
        spark, stream_source(spark, folder, "app_snapshots"), read_table(spark, folder, "check_rules"),
        out or work_path(spark, folder, "gated_publish", uuid.uuid4().hex),
    )
    job.run()
    return job.verdicts()


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

STREAMING_GATED_PUBLISH_SQL = f"""
WITH {suite_counts_sql(catalog.GATE_SUITE)}
SELECT run_date, rule_id, row_count, considered, unexpected, success,
  bool_and(success) OVER (PARTITION BY run_date) AND row_count > 0 AS published
FROM suite
"""
