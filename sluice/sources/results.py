"""Stores of job results: validation history partitioned by run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice import catalog


def run_name_of(run_ts: dt.datetime, suffix: str = catalog.RUN_NAME_SUFFIX) -> str:
    """The validation run name: the timestamp as ``%Y%m%d-%H%M%S`` followed by ``suffix``."""
    return run_ts.strftime("%Y%m%d-%H%M%S") + suffix


class ResultHistory:
    """Suite results appended per run under ``path``, partitioned by ``run_date``.

    Writing a run replaces that run's partition only (dynamic partition overwrite), so a rerun
    never doubles a result and earlier runs are kept.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str = "run_date"):
        self.spark = spark
        self.path = path
        self.partition = partition

    def write(self, results: DataFrame) -> None:
        (
            results.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
