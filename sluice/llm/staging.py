"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone under the folder that the cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The readers start from files, so neither repeated use nor a lost executor repeats the work
    that made them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
