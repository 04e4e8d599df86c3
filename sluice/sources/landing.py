"""Raw landing: bodies written one strict JSON line each, replacing the run's folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.json import CORRUPT


def land_bodies(bodies: DataFrame, path: str) -> None:
    """Write each ``body`` (already a JSON object) as one line of text under ``path``, replacing it."""
    lines = F.regexp_replace("body", r"[\r\n]+", " ")  # in valid JSON they stand only between tokens
    bodies.withColumn("body", lines).write.mode("overwrite").text(path)


def land_records(records: DataFrame, path: str) -> None:
    """Write typed records as strict JSON lines (nulls omitted) under ``path``, replacing it."""
    records.write.mode("overwrite").json(path)


def landing_schema(extra: list[tuple[str, str]] | None = None) -> str:
    fields = list(extra or []) + list(catalog.DETAIL_FIELDS)
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def read_landing(spark: SparkSession, path: str, extra: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read landed JSON lines with an explicit schema (no inference pass); malformed lines fail the read."""
    schema = landing_schema(extra)
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return df.drop(CORRUPT) if CORRUPT in df.columns else df


def write_counted(rows: DataFrame, path: str, counts: dict[str, Column], mode: str = "append") -> dict[str, int]:
    """Write ``rows`` as Parquet and return the aggregates ``counts`` over them, taken while they are written."""
    observed = Observation()
    rows.observe(observed, *[c.alias(name) for name, c in counts.items()]).write.mode(mode).parquet(path)
    return observed.get
