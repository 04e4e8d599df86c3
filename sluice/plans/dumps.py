"""Jobs over the landed record dumps and the raw landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.plans.common import curate
from sluice.plans.sqlparts import VALID_BODY, json_field_sql
from sluice.session import work_path
from sluice.sources.details import record_columns, valid_responses
from sluice.sources.dump import field_inventory, normalize_dump, read_dump_relaxed, records_of, rejects_of
from sluice.sources.landing import read_landing
from sluice.sources.tables import read_table, resolve_run


def _ingest_dump(spark: SparkSession, folder: str, out: str | None) -> DataFrame:
    """Normalise every dump line once and store it (records and quarantine are partitions of one write)."""
    target = out or work_path(spark, folder, "lossless_dump_ingest")
    norm = normalize_dump(read_table(spark, folder, "dump_lines"))
    norm.where(F.col("status") != "blank").write.mode("overwrite").partitionBy("status").parquet(target)
    return spark.read.schema(norm.schema).parquet(target)


def lossless_dump_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every non-blank dump line as one accepted record or one quarantined reject; returns the records.

    The Python parse runs once per line; records and quarantine are read back from the stored output.
    """
    return records_of(_ingest_dump(spark, folder, out))


def dump_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The quarantine of the lossless ingest: rejected lines with their id and file."""
    return rejects_of(_ingest_dump(spark, folder, out))


def dump_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level field seen in accepted dump records: how often, non-null, value kinds."""
    return field_inventory(normalize_dump(read_table(spark, folder, "dump_lines")))


def dump_to_curated_parquet(spark: SparkSession, folder: str, file_name: str | None = None, out: str | None = None) -> DataFrame:
    """Read one dump file with relaxed JSON rules, drop bad lines, recode languages, write Parquet.

    The default file is the latest one by name. A rerun for the same file replaces its output.
    """
    lines = read_table(spark, folder, "dump_lines")
    if file_name is None:
        file_name = lines.agg(F.max("file_name")).first()[0]
    records = read_dump_relaxed(lines.where(F.col("file_name") == file_name))
    curated = curate(records)
    target = out or work_path(spark, folder, "curated_from_dump", file_name)
    curated.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def landing_roundtrip(spark: SparkSession, folder: str, run_date=None, out: str | None = None) -> DataFrame:
    """Write a run's valid detail bodies as strict JSON lines (with request_id), read them back."""
    responses = read_table(spark, folder, "detail_responses")
    run = resolve_run(responses, run_date)
    valid = valid_responses(responses.where(F.col("run_date") == F.lit(run)))
    records = valid.select("request_id", *record_columns("parsed"))
    target = out or work_path(spark, folder, "landing_roundtrip", f"run_date={run}")
    records.write.mode("overwrite").json(target)
    return read_landing(spark, target, extra=[("request_id", "bigint")])


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

LANDING_ROUNDTRIP_SQL = f"""
SELECT request_id,
  {", ".join(json_field_sql("body", n, t) + " AS " + n for n, t in catalog.DETAIL_FIELDS if n != "tags")},
  CASE WHEN json_type(body, '$.tags') = 'OBJECT' AND len(json_keys(body, '$.tags')) > 0
       THEN CAST(json_extract(body, '$.tags') AS MAP(VARCHAR, BIGINT)) END AS tags
FROM detail_responses
WHERE run_date = (SELECT max(run_date) FROM detail_responses) AND {VALID_BODY}
"""
