"""Paged catalog source: unnest landed page bodies into one row per listed record.

A page body is a JSON object keyed by the record id as text; the values are the records and the
keys are only kept as ``record_key``. A page is valid when its status is 200 and its body parses as
a JSON object; other pages go to an error output instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.json import is_single_value, text_struct_ddl
from sluice.operators.keys import exclude_keys

_RECORD_DDL = text_struct_ddl([n for n, _ in catalog.CATALOG_FIELDS], with_corrupt=False)
_PAGE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``records``: the body as ``map<record_key, record as text>``, null when invalid."""
    parsed = F.from_json(F.col("body"), "map<string, string>", _PAGE_OPTIONS)
    return pages.withColumn("records", F.when((F.col("http_status") == 200) & is_single_value(F.col("body")), parsed))


def page_errors(pages: DataFrame) -> DataFrame:
    """Pages that yield no records: failed fetches and bodies that are not a JSON object."""
    return (
        parse_pages(pages)
        .where(F.col("records").isNull())
        .select("page_fetch_id", "run_date", "page_no", "http_status", "error")
    )


def _objects_only(body: Column, records: Column) -> Column:
    """``records`` without text values that only look like objects.

    As text the two are alike, so a body with a text that begins with a brace is parsed with types.
    """
    typed = F.from_json(body, "map<string, variant>", _PAGE_OPTIONS)

    def no_text(key: Column, _: Column) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_element_at(typed, key)) != "STRING", F.lit(True))

    return F.when(F.rlike(body, F.lit(r':\s*"\s*(\{|\\u007[bB])')), F.map_filter(records, no_text)).otherwise(records)


def unnest_pages(pages: DataFrame, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per record of every valid page; record fields typed by name, null when absent.

    A value that is not an object is no record and costs no other one.

    Repeats across pages or landings stay. Numbers arrive as text and are cast with ``try_cast``,
    so a mistyped field gives null rather than dropping the record.
    """
    fields = fields or catalog.CATALOG_FIELDS
    exploded = parse_pages(pages).withColumn("records", _objects_only(F.col("body"), F.col("records"))).select(
        "page_fetch_id", "run_date", "page_no", "fetched_at",
        F.explode("records").alias("record_key", "value"),
    ).where(F.col("value").startswith("{")).withColumn("rec", F.from_json("value", _RECORD_DDL, _PAGE_OPTIONS))
    typed = [
        (F.col("rec")[n] if t == "string" else F.col("rec")[n].try_cast(t)).alias(n) for n, t in fields
    ]
    return exploded.select("page_fetch_id", "record_key", "run_date", "page_no", "fetched_at", *typed)


def catalog_keys(pages: DataFrame, blocked: DataFrame, run_date) -> DataFrame:
    """App ids listed on the valid pages of one run, blocked ids removed, repeats kept."""
    records = unnest_pages(pages.where(F.col("run_date") == F.lit(run_date)), [("appid", "bigint")])
    keys = records.where(F.col("appid").isNotNull()).select("appid", "page_fetch_id", "page_no", "fetched_at")
    return exclude_keys(keys, blocked, "appid")
