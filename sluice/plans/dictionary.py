"""A dictionary kept as a table, and what follows from changing it.

Lists are recoded by a join on their items, so a new or changed row of the dictionary needs no code
change. Every different list is taken apart once, and put together again in its old order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.lists import list_items
from sluice.plans.common import history
from sluice.plans.sqlparts import DAILY_HISTORY, items_sql, recode_sql
from sluice.session import work_path
from sluice.sources.named import replace_table

ENTRY = "name string, code string"
#: Names that the first dictionary lacks, and one that gets a code of its own.
CHANGES = [("Ukrainian", "UK"), ("Catalan", "CA"), ("Serbian", "SR"), ("Traditional Chinese", "ZH-HANT")]


def changed_dictionary(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """``entries`` with the rows of ``changes`` added, or in place of those with the same name."""
    return entries.join(changes, "name", "left_anti").unionByName(changes)


def recode_by_table(rows: DataFrame, column: str, entries: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``out``: the comma list ``column`` with each item replaced by its code.

    ``entries`` has each ``name`` once. Items that it lacks stay as they are; order, repeats and
    empty items stay too, and null gives null.
    """
    lists = rows.select(column).where(F.col(column).isNotNull()).distinct()
    items = lists.select(column, F.posexplode(list_items(column)).alias("at", "name")).join(entries, "name", "left")
    coded = items.groupBy(column).agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("code", "name").alias("code")))).alias("items"))
    return rows.join(coded.select(column, F.array_join("items.code", ",").alias(out)), column, "left")


def recode_after_dictionary_change(spark: SparkSession, folder: str, changes: list[tuple[str, str]] | None = None,
                                   table: str | None = None, root: str | None = None) -> DataFrame:
    """Recode the stored history with a changed dictionary; returns the records whose codes change, with both.

    The codes of all records are kept in a named table, which gets the new ones. Without ``table``
    and ``root`` the job has its own.
    """
    tag = uuid.uuid4().hex
    root, table = root or work_path(spark, folder, "dictionary", tag), table or f"dictionary.codes_{tag}"
    entries = spark.createDataFrame(list(catalog.LANGUAGE_CODES.items()), ENTRY)
    changed = changed_dictionary(entries, spark.createDataFrame(CHANGES if changes is None else changes, ENTRY))
    records = history(spark, folder, ["languages"]).select("appid", "run_date", "languages")
    stored = replace_table(recode_by_table(records, "languages", entries, "codes"), table, f"{root}/codes")
    recoded = recode_by_table(stored, "languages", changed, "new_codes")
    path = f"{root}/changes"
    recoded.where("codes != new_codes").select(
        "appid", "run_date", F.col("codes").alias("old_codes"), "new_codes").write.parquet(path)
    reported = spark.read.parquet(path)
    new = stored.join(reported.drop("old_codes"), ["appid", "run_date"], "left").withColumn("codes", F.coalesce("new_codes", "codes"))
    replace_table(new.select("appid", "run_date", "languages", "codes"), table, f"{root}/codes")
    return reported


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

_CHANGED = "CASE x " + " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in CHANGES) + " END"

RECODE_AFTER_DICTIONARY_CHANGE_SQL = f"""
WITH {DAILY_HISTORY},
coded AS (SELECT appid, run_date, {recode_sql()} AS old_codes,
  array_to_string(list_transform({items_sql('languages')}, lambda x: coalesce({_CHANGED}, {recode_sql('x')})), ',') AS new_codes FROM daily)
SELECT * FROM coded WHERE old_codes <> new_codes
"""
