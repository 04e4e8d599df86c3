"""Loading records whose fields nobody lists: the data tells the columns and their types.

Records are stored as their values, each with its path and the kind it came with. The schema is what
the stored values have in common, so a later file that brings new fields or wider values changes the
schema and no stored row. ``columns`` lays chosen paths out as typed columns.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_path
from sluice.sources.dump import read_leaves
from sluice.sources.fs import exists
from sluice.sources.tables import read_table

_STORED = "line_id bigint, file_name string, path string, kind string, value string"


def widest(kinds: Column) -> Column:
    """The narrowest type that holds values of all ``kinds``."""
    return F.when(F.size(kinds) == 1, kinds[0]).when(
        F.forall(kinds, lambda kind: kind.isin("bigint", "double")), "double").otherwise("string")


class OpenTable:
    """Records of any shape under ``root``, loaded file by file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def load(self, lines: DataFrame, file_name: str) -> None:
        """Store the records of one dump file; loading a file again replaces its rows, even by none."""
        folder = hashlib.sha256(file_name.encode()).hexdigest()[:32]
        read_leaves(lines.where(F.col("file_name") == file_name)).write.mode("overwrite").parquet(f"{self.root}/file={folder}")

    def values(self) -> DataFrame:
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).option("recursiveFileLookup", True).parquet(self.root)

    def schema(self) -> DataFrame:
        """``path`` and ``type`` over everything that is loaded."""
        return self.values().groupBy("path").agg(F.array_sort(F.collect_set("kind")).alias("kinds")).select("path", widest(F.col("kinds")).alias("type"))

    def rows(self) -> DataFrame:
        """``line_id``, ``path``, ``type`` and ``value`` of every value that is not null, an object or a list."""
        return self.values().join(self.schema(), "path").select("line_id", "path", "type", "value")

    def columns(self, paths: list[str]) -> DataFrame:
        """One row per record with a typed column for each of ``paths``, named by it; null where it is missing."""
        types = {r["path"]: r["type"] for r in self.schema().where(F.col("path").isin(paths)).collect()}
        return self.values().groupBy("line_id").agg(*[
            F.max(F.when(F.col("path") == path, F.col("value"))).try_cast(types.get(path, "string")).alias(path) for path in paths])


def evolving_schema_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every dump file into one table; returns each record's values with the type its path has by now."""
    lines = read_table(spark, folder, "dump_lines")
    table = OpenTable(spark, root or work_path(spark, folder, "open_table", uuid.uuid4().hex))
    for row in lines.select("file_name").distinct().orderBy("file_name").collect():  # one file for each run
        table.load(lines, row["file_name"])
    return table.rows()
