"""Serving table: whole-snapshot replace in one step, and key-based upserts.

``SnapshotTable`` keeps each published snapshot in its own folder and a commit log of which one is
current. Publishing writes the new snapshot first and then appends one small commit file, so a
reader sees either the old snapshot or the new one, never a mix, and a failed or refused load
leaves the table as it was. Columns are matched by name; text wider than the column width refuses
the whole load before anything is written, and nothing is ever cut short.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.sources.fs import exists

_COMMIT = "seq bigint, version string, folder string, committed_at timestamp_ntz"


class WidthViolation(ValueError):
    """A text value is wider than the target column; nothing was written."""


def width_violations(df: DataFrame, max_width: int, unit: str = "chars") -> dict[str, int]:
    """Per text column, the number of values wider than ``max_width`` (one aggregate).

    ``unit`` is ``chars`` (code points, as ``VARCHAR(n)`` counts) or ``bytes`` (UTF-8 length, for
    targets that count bytes).
    """
    length = {"chars": F.char_length, "bytes": F.octet_length}[unit]
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return {}
    row = df.agg(*[F.count_if(length(c) > max_width).alias(c) for c in text_cols]).first()
    return {c: row[c] for c in text_cols if row[c]}


class SnapshotTable:
    """A table replaced whole: one folder per published snapshot and a commit log naming the current one."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns
        self.commits = f"{self.root}/_commits"

    def _latest_commit(self) -> Row | None:
        if not exists(self.spark, self.commits):
            return None
        return self.spark.read.schema(_COMMIT).json(self.commits).orderBy(F.col("seq").desc()).first()

    def current_version(self) -> str | None:
        """The version named by the latest commit, or None before the first publish."""
        commit = self._latest_commit()
        return commit and commit["version"]

    def read(self) -> DataFrame | None:
        """The current snapshot, or None before the first publish."""
        commit = self._latest_commit()
        return commit and self.spark.read.parquet(f"{self.root}/versions/{commit['folder']}")

    def replace(self, df: DataFrame, version: str, max_width: int | None = None, unit: str = "chars") -> None:
        """Publish ``df`` as the whole table under ``version``; loading a version again replaces its rows.

        Columns are matched by name to the table's columns; with ``max_width`` any wider text value
        refuses the whole load before anything is written.
        """
        if self.columns is not None:
            df = df.select(*self.columns)
        if max_width is not None:
            bad = width_violations(df, max_width, unit)
            if bad:
                raise WidthViolation(f"values wider than {max_width} {unit}: {bad}")
        folder = f"{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/versions/{folder}")
        before = self._latest_commit()
        commit = self.spark.createDataFrame([(before["seq"] + 1 if before else 1, version, folder, dt.datetime.now())], _COMMIT)
        commit.coalesce(1).write.mode("append").json(self.commits)
