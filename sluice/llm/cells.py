"""Comparing all members of a bucket with each other, however large the bucket is.

A bucket's members are dealt into chunks, and every pair of chunks meets in a cell of its own:
no task ever holds more than two chunks, and what a cell returns is for each member one row, not
one row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024


def cells(members: DataFrame, bucket: list[str], item: list[str], by: str, chunk: int = CHUNK) -> DataFrame:
    """One row per pair of chunks of a bucket: the bucket's columns, ``diagonal`` and ``items``.

    ``items`` holds structs of ``side`` (0 or 1) and the columns ``item``. In a diagonal cell all
    items are of one chunk; elsewhere only pairs of different sides are new. Buckets of a single
    member give no cell. ``by`` names the item column, unique within a bucket, that deals members.
    """
    sizes = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        *bucket, F.ceil(F.col("_n") / chunk).cast("int").alias("_chunks")
    )
    own = F.pmod(F.xxhash64(by, F.lit(7)), F.col("_chunks")).cast("int")
    dealt = members.join(sizes, bucket).withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    )
    return dealt.groupBy(
        *bucket, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")
    ).agg(
        F.collect_list(F.struct((F.col("_own") > F.col("_other")).cast("int").alias("side"), *item)).alias("items")
    ).where(F.size("items") > 1).withColumn("diagonal", F.col("_low") == F.col("_high")).drop("_low", "_high")


def components(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the position of the first node it is connected with."""
    n = len(linked)
    root = np.full(n, -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if root[start] >= 0:
            continue
        front = np.array([start])
        root[start] = start
        while front.size:
            reached = linked[front].any(axis=0) & (root < 0)
            root[reached] = start
            front = np.flatnonzero(reached)
    alone = root < 0
    root[alone] = np.flatnonzero(alone)
    return root


def each_cell(cell_rows: DataFrame, compare: Callable[[dict, pa.StructArray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``compare(row, items)`` to every cell; its arrays become rows of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c != "items"]
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in others}
                found = compare(row, batch.column("items")[k].values)
                if found and len(next(iter(found.values()))):
                    yield pa.RecordBatch.from_pydict(found)

    return cell_rows.mapInArrow(run, schema)
