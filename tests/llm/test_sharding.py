"""Shards are equal in size, hold every record once and keep equal texts together."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from sluice.llm.sharding import shard_records, write_shards


def test_sizes_slots_and_groups(spark):
    rng = random.Random(9)
    rows = [(k, "x" * rng.randrange(2000) + str(k), 1) for k in range(3000)]
    rows += [(k, "copy " * 100, 1) for k in range(3000, 5000)]  # a quarter of all bytes
    rows += [(k, f"group {k // 20} " * 20, 1) for k in range(5000, 5400)]
    rows += [(None, None, 1), (None, "", 1), (7, "again é", 1), (7, "again é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_records(docs).collect()
    assert sorted(((r["doc_id"] or -1, r["text"] or "") for r in got)) == sorted((k or -1, t or "") for k, t, _ in rows)  # whole records
    size, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        if r["doc_id"] is not None and 5000 <= r["doc_id"] < 5400:
            where[r["doc_id"] // 20].add(r["shard"])
    assert set(size) == set(range(16))
    assert max(size.values()) < 1.08 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in where.values()) <= 1


def test_few_and_no_records(spark):
    schema = "doc_id long, text string"
    assert shard_records(spark.createDataFrame([], schema)).count() == 0
    got = shard_records(spark.createDataFrame([(1, "a"), (2, None)], schema)).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 2]
    assert {r["slot"] for r in got} <= {0, 1}


def test_thousands_of_equal_rows_without_an_id(spark, scratch):
    rows = [(None, "the same text " * 40)] * 3000 + [(k, f"text {k} " * 70) for k in range(3000)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards").groupBy("shard").agg(F.sum(F.length("text") + 1).alias("size"), F.count("*").alias("n")).collect()
    sizes = [r["size"] for r in written]
    assert len(sizes) == 16 and sum(r["n"] for r in written) == 6000
    assert max(sizes) < 1.1 * min(sizes)


def test_as_the_first_job_of_a_session():
    job = """
from pyspark.sql import SparkSession
from sluice.llm.sharding import shard_records
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(k, f"text {k}") for k in range(100)], "doc_id long, text string")
assert {r["shard"] for r in shard_records(docs).collect()} == set(range(16))
"""
    root = Path(__file__).resolve().parents[2]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", job], check=True, env=environment, timeout=300)
