"""Shards of nearly equal size, cut at sampled splitters of a sorted key.

Records are ordered by a hash of their text, so equal texts lie together. A sample weighted by
size gives quantiles of that order, which split the records into ranges, many for each shard. The
ranges are then measured over all records; overfull ones, which a few texts fill, are subdivided,
and consecutive pieces make up the shards.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import stage
from sluice.sources.tables import read_table

SHARDS = 16
#: Ranges for each shard, and draws for each range.
RANGES, DRAWS = 64, 32
#: A shard border may lie this far from its ideal place, as a share of a shard, to keep a range whole.
SLACK = 0.02


def _position(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` lie below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    values = F.array(*[F.lit(s) for s in splitters])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters)) & (F.get(values, at + step - 1) < key), at + step).otherwise(at))


def shard_borders(pieces: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The shard of each of the consecutive pieces ``(range, part, bytes)``.

    A border goes where a range ends if one ends close to the ideal place, else between two parts.
    """
    total, done, ends = sum(size for _, _, size in pieces), 0, []
    for k, (number, _, size) in enumerate(pieces):
        done += size
        ends.append((done, k + 1 == len(pieces) or pieces[k + 1][0] != number))
    cuts = []
    for k in range(1, shards):
        ideal = total * k / shards
        whole = [at for at, ends_range in ends if ends_range and abs(at - ideal) <= SLACK * total / shards]
        cuts.append(min(whole or [0, *(at for at, _ in ends)], key=lambda at: abs(at - ideal)))
    return [sum(at > cut for cut in cuts) for at, _ in ends]


def _places(rows: DataFrame, shards: int) -> DataFrame:
    """``row``, ``shard`` and ``slot`` of each of ``rows``, a stored table with ``row``, ``size`` and ``key``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = shards * RANGES
    chance = F.pmod(F.xxhash64("row", F.lit(11)), F.lit(1 << 30)) / F.lit(1 << 30)
    draws = F.floor(F.col("size") * (wanted * DRAWS / max(total, 1)) + chance)
    shares = F.array(*[F.lit(k / wanted) for k in range(1, wanted)])
    sample = rows.withColumn("draws", draws).where("draws > 0")
    found = sample.agg(F.percentile("key", shares, F.col("draws")).alias("at")).first()["at"] or []
    rows = stage(rows.withColumn("range", _position(F.col("key"), sorted({int(x) for x in found}))), "shard-ranges")

    full = total / wanted
    measured = rows.groupBy("range").agg(F.sum("size").alias("bytes"))
    parts = measured.select("range", F.when(F.col("bytes") > 2 * full, F.ceil(F.col("bytes") / max(full, 1))).otherwise(1).alias("parts"))
    rows = rows.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("row", F.lit(5)), F.col("parts")).cast("int"))
    # at most twice as many pieces as ranges, and three times for rounding up
    pieces = sorted(rows.groupBy("range", "part").agg(F.sum("size"), F.count(F.lit(1))).collect())
    plan, placed = [], [0] * shards
    for (number, part, _, count), shard in zip(pieces, shard_borders([tuple(p[:3]) for p in pieces], shards)):
        plan.append({"range": number, "part": part, "shard": shard, "first": placed[shard]})
        placed[shard] += count
    plan = rows.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<range:int,part:int,shard:int,first:bigint>>")))
    within = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "row"))
    return rows.withColumn("within", within).join(F.broadcast(plan), ["range", "part"]).select(
        "row", "shard", (F.col("first") + F.col("within") - 1).alias("slot"))


def shard_records(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (from 0 in each shard, no gaps); columns of these names are replaced.

    Size is the text's length in bytes plus 1, so null and empty texts count 1. Shards differ in
    size by a few hundredths of their size, unless a single record is larger than that; with fewer
    records than shards some stay empty. Equal texts share a shard except where a border has to
    divide a large group of them. Rows with the same id, or without one, are placed one by one.
    """
    numbered = stage(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "numbered-records")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = stage(numbered.select(
        F.col("_row").alias("row"), (F.length(content) + 1).cast("long").alias("size"), F.xxhash64(content).alias("key")), "shard-keys")
    return numbered.join(_places(rows, shards).withColumnRenamed("row", "_row"), "_row").drop("_row")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole records to a folder for each shard under ``path``, which must be new."""
    shard_records(docs, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of ``documents``, by the law that shards hold equal ``bytes``."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shard_records(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
