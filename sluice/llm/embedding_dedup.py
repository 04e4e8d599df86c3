"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into binary codes whose bits split like the vectors
do; taking the sample's mean off first keeps the codes balanced when all vectors lean one way.
Parts of the codes are the keys of several tables. Vectors that share a key in any table are
compared by cosine in their original form. Identical vectors are compared as one.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.cells import cells, components, each_cell
from sluice.llm.staging import stage
from sluice.operators.graph import connected_components
from sluice.sources.tables import read_table

COSINE = 0.93
#: The rotations are learned on this many vectors; every vector is indexed.
SAMPLE = 20_000
#: Share of the pairs just at the threshold that some table finds.
RECALL = 0.999
_CHUNK = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation that brings unit vectors closest to the corners of a cube (Gong and Lazebnik)."""
    size = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def table_layout(n: int, cosine: float, spread: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a key and number of tables: keys grow with the data, tables make up for longer keys.

    ``spread`` holds squared distances of unit vectors from their mean. The closer they are to it,
    the wider the angle at which it sees two vectors of a given cosine, and the more tables it takes.
    Where tables would compare more pairs than there are, a single one without bits holds all.
    """
    bits = max(8, math.ceil(math.log2(max(n, 1) / 4096)))
    seen = np.clip(1 - (1 - cosine) / np.maximum(spread, 1e-9), 0, 1)
    missed = 1 - (1 - np.arccos(seen) / math.pi) ** bits
    tables = bisect_left(range(1 << bits), True, lo=1, key=lambda k: bool((missed ** k).mean() <= 1 - recall)) if len(spread) else 1
    return (bits, tables) if tables < 1 << bits else (0, 1)


def with_keys(distinct: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``distinct`` and ``keys``, one for each table; ``distinct`` is a stored table with ``id`` and ``embedding``.

    Vectors are neither null nor zero and hold finite numbers only.
    """
    n, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    size = size or 1
    picked = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    sample = _unit(_matrix(picked, size)) if len(picked) else np.zeros((0, size))
    mean = sample.mean(axis=0) if len(picked) else np.zeros(size)
    sample -= mean
    bits, tables = table_layout(n, cosine, (sample ** 2).sum(axis=1))
    rotations = np.concatenate([learn_rotation(sample, seed) for seed in range(max(1, math.ceil(bits * tables / size)))], axis=1)
    rotations = rotations[:, :bits * tables]
    powers = 1 << np.arange(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (_unit(_matrix(batch.column("embedding"), size)) - mean) @ rotations
            keys = (projected > 0).reshape(len(projected), tables, bits) @ powers
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    return distinct.mapInArrow(run, distinct.withColumn("keys", F.array(F.lit(0).cast("long"))).schema)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _links(members: DataFrame, cosine: float) -> DataFrame:
    """Per vector and cell: ``id``, ``links`` not counted elsewhere, ``root`` it is connected with."""

    def compare(row: dict, items: pa.StructArray) -> dict[str, np.ndarray]:
        ids, count, side = (items.field(c).to_numpy() for c in ("id", "count", "side"))
        embedding = items.field("embedding")
        vectors = _unit(_matrix(embedding, int(np.diff(embedding.offsets.to_numpy()).max())))
        near = vectors @ vectors.T >= cosine
        np.fill_diagonal(near, False)
        if not row["diagonal"]:
            near &= side[:, None] != side[None, :]
        if not near.any():
            return {}
        one, other = np.nonzero(near)
        keys = items.field("keys").flatten().to_numpy().reshape(len(ids), -1)
        first = np.ones(len(one), bool)  # a pair counts in the first table where its keys agree
        for table in range(row["table"]):
            first &= keys[one, table] != keys[other, table]
        links = np.bincount(one, count[other] * first, len(ids)).astype(np.int64)
        some = np.flatnonzero(near.any(axis=1))
        return {"id": ids[some], "links": links[some], "root": ids[components(near)[some]]}

    spread = members.select("label", F.posexplode("keys").alias("table", "key"), "id", "count", "embedding", "keys")
    return each_cell(
        cells(spread, ["label", "table", "key"], ["id", "count", "embedding", "keys"], "id", _CHUNK), compare, "id long, links long, root long")


def vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors link when their labels are equal and their cosine is at least ``cosine``; a component
    is named by its smallest vec_id, whose row is kept. Null labels, and vectors that are null,
    empty, zero or hold null or non-finite components, link with nothing. Vectors of different
    lengths compare as if filled up with zeros. Every row with a repeated vec_id counts as a vector.
    """
    number = F.col("embedding")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(number, lambda x: F.coalesce(x != 0, F.lit(False)))
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, number).alias("embedding"))
    distinct = stage(rows.where("label is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("first"), F.count(F.lit(1)).alias("count")
    ).withColumn("id", F.xxhash64("label", "embedding")), "distinct-vectors")
    found = stage(_links(with_keys(distinct, cosine), cosine), "vector-links")

    groups = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").join(counted, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    known = labelled.join(firsts, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("count") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.cast("long").alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector of ``embeddings``."""
    return vector_groups(read_table(spark, folder, "embeddings"))
