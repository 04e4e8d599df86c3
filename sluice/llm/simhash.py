"""SimHash near-duplicates: fingerprints that differ in a few bits, found through shared blocks.

A fingerprint's bit is the majority of that bit over the hashes of the text's word shingles. The
64 bits are split into ``max_bits + 2`` blocks: two fingerprints at most ``max_bits`` apart agree
on at least two of them (pigeonhole), so joining on every pair of blocks finds all close pairs,
and a Hamming check drops the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.cells import cells, components, each_cell
from sluice.llm.staging import stage
from sluice.operators.graph import connected_components
from sluice.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
#: Hashes whose bits are counted at once.
_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words stand between ASCII white space, A-Z lower-cased; a shingle is joined by single spaces
    and hashed with XXH64, seed 42. Fewer words than a shingle takes are one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    hash64 = partial(xxhash.xxh64_intdigest, seed=42)
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(hash64, map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[k:k + _STEP].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _blocks(max_bits: int) -> list[int]:
    """A mask for every pair of the ``max_bits + 2`` blocks, as signed longs."""
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src``, ``dst``: links that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` holds distinct values. The members of a block that are connected get a link to
    one of them each, so a large group gives as many links as it has members, not all its pairs.
    """
    masks = F.array(*[F.lit(m) for m in _blocks(max_bits)])
    members = fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"), "fingerprint"
    )

    def compare(_: dict, items: pa.StructArray) -> dict[str, np.ndarray]:
        found = items.field("fingerprint").to_numpy()
        bits = found.view(np.uint64)  # of a signed number, bitwise_count takes the absolute value
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
        np.fill_diagonal(near, False)
        root = components(near)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return {"src": found[moved], "dst": found[root[moved]]}

    return each_cell(cells(members, ["table", "block"], ["fingerprint"], "fingerprint"), compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable by links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits. Texts without words
    (null, empty, white space) have fingerprint 0 and link like any other. Rows with a null doc_id
    take part; a group of only such rows has a null component_id. No documents give no rows.
    """
    marked = stage(with_fingerprint(docs, shingle), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).select(
        F.col("node").alias("fingerprint"), "component"
    )
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(labelled.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Rows are told apart even if their ids are equal or null: of repeated rows one stays, and no row
    goes because another one has its id. Rows without an id stay only where their group has no other.
    """
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row").alias("doc_id")
    groups = near_duplicate_groups(numbered.select(rank, "text"), shingle, max_bits)
    dropped = groups.where("doc_id._row != component_id._row").select("doc_id._row")
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of ``documents``; fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
