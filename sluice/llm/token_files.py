"""Token ids in compressed files: range coding with one shared table of token frequencies.

The ids of consecutive documents form blocks. A block is coded by itself with a static range
asymmetric numeral system, dealt over interleaved lanes that step together, and starts from its
own states, so every block is a checkpoint from which reading can begin. It lists its documents
and carries a checksum. Blocks are rows of Parquet files, in the order of the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import new_folder, stage
from sluice.llm.tokens import arrow_schema, in_batches, map_tokens, tokenizer_file
from sluice.sources.tables import read_table

END_ID = 0
#: Tokens in a block, unless its last document is longer; lanes; bits of the frequencies' sum.
BLOCK, LANES, BITS = 1 << 18, 1024, 20
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)


class FrequencyTable:
    """Frequencies that sum to 2**BITS, at least 1 for every token that occurs."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, counts = np.asarray(tokens, np.int64)[order], np.asarray(counts, float)[order]
        spare = (1 << BITS) - len(counts)
        if spare < 0:
            raise ValueError(f"more than {1 << BITS} different tokens")
        share = np.floor(counts * (spare / max(counts.sum(), 1))).astype(np.int64) + 1
        if len(share):
            share[np.argmax(share)] += (1 << BITS) - share.sum()
        self.frequency = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.slot = np.repeat(np.arange(len(share), dtype=np.int32), share)
        self.symbol = np.zeros(self.tokens.max(initial=-1) + 1, np.int32)
        self.symbol[self.tokens] = np.arange(len(share))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Final lane states and the stream of 32-bit words, in the order of decoding."""
        symbols = self.symbol[ids]
        state, words = np.full(LANES, _LOW), []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            own = symbols[at:at + LANES]
            frequency, x = self.frequency[own], state[:len(own)]
            full = x >= frequency << np.uint64(63 - BITS)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            whole = x // frequency
            state[:len(own)] = (whole << np.uint64(BITS)) + (x - whole * frequency) + self.start[own]
        return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))

    def decode(self, n: int, states: bytes, words: bytes) -> np.ndarray:
        state, stream, read = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64), 0
        out = np.empty(n, np.int64)
        for at in range(0, n, LANES):
            x = state[:min(LANES, n - at)]
            slot = x & np.uint64((1 << BITS) - 1)
            own = self.slot[slot]
            out[at:at + len(x)] = own
            x = self.frequency[own] * (x >> np.uint64(BITS)) + slot - self.start[own]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << _WORD | stream[read:read + len(low)]
            read += len(low)
            state[:len(x)] = x
        return self.tokens[out].astype("<u4")


def _token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of consecutive documents, still as plain integers.

    ``part`` numbers the tasks in the order of documents, ``first`` the ids of a task before a block.
    The last block of a task, which may be empty, has in ``counts`` how often the task met each token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(documents: Iterator[tuple[object, bytes]]) -> Iterator[dict]:
        keys, lengths, held, size, first, total = [], [], [], 0, 0, np.zeros(0, np.int64)

        def block() -> dict:
            nonlocal total
            ids = b"".join(held)
            found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
            return {"first": first, "doc_ids": keys, "lengths": lengths, "ids": ids, "counts": None}

        for doc_id, ids in documents:
            keys.append(doc_id)
            lengths.append(len(ids) // 4 + 1)
            held += [ids, end]
            size += lengths[-1]
            if size >= BLOCK:
                yield block()
                keys, lengths, held, size, first = [], [], [], 0, first + size
        if first or keys:
            last, seen = block(), np.flatnonzero(total)
            yield last | {"counts": [{"token": token, "n": n} for token, n in zip(seen.tolist(), total[seen].tolist())]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"first long, doc_ids array<{kind}>, lengths array<long>, ids binary, counts array<struct<token: long, n: long>>"
    return map_tokens(ordered, tokenizer, rows, schema).withColumn("part", F.spark_partition_id())


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts in ascending doc_id order to ``<path>/blocks`` and ``<path>/frequencies``.

    Every document ends with ``end_id``; null and empty texts are that id alone. Documents without
    an id come first; repeated ids follow each other in the order of their texts.
    """
    blocks = stage(_token_blocks(docs, tokenizer, end_id), "token-blocks")
    counted = blocks.select(F.inline("counts")).groupBy("token").agg(F.sum("n").alias("n"))
    counted.coalesce(1).write.parquet(f"{path}/frequencies")
    table = _shared_table(docs.sparkSession, path)
    blocks = blocks.drop("counts")
    schema = blocks.drop("ids").withColumns({
        "states": F.lit(b""), "words": F.lit(b""), "checksum": F.lit(0).cast("long")}).schema
    coded = arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    ids = row.pop("ids")
                    states, words = table.value.encode(np.frombuffer(ids, "<u4"))
                    yield row | {"states": states, "words": words, "checksum": zlib.crc32(ids)}

        yield from in_batches(rows(), coded)

    blocks.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(f"{path}/blocks")


def _shared_table(spark: SparkSession, path: str):
    """The frequency table, one row for each token of the vocabulary, for all workers."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    return spark.sparkContext.broadcast(FrequencyTable(np.array([r["token"] for r in rows]), np.array([r["n"] for r in rows])))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    Blocks are decoded side by side. One whose ids do not match its checksum is an error.
    """
    blocks, table = spark.read.parquet(f"{path}/blocks"), _shared_table(spark, path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, k: n + k)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))  # one row for each task that wrote
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, doc_id {kind}, offset long, n_tokens long, ids binary"
    decoded = arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    ids = table.value.decode(sum(row["lengths"]), row["states"], row["words"]).tobytes()
                    if zlib.crc32(ids) != row["checksum"]:
                        raise ValueError(f"the block at {row['first']} of part {row['part']} is damaged")
                    at = 0
                    for doc_id, n in zip(row["doc_ids"], row["lengths"]):
                        yield {"part": row["part"], "doc_id": doc_id, "offset": row["first"] + at, "n_tokens": n, "ids": ids[4 * at:4 * (at + n)]}
                        at += n

        yield from in_batches(rows(), decoded)

    return blocks.mapInArrow(decode, schema).join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents``, and describe each document from the files."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
