"""Packing documents into training sequences of a fixed length, with as little waste as possible.

Pieces of equal length can stand in for each other, so packing needs only how many pieces there
are of each length. First come reductions by dominance (Martello and Toth): a set of pieces that
is at least as good as any other set with the same largest piece is fixed as a sequence. The rest
is packed by best fit, longest first. The plan is then applied to the pieces where they are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import stage
from sluice.llm.tokens import REMEMBERED, map_tokens, tokenizer_file
from sluice.sources.tables import read_table

CAPACITY = 4096
END_ID = 1

#: How often a kind of sequence occurs, and its lengths with how many pieces of each it takes.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def _reduce(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sequences that dominate all others with their largest piece, and take them from ``left``."""
    fixed: list[Pattern] = []
    lengths = sorted(left)

    def take(*parts: tuple[int, int], times: int) -> None:
        fixed.append((times, parts))
        for length, n in parts:
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.remove(length)

    for length in sorted(left, reverse=True):
        while length in left:
            room = capacity - length
            # what else could go in: the largest that fits, and the two smallest
            others = [n for n in lengths[:bisect_right(lengths, room)] if n != length or left[length] > 1]
            if not others:
                take((length, 1), times=left[length])
                break
            partner = others[-1]
            smallest = [n for n in others[:2] for _ in range(min(2, left[n] - (n == length)))][:2]
            if partner != room and len(smallest) == 2 and sum(smallest) <= room:
                break  # two more may fit: left to best fit
            if partner == length:
                take((length, 2), times=left[length] // 2)
            else:
                take((length, 1), (partner, 1), times=min(left[length], left[partner]))
    return fixed


def _best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, pattern: Pattern) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(pattern)

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(capacity, (count, ()))
                continue
            room = rooms[at]
            times, parts = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            each = min(room // length, count)
            filled = min(times, count // each)
            count -= filled * each
            put(room - each * length, (filled, (*parts, (length, each))))
            if times > filled and parts:
                put(room, (times - filled, parts))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that together take every piece; ``lengths`` counts the pieces of each length."""
    left = {length: n for length, n in lengths.items() if n}
    fixed = _reduce(left, capacity)
    return fixed + _best_fit(left, capacity)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, remembered: int = REMEMBERED) -> DataFrame:
    """Each document's ids and the end id, longer ones cut after every ``capacity`` tokens.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    and a place among the pieces of the same length: ``task`` and ``nth``, from 0 in each task.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length int, ids binary, task int, nth long"

    def rows(documents: Iterator[tuple[object, bytes]]) -> Iterator[dict]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for doc_id, ids in documents:
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                length = len(own) // 4
                yield {"doc_id": doc_id, "piece": piece, "start": at // 4, "length": length, "ids": own, "task": task, "nth": seen[length]}
                seen[length] += 1

    return map_tokens(docs, tokenizer, rows, schema, remembered)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence; no token is cut or lost.

    ``pieces`` is a stored table with ``length``, ``task`` and ``nth`` as ``token_pieces`` gives
    them. Only the number of pieces of each length, at most ``capacity`` numbers, is planned with
    in one place.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    taken, runs, sequence = defaultdict(int), [], 0
    for times, parts in plan_sequences(totals, capacity):
        offset = 0
        for length, each in parts:
            runs.append((length, taken[length], taken[length] + times * each, each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    names = ["length", "from_rank", "to_rank", "each", "sequence", "begin"]
    runs = np.array(runs, np.int64).reshape(-1, len(names))
    plan = pieces.sparkSession.createDataFrame(pa.table(dict(zip(names, runs.T))))  # a few rows for each length

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    ranked = pieces.join(firsts, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("first")).select(*kept, "rank")
    placed = ranked.alias("piece").join(F.broadcast(plan.alias("plan")), F.expr(
        "piece.length = plan.length and rank >= from_rank and rank < to_rank"))
    return placed.select(
        "piece.*", F.expr("sequence + (rank - from_rank) div each").alias("sequence_id"),
        F.expr("begin + (rank - from_rank) % each * piece.length").alias("offset")).drop("rank")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, remembered: int = REMEMBERED) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in the packed sequences.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``. The ids of a sequence are those of its pieces by ``offset``.
    Null and empty texts are their end id alone. Repeated rows are packed one by one; columns other
    than ``doc_id`` and ``text`` are not read. Workers remember the ids of ``remembered`` words: fewer
    take less memory and more time.
    """
    pieces = stage(token_pieces(docs, tokenizer, capacity, end_id, remembered), "token-pieces")
    return place_pieces(pieces.withColumn("length", F.col("length").cast("long")), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all of ``documents``, packed into sequences of 4096 tokens, with a digest of their ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
