"""Removing long passages that earlier documents have, word for word, with suffix automata.

A window of ``length`` words is known by its anchor, the smallest hash of the short runs of words in
it, so equal windows have equal anchors wherever they stand. Only passages around anchors that
several documents share are looked at. They are dealt by anchor to reference shards of bounded
size. Each shard's automaton grows from document to document, and tells for every later passage how
long a stretch, ending at each word, it already holds; stretches of ``length`` words or more go.

An automaton of all reference passages would grow with the corpus. A shard's does not, and it meets
just the passages that can match it. Anchors that very many documents share would overfill a shard:
their windows are compared by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.decontaminate import ItemAutomaton
from sluice.llm.skew import join_counted
from sluice.llm.staging import stage
from sluice.llm.tokens import arrow_schema, in_batches
from sluice.sources.tables import read_table

LENGTH = 50
#: Words of the runs that anchors are chosen from, for windows of at least twice as many.
_RUN = 12
#: Passages of a reference shard, on average, and windows of a passage, at most.
_SHARD, _WINDOWS = 2000, 256
#: An anchor in more documents than this is too common for a shard.
CROWDED = 1000
#: Words whose hash a worker remembers.
_REMEMBERED = 200_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ALL = 1 << 62

SPANS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


class _Hashes(dict):
    """The hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def stretches(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows next to each other with the same anchor: the anchor, the first window, and the one after the last."""
    run = min(_RUN, length // 2 + 1)
    windows = len(hashes) - length + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    runs = np.zeros(len(hashes) - run + 1, np.uint64)
    for k in range(run):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    width, covered = length - run + 1, 1
    while 2 * covered <= width:
        runs = np.minimum(runs[:-covered], runs[covered:])
        covered *= 2
    least = np.minimum(runs[:windows], runs[width - covered:]).view(np.int64)
    edges = np.flatnonzero(np.diff(least)) + 1
    edges = np.union1d(edges, np.arange(0, windows, _WINDOWS))  # also bounds a stretch of one repeated word
    return least[edges], edges.astype(np.int32), np.append(edges[1:], windows).astype(np.int32)


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``key`` (a digest of the text), ``n_words`` and ``stretches`` of each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key binary, n_words long, stretches array<struct<anchor:long,first:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                found.append(stretches(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), length))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            offsets = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
            nested = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["anchor", "first", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(counts, pa.int64()), nested], names=["doc_id", "key", "n_words", "stretches"])

    return docs.select("doc_id", "key", "text").mapInArrow(run, schema)


def _passages(docs: DataFrame, shards: int, length: int) -> DataFrame:
    """The text around shared anchors: ``doc_id``, ``key``, ``start`` (a word), ``shard`` and ``passage``.

    ``docs`` has ``shared``, the stretches to look at. Windows of crowded anchors come one by one,
    as a digest and without a shard.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key binary, start long, shard long, passage binary"
    arrow = arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for doc_id, key, text, shared in zip(batch.column("doc_id"), batch.column("key"), texts, batch.column("shared")):
                words = text.as_py().split()
                own = {"doc_id": doc_id.as_py(), "key": key.as_py()}
                for stretch in shared.as_py():
                    first, end = stretch["first"], stretch["end"]
                    if stretch["n"] <= CROWDED:
                        passage = b" ".join(words[first:end + length - 1])
                        yield {**own, "start": first, "shard": stretch["anchor"] % shards, "passage": passage}
                        continue
                    for at in range(first, end):
                        digest = xxhash.xxh3_128_digest(b" ".join(words[at:at + length]))
                        yield {**own, "start": at, "shard": None, "passage": digest}

    return docs.select("doc_id", "key", "text", "shared").mapInArrow(lambda batches: in_batches(rows(batches), arrow), schema)


class ReferenceAutomaton(ItemAutomaton):
    """A suffix automaton that takes in one passage after the other."""

    def __init__(self, length: int):
        super().__init__((), length)

    def add(self, words: list[bytes]) -> None:
        self._add(words)

    def held(self, words: list[bytes]) -> tuple[list[list[int]], bool]:
        """Merged [start, end) stretches of at least ``window`` words that the automaton holds, and if it holds all in one."""
        word_at, to, more, link, length, window = self.word, self.to, self.more, self.link, self.length, self.window
        spans: list[list[int]] = []
        nothing: dict[bytes, int] = {}
        state = matched = 0
        for at, word in enumerate(words, 1):
            after = to[state] if word_at[state] == word else more.get(state, nothing).get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = to[state] if word_at[state] == word else more.get(state, nothing).get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                if spans and spans[-1][1] >= at - matched:
                    spans[-1][1] = at
                else:
                    spans.append([at - matched, at])
        return spans, matched == len(words)


def _held_by_shards(passages: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``key``, ``start`` and ``end`` of what passages share with those of smaller ids in their shard."""
    schema = passages.select("doc_id", "key", "start", F.col("start").alias("end")).schema
    arrow = arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = doc_id = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, doc_id, automaton, seen, new = row["shard"], row["doc_id"], ReferenceAutomaton(length), set(), {}
                if row["doc_id"] != doc_id:  # a document is compared with earlier ones only
                    for words in new.values():
                        automaton.add(words)
                    seen.update(new)
                    doc_id, new = row["doc_id"], {}
                words = row["passage"].split()
                spans, whole = ([[0, len(words)]], True) if row["passage"] in seen else automaton.held(words)
                if not whole:
                    new[row["passage"]] = words
                for start, end in spans:
                    yield {"doc_id": doc_id, "key": row["key"], "start": row["start"] + start, "end": row["start"] + end}

    dealt = passages.repartition("shard").sortWithinPartitions("shard", "doc_id")
    return dealt.mapInArrow(lambda batches: in_batches(rows(batches), arrow), schema)


def _held_by_hash(windows: DataFrame, length: int) -> DataFrame:
    """The same for single windows, by their digests."""
    firsts = stage(windows.groupBy("passage").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count(F.lit(1)).alias("n")
    ).where("earliest < latest").select("passage", "earliest", "n"), "first-windows")
    later = join_counted(windows, firsts, "passage").where("earliest < doc_id")
    return later.select("doc_id", "key", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``key`` and ``spans``: the words that a row shares with earlier documents.

    ``docs`` has ``doc_id`` (not null), ``key`` and ``text``. Of equal texts only the first document
    is searched; in the others everything is repeated.
    """
    sketches = stage(_sketches(docs, length), "sketches").where(F.col("n_words") >= length)
    originals = stage(sketches.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.any_value("stretches").alias("stretches")), "originals")
    copies = join_counted(sketches.select("doc_id", "key"), originals.where("n > 1").select("key", "first_id", "n"), "key").where("first_id < doc_id")

    found = originals.select(F.col("first_id").alias("doc_id"), "key", F.inline("stretches"))
    anchors = stage(found.groupBy("anchor").agg(
        F.min("doc_id").alias("one"), F.max("doc_id").alias("other"), F.count(F.lit(1)).alias("n")
    ).where("one < other").select("anchor", "n"), "shared-anchors")
    shared = join_counted(found, anchors, "anchor").groupBy("doc_id", "key").agg(
        F.collect_list(F.struct("anchor", "first", "end", "n")).alias("shared"))
    dealt = anchors.where(F.col("n") <= CROWDED).agg(F.sum("n")).first()[0] or 0
    passages = stage(_passages(docs.join(shared, ["doc_id", "key"]), dealt // _SHARD + 1, length), "passages")

    spans = _held_by_shards(passages.where("shard is not null"), length).unionByName(
        _held_by_hash(passages.where("shard is null").drop("shard"), length)).unionByName(
        copies.select("doc_id", "key", F.lit(0).cast("long").alias("start"), F.lit(_ALL).alias("end")))
    return spans.groupBy("doc_id", "key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words in ``spans`` and the white space after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:starts[start]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the words that are in a window of ``length`` words that an earlier document has.

    Words stand between ASCII white space and are compared as they are; earlier means a smaller
    ``doc_id``, and windows are those of the texts as given. A column ``repeats`` (which replaces one
    of that name) tells ``n_words`` and the ``spans`` of words that went. No row goes: a text that
    repeats in full becomes empty. Null texts stay null. Rows without a doc_id stay as they are and
    are earlier than none; rows with the same doc_id keep what they share with each other.
    """
    docs = docs.drop("repeats")
    keyed = docs.withColumn("_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    usable = keyed.where("doc_id is not null and text is not null").select("doc_id", F.col("_key").alias("key"), "text")
    spans = repeated_spans(usable, length).select("doc_id", F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, ["doc_id", "_key"], "left").select(*docs.columns, "_spans")
    schema = T.StructType([*docs.schema.fields, T.StructField("repeats", SPANS)])
    arrow = arrow_schema(schema).field("repeats").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, texts, repeats = batch.schema.get_field_index("text"), [], []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("_spans")):
                text, n_words, merged = text.as_py(), len((text.as_py() or b"").split()), []
                for span in found.as_py() or []:
                    start, end = span["start"], min(span["end"], n_words)
                    if merged and merged[-1][1] >= start:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                texts.append(_without(text, merged) if merged else text)
                repeats.append({"n_words": n_words, "spans": [{"start": s, "end": e} for s, e in merged]})
            columns = [*batch.drop_columns("_spans").columns, pa.array(repeats, arrow)]
            columns[column] = pa.array(texts, pa.binary()).cast(batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those removed as repeats, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.reduce("repeats.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id", F.col("repeats.n_words").alias("n_words"), removed.alias("n_removed"), F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
