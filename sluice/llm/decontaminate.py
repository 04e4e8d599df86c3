"""Benchmark decontamination: find and remove passages of test items in training documents.

The test items, as sequences of normalised words, become one generalised suffix automaton.
A document streams through it word by word; the automaton's state tells the longest run of words,
ending here, that some item holds. Runs of at least ``window`` words are contamination, and so is
a whole item that is shorter than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.staging import stage
from sluice.sources.tables import read_table

WINDOW = 13
#: One automaton takes items of up to this many characters in all (about 100 MB in a Python worker).
AUTOMATON_CHARS = 8_000_000

# Words are runs of a-z, 0-9 and anything beyond ASCII, A-Z lower-cased. In UTF-8 every byte of a
# character beyond ASCII is above 0x7F, so words can be cut on bytes.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 0x7F else 0x20 for c in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items.

    Most states have a single way on, kept in ``word`` and ``to``; ``more`` holds the others.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.word: list[bytes | None] = [None]
        self.to, self.link, self.length = [0], [-1], [0]
        self.more: dict[int, dict[bytes, int]] = {}
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        ends = [self._add(words) for _, words in texts]
        # items of which a window, or a short whole item, ends at a state
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for (item, words), end in zip(texts, ends):
            if len(words) < window:
                self.whole.setdefault(self._walk(words), set()).add(item)
                continue
            state = 0
            for n, word in enumerate(words, 1):
                state = self._next(state, word)
                if n >= window:
                    self.owners.setdefault(self._window_state(state), set()).add(item)
        self.short = self._nearest_whole() if self.whole else []

    def _next(self, state: int, word: bytes) -> int:
        if self.word[state] == word:
            return self.to[state]
        others = self.more.get(state)
        return others.get(word, -1) if others else -1

    def _put(self, state: int, word: bytes, to: int) -> None:
        if self.word[state] is None or self.word[state] == word:
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _new(self, length: int, like: int = -1) -> int:
        new = len(self.length)
        self.length.append(length)
        self.word.append(None if like < 0 else self.word[like])
        self.to.append(0 if like < 0 else self.to[like])
        self.link.append(0 if like < 0 else self.link[like])
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it from ``state``."""
        copy = self._new(self.length[state] + 1, like=target)
        while state >= 0 and self._next(state, word) == target:
            self._put(state, word, copy)
            state = self.link[state]
        self.link[target] = copy
        return copy

    def _add(self, words: list[bytes]) -> int:
        last = 0
        for word in words:
            known = self._next(last, word)
            if known >= 0:
                last = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
                continue
            new, state = self._new(self.length[last] + 1), last
            while state >= 0 and self._next(state, word) < 0:
                self._put(state, word, new)
                state = self.link[state]
            if state >= 0:
                target = self._next(state, word)
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
            last = new
        return last

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self._next(state, word)
        return state

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of what led to ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _nearest_whole(self) -> list[int]:
        """Per state, itself or the nearest suffix state at which a short item ends (0: none)."""
        near = [0] * len(self.length)
        for state in sorted(range(1, len(near)), key=self.length.__getitem__):
            near[state] = state if state in self.whole else near[self.link[state]]
        return near

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [start, end) runs of hit words, and the items they come from."""
        word_at, to, more, link, length, window, short = self.word, self.to, self.more, self.link, self.length, self.window, self.short
        spans: list[list[int]] = []
        items: set[str] = set()
        nothing: dict[bytes, int] = {}
        state = matched = 0
        for at, word in enumerate(words, 1):
            if word_at[state] == word:
                state = to[state]
                matched += 1
            else:
                after = more.get(state, nothing).get(word)
                while after is None and state:
                    state = link[state]
                    matched = length[state]
                    after = to[state] if word_at[state] == word else more.get(state, nothing).get(word)
                if after is None:
                    continue
                state = after
                matched += 1
            if matched >= window:
                items |= self.owners[self._window_state(state)]
                _mark(spans, at - matched, at)
            if short:
                end = short[state if matched == length[state] else link[state]]
                while end:
                    items |= self.whole[end]
                    _mark(spans, at - length[end], at)
                    end = short[link[end]]
        return spans, items


def _mark(spans: list[list[int]], start: int, end: int) -> None:
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``docs`` (with ``text``) and a column ``contamination``: n_words, hit ``spans`` of words, ``items``.

    ``items`` has ``item_id`` and ``text``. Null and empty texts have no words; items without words
    match nothing; a null item id is listed as ''. Items over ``automaton_chars`` characters in all
    are dealt to several automata, applied one after the other, so a worker's memory is bounded. A
    column of ``docs`` already named ``contamination`` is replaced.
    """
    docs = docs.drop("contamination")
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    loads = chars // automaton_chars + 1
    load = F.pmod(F.xxhash64("item", "text"), F.lit(loads))
    found = docs.withColumn("contamination", F.lit(None).cast(FOUND))
    for k in range(loads):
        if k:
            found = stage(found, "contamination")
        automaton = ItemAutomaton([tuple(r) for r in items.where(load == k).collect()], window)
        found = _pass(found, docs.sparkSession.sparkContext.broadcast(automaton))
    return found


def _pass(docs: DataFrame, automaton) -> DataFrame:
    """Add what one automaton finds to what earlier ones found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton.value.find
        for batch in batches:
            out = []
            for text, before in zip(batch.column("text"), batch.column("contamination")):
                words = words_of(text.as_py())
                spans, items = find(words)
                if before.is_valid:
                    earlier = before.as_py()
                    runs = sorted([*spans, *([s["start"], s["end"]] for s in earlier["spans"])])
                    spans, items = [], items | set(earlier["items"])
                    for start, end in runs:
                        _mark(spans, start, max(end, spans[-1][1] if spans and spans[-1][1] >= start else end))
                out.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted(items)})
            columns = [c for c in batch.schema.names if c != "contamination"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [pa.array(out, _FOUND_ARROW)], names=[*columns, "contamination"]
            )

    return docs.mapInArrow(run, docs.schema)


def hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words lies in runs shared with test items."""
    hit = hit_words(found)
    return (hit > 0) & (20 * hit >= found["n_words"])


def _cut(text: str, spans: list[dict]) -> str:
    """``text`` without the words in ``spans`` and what stands between and right after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:starts[span["start"]]])
        at = starts[span["end"]]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated documents, and without the hit spans of the others.

    A document goes when hit words are a twentieth or more of its words; from the rest, runs
    shared with test items are cut. Documents without hits, null and empty texts stay as they are.
    """
    found = find_contamination(docs, items, window)
    kept = found.where(~is_contaminated(F.col("contamination")))
    columns = kept.schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _cut(text.as_py(), spans) if text.is_valid and (spans := found.as_py()["spans"]) else text.as_py()
                for text, found in zip(batch.column("text"), batch.column("contamination"))
            ]
            at = columns.index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return kept.mapInArrow(run, kept.schema).drop("contamination")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: how much of it comes from items of ``benchmark``, and from which.

    ``items_sha256`` is the digest of the comma-joined item ids, sorted as strings.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
