"""Stretches of words that repeat with a fixed period, found by block convolution.

A run of period q holds a whole block of b words, b <= q < 2b, and the block again q words on. So
for every power of two b the words are cut into blocks of b, and a convolution over integers gives
the sum of squared differences between a block and each place in the words after it; where it is
zero the block occurs again. The distance is a possible period, which is then extended both ways.
Only blocks all of whose words occur again soon enough are convolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: A run is at least this many words long, and this many times its period.
MIN_WORDS, MIN_REPEATS = 6, 4
#: 15 * 2**27 + 1, a prime with roots of unity for blocks of up to 2**26 words; 31 is a generator.
_PRIME, _GENERATOR = 2013265921, 31
#: Bytes of text that are searched at once, unless a single text is longer, and numbers convolved at once.
_TEXT_BYTES, _NUMBERS = 4 << 20, 1 << 19

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _transform(rows: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two."""
    count, length = rows.shape
    stride = 1
    while length > 1:
        half = length // 2
        powers = np.ones(half, np.int64)
        known, factor = 1, root
        while known < half:  # root**k for all k below half, by doubling
            powers[known:2 * known] = powers[:known] * factor % _PRIME
            known, factor = 2 * known, factor * factor % _PRIME
        rows = rows.reshape(count, length, stride)
        low, high = rows[:, :half], rows[:, half:]
        rows = np.stack([(low + high) % _PRIME, (low - high) % _PRIME * powers[:, None] % _PRIME], axis=2)
        length, stride, root = half, 2 * stride, root * root % _PRIME
    return rows.reshape(count, -1)


def _recurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again: their starts, and distances from ``size`` to below twice that."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * size), _PRIME)
    found = []
    step = max(1, _NUMBERS // (2 * size))
    for k in range(0, len(starts), step):
        some = starts[k:k + step]
        block = codes[some[:, None] + np.arange(size)]
        after = codes[some[:, None] + np.arange(size, 3 * size)]
        backwards = np.zeros_like(after)
        backwards[:, -np.arange(size) % (2 * size)] = block
        product = _transform(after, root) * _transform(backwards, root) % _PRIME
        matched = _transform(product, pow(root, -1, _PRIME))[:, :size] * pow(2 * size, -1, _PRIME) % _PRIME
        squares = np.cumsum(np.pad(after * after % _PRIME, ((0, 0), (1, 0))), axis=1)
        own = (block * block % _PRIME).sum(axis=1, keepdims=True)
        difference = (own + squares[:, size:2 * size] - squares[:, :size] - 2 * matched) % _PRIME
        row, distance = np.nonzero(difference == 0)
        found.append((some[row], distance + size))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _stretch(codes: np.ndarray, start: int, size: int, period: int) -> tuple[int, int]:
    """The longest stretch around a block in which codes ``period`` apart are equal."""
    left, step = start, 64
    while left:
        at = max(left - step, 0)
        differ = np.flatnonzero(codes[at:left] != codes[at + period:left + period])
        if differ.size:
            left = at + int(differ[-1]) + 1
            break
        left, step = at, 2 * step
    right, step, last = start, max(64, 2 * size), len(codes) - period
    while right < last:
        at = min(right + step, last)
        differ = np.flatnonzero(codes[right:at] != codes[right + period:at + period])
        if differ.size:
            right += int(differ[0])
            break
        right, step = at, 2 * step
    return left, right + period


def runs_of(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and ``period`` of every run in ``codes`` that lies within ``longest`` codes.

    Codes are small integers. The sum of squares is taken modulo a prime, so a zero may be false;
    the codes themselves decide when the stretch is extended.
    """
    n = len(codes)
    if n < MIN_WORDS:
        return []
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    gap = np.full(n, n, np.int64)  # words until the same word comes again
    gap[order[:-1][again]] = np.diff(order)[again]
    padded = np.concatenate([codes, np.full(3 * max(longest // MIN_REPEATS, 1), codes.max() + 1)]).astype(np.int64)

    found = []
    # the end and the period of the known run that goes furthest from here
    reach, step = np.zeros(n, np.int64), np.ones(n, np.int64)
    size = 1
    while MIN_REPEATS * size <= longest:
        starts = np.flatnonzero(gap < 2 * size) * size
        # inside a known run, whose period is shorter, a block only finds multiples of that period
        starts = starts[reach[starts] < starts + 3 * size]
        if len(starts):
            at, period = _recurrences(padded, starts, size)
            new = reach[at] < at + size + period
            # a block inside a known run tells a longer period only if that run ends alike a period on
            end, last = np.minimum(reach[at], n - 1), np.minimum(reach[at] + period, n - 1)
            alike = (codes[end] == codes[last]) & (codes[last] != codes[last - step[at]])
            new &= (reach[at] < at + size) | alike
            seen: dict[int, int] = {}
            runs = []
            for start, q in zip(at[new].tolist(), period[new].tolist()):
                if seen.get(q, 0) >= start + size + q:
                    continue
                left, end = _stretch(codes, start, size, q)
                seen[q] = end
                if end - left >= max(MIN_WORDS, MIN_REPEATS * q):
                    runs.append((left, end, q))
            for left, end, q in runs:
                further = left + np.flatnonzero(reach[left:end] < end)
                reach[further], step[further] = end, q
            found += runs
        gap = gap[:len(gap) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    return found


def _search(texts: list[bytes | None]) -> tuple[list[bytes | None], list[list[dict]]]:
    """Each text with its runs collapsed, and the runs."""
    words = [(text or b"").split() for text in texts]
    known: dict[bytes, int] = {}
    codes, begins = [], []
    at = 0
    for own in words:
        begins.append(at)
        codes.append(np.fromiter((known.setdefault(w, len(known)) for w in own), np.int64, len(own)))
        at += len(own) + 1
    # after each text comes a code of its own, which no run can cross
    codes = np.concatenate([part for k, own in enumerate(codes) for part in (own, [len(known) + k])])
    runs: list[list[dict]] = [[] for _ in texts]
    for start, end, period in runs_of(codes, max(map(len, words))):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append({"start": start - begins[text], "length": end - start, "period": period})
    collapsed = []
    for text, own, inside in zip(texts, words, runs):
        inside.sort(key=lambda run: (run["start"], run["period"]))
        if inside:
            kept = np.ones(len(own), bool)
            for run in inside:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            own = [own[k] for k in np.flatnonzero(kept)]
        collapsed.append(None if text is None else b" ".join(own))
    return collapsed, runs


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run of repeated words cut down to its first period, and a column ``runs``.

    Words stand between ASCII white space and count from 0; in the new ``text`` they are joined by
    single spaces. A run is a stretch of at least 6 words and 4 times its smallest period that no
    neighbouring word extends. ``runs`` lists ``start``, ``length`` and ``period`` in the words of
    the old text, by start and period, and replaces a column of that name. Null texts stay null and
    have no runs; repeated rows are treated alike.
    """
    docs = docs.drop("runs")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS)])
    arrow = to_arrow_type(RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column).cast(pa.binary())
            ends = np.cumsum([len(t.as_py() or b"") for t in texts])
            first = 0
            while first < batch.num_rows:
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, "right")))
                part = batch.slice(first, last - first)
                collapsed, runs = _search(texts[first:last].to_pylist())
                columns = [*part.columns, pa.array(runs, arrow)]
                columns[column] = pa.array(collapsed, pa.binary()).cast(part.schema.field(column).type)
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "runs"])
                first = last

    return docs.mapInArrow(run, schema)
