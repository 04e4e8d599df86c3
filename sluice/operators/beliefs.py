"""Type-2 histories as they were known at every moment, from records in the order of their arrival.

A late record can split, merge or restate versions that were already known. ``KnownHistory`` keeps
one entity's history while records arrive and tells which versions each arrival ends; an arrival
touches only the versions beside it, so nothing is replayed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

BATCH_ROWS = 10_000


class KnownHistory:
    """What is known of one entity: its days, their values, and the versions they make.

    Memory is bounded by the number of days, however often each one is restated.
    """

    def __init__(self):
        self.days: list = []
        self.values: dict = {}
        self.starts: list = []
        self.known: dict = {}

    def _version(self, start):
        """(end, values) of the version that starts on a day; None if none does."""
        place = bisect_left(self.starts, start)
        if self.starts[place : place + 1] != [start]:
            return None
        return next(iter(self.starts[place + 1 : place + 2]), None), self.values[start]

    def _mark(self, place: int) -> None:
        """Note whether a version starts on the day at ``place``."""
        day = self.days[place]
        opens = place == 0 or self.values[day] != self.values[self.days[place - 1]]
        at = bisect_left(self.starts, day)
        if opens != (self.starts[at : at + 1] == [day]):
            self.starts[at : at + (not opens)] = [day] if opens else []

    def learn(self, moment, records) -> Iterator[tuple]:
        """Take in the (day, values) that arrive at ``moment``; yield the versions that end with it."""
        touched = set()
        for day, values in records:
            place = bisect_left(self.days, day)
            if day not in self.values:
                self.days.insert(place, day)
            self.values[day] = values
            for near in range(place, min(place + 2, len(self.days))):
                self._mark(near)
                touched.add(self.days[near])
            touched.update(self.starts[max(bisect_left(self.starts, day) - 1, 0) :][:1])
        for start in touched:
            version, (before, since) = self._version(start), self.known.get(start, (None, None))
            if version != before:
                if before:
                    yield start, *before, since, moment
                self.known[start] = version, moment

    def current(self) -> Iterator[tuple]:
        """The versions that are still known."""
        return ((start, *version, since, None) for start, (version, since) in self.known.items() if version)


def _believed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for entity, arrivals in groupby(rows, itemgetter(0)):
        history = KnownHistory()
        for moment, records in groupby(arrivals, itemgetter(1)):
            for start, end, values, since, until in history.learn(moment, ((r[2], r[3:]) for r in records)):
                yield entity, start, end, *values, since, until
        for start, end, values, since, until in history.current():
            yield entity, start, end, *values, since, until


def believed_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` function over entity, moment, day and values, sorted by entity and moment.

    Gives entity, first day, end day, values, and the moments between which the version was known.
    """
    first = next(batches, None)
    if first is None:
        return
    entity, moment, day, *values = first.schema.types
    types = [entity, day, day, *values, moment, moment]
    rows = _believed(row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    while part := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(column, kind) for column, kind in zip(zip(*part), types)]
        yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(types))])
