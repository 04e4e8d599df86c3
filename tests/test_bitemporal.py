"""The history as known at every moment equals the history worked out from what had arrived by then."""

from __future__ import annotations

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from sluice.operators.beliefs import KnownHistory
from sluice.plans.bitemporal import bitemporal_app_history
from tests.test_history import made_up_days


def versions(values):
    """The type-2 history of a mapping from day to value."""
    days = sorted(values)
    starts = [d for i, d in enumerate(days) if i == 0 or values[d] != values[days[i - 1]]]
    return {(a, b, values[a]) for a, b in zip(starts, [*starts[1:], None])}


@given(st.lists(st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["a", "b", None])), min_size=1, max_size=3), max_size=14))
def test_every_moment_has_its_history(arrivals):
    history, values, states, believed = KnownHistory(), {}, [], []
    for moment, records in enumerate(arrivals):
        believed += history.learn(moment, records)
        values |= dict(records)
        states.append(versions(values))
    believed += history.current()
    for moment, state in enumerate(states):
        known = [b[:3] for b in believed if b[3] <= moment and (b[4] is None or b[4] > moment)]
        assert len(known) == len(state) and set(known) == state
    # a period is never cut where the version stays known
    assert not {(*b[:3], b[4]) for b in believed} & {b[:4] for b in believed}


def test_a_late_day_splits_a_version_until_it_is_corrected(spark, scratch):
    # made-up fetches: day 2 arrives after day 3, with another discount, and is put right an hour later
    made_up_days(spark, scratch, [(1, 1, "0", 5, "a"), (3, 1, "0", 5, "a"), (3, 1, "0", 5, "a"), (2, 30, "50", 5, "a"), (2, 31, "0", 5, "a")])
    day, hour = (lambda d: dt.date(2024, 3, d)), (lambda d, h: dt.datetime(2024, 3, d, h))
    rows = bitemporal_app_history(spark, scratch).select("valid_from", "valid_to", "discount", "known_from", "known_to").collect()
    assert {tuple(r) for r in rows} == {
        (day(1), None, "0", hour(1, 1), hour(3, 6)),
        (day(1), day(2), "0", hour(3, 6), hour(3, 7)), (day(2), day(3), "50", hour(3, 6), hour(3, 7)), (day(3), None, "0", hour(3, 6), hour(3, 7)),
        (day(1), None, "0", hour(3, 7), None),
    }
    assert len(rows) == 5
