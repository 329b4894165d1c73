"""Intervals of seen log positions."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quietwire.streaming.seen import unseen, with_places


@given(st.lists(st.lists(st.integers(-30, 30), min_size=1, unique=True), max_size=8))
def test_intervals_equal_a_set(batches):
    seen, bounds = set(), np.empty(0, dtype=np.int64)
    for batch in batches:
        places = np.array(batch, dtype=np.int64)
        fresh = unseen(bounds, places)
        assert [p for p, f in zip(batch, fresh, strict=True) if f] == [p for p in batch if p not in seen]
        seen |= set(batch)
        if fresh.any():
            bounds = with_places(bounds, places[fresh])
        covered = [p for a, b in zip(bounds[::2], bounds[1::2], strict=True) for p in range(a, b)]
        assert covered == sorted(seen)
        assert (np.diff(bounds) > 0).all()  # neighbouring intervals are merged


def test_state_does_not_grow_without_gaps():
    bounds = np.empty(0, dtype=np.int64)
    for start in range(0, 100_000, 1000):
        bounds = with_places(bounds, np.arange(start, start + 1000)[::-1])
    assert bounds.tolist() == [0, 100_000]
