import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assentry.llm.pfair import (
    earliest_deadline_first,
    build_schedule,
    compute_queue_history,
)

SHARES = st.lists(
    st.one_of(st.integers(1, 3), st.integers(1, 90)), min_size=1, max_size=12
)


def reference_schedule(shares: list[int], n_slots: int) -> list[tuple]:
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts, schedule = [0] * len(shares), []
    for slot in range(n_slots):
        deadline, source, release = min(
            (math.ceil((block_counts[i] + 1) / weight), i, block_counts[i] // weight)
            for i, weight in enumerate(weights)
            if block_counts[i] // weight <= slot
        )
        schedule.append((slot, source, block_counts[source], release, deadline))
        block_counts[source] += 1
    return schedule


@settings(deadline=None, database=None)
@given(SHARES)
def test_absolute_lag_stays_below_one_block_for_every_source(shares):
    period = sum(shares)
    block_counts = [0] * len(shares)
    for slot, source, *_ in earliest_deadline_first(shares, range(2 * period)):
        block_counts[source] += 1
        assert all(
            abs(count * period - share * (slot + 1)) < period
            for count, share in zip(block_counts, shares)
        )


@settings(deadline=None, database=None)
@given(SHARES, st.integers(1, 40))
def test_schedule_can_resume_from_any_slot(shares, segment_length):
    queue_history, schedule = {}, []
    for start in range(0, sum(shares) + 30, segment_length):
        slots = range(start, start + segment_length)
        schedule += earliest_deadline_first(
            shares, slots, zip(queue_history.values(), queue_history)
        )
        queue_history |= compute_queue_history(shares, slots)
    assert schedule == reference_schedule(shares, len(schedule))


@pytest.mark.parametrize(
    "shares, slots",
    [
        ([701, 1, 1, 2, 330, 97, 97, 5, 1], 2000),
        ([3**50, 2**79, 1], 300),
        ([4], 9),
        ([], 0),
    ],
)
def test_partitioned_schedule_matches_sequential_reference(spark, shares, slots):
    schedule = build_schedule(spark, shares, slots, least_stretch=1).collect()
    assert sorted(map(tuple, schedule)) == reference_schedule(shares, slots)
