"""Rows looked up in the intervals of a shared flag, against a walk through both in order."""

import datetime as dt
import random

import pytest

from records import T0
from sigfuse.operators.intervals import open_intervals, within_intervals

ORDER = ("ts", "offset")


@pytest.mark.parametrize("seed,flags", [(1, 400), (2, 3), (3, 0)])
def test_equals_a_walk_in_order(spark, seed, flags):
    rng = random.Random(seed)
    second = dt.timedelta(seconds=1)
    events = [(T0 + second * rng.choice([rng.randrange(300), 200_000 + rng.randrange(40)]), i,
               rng.random() < 0.6 if i < flags else None) for i in range(flags + 1500)]
    if flags:  # a flag from long before the first row still counts
        events.append((dt.datetime(1, 1, 2), -1, True))
    want, state = {}, False
    for ts, i, flag in sorted(events, key=lambda e: e[:2]):
        if flag is None:
            want[i] = state
        else:
            state = flag
    frame = spark.createDataFrame(events, "ts timestamp, offset long, flag boolean")
    times = [(e[0] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for e in events if e[2] is None]
    found = within_intervals(frame.where("flag IS NULL"), open_intervals(
        frame.where("flag IS NOT NULL"), "flag", ORDER, min(times), max(times)), ORDER, "open").collect()
    assert len(found) == len(want) and {r.offset: r.open for r in found} == want
