"""Where readings end, rehearsals, arrival order and replayed stretches, on made-up rows."""

import datetime as dt

import pytest
from sigfuse.plans.stages import fuse_signals_keyed
from sigfuse.plans.stored import replay_stretches

TRACES = [
    ("E=start A=1 A=1 B=1 C=6 D=3", ["replaced", *["result"] * 4]),
    ("A=1 B=1 C=x D=3", ["gate_closed"] * 4),
    ("E=start A=1 B=1 C=x D=3", ["bad_text"] * 4),
    ("E=start A=1 B=0 C=6 D=3", ["zero"] * 4),
    ("E=start A=1 B=1 A=0 B=0 C=6", ["pair_replaced"] * 2 + ["pair_waiting"] * 2 + ["waiting"]),
]


def test_stretches_of_replayed_rows(spark):
    # results by name, in id order (ids skip numbers): c d e were inserted again, then
    # e alone, then a b
    names = "a b c d e c d e e f a b"
    rows = [(10 + 3 * i, float(ord(n)), 1.0, 1, 1, float(ord(n)) + 1.0, None)
            for i, n in enumerate(names.split())]
    stored = spark.createDataFrame(rows, "id long, valueC double, valueD double, statusA int, "
                                         "statusB int, result double, processed_at timestamp")
    got = sorted(tuple(r) for r in replay_stretches(stored).collect())
    assert got == [(25, 31, 3, 16, 22, None), (34, 34, 1, 22, 22, None), (40, 43, 2, 10, 13, None)]
    assert replay_stretches(stored.limit(5)).count() == 0
