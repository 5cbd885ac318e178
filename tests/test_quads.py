"""Quads found in one pass, over whole and cut sequences."""

import random

import pytest

import sequential_model as M
from records import frame, trace_records
from sigfuse.operators.buckets import fixed_plan, single_plan
from sigfuse.plans.fusion import SignalFusion
from sigfuse.sources.topics import decode_signal_log

# Made-up sequences: readings that alternate for so long that what is held reaches over many
# buckets, buckets without any readings of a pairing, and a random mix.
_RANDOM = random.Random(5)
TRACES = [
    "E=start B=1 " + "A=1 B=1 " * 20 + "C=2 D=1 E=close " + "D=4 C=3 " * 15,
    "A=1 E=start " + "C=1 C=2 " * 15 + "B=1 " + "E=9.0 " * 20 + "D=5 C=6 D=7",
    " ".join(_RANDOM.choice(["A=1", "B=1", "C=3", "D=4", "A=0", "B=0", "E=start", "E=close"]) for _ in range(300)),
]


@pytest.mark.parametrize("mode", ["keyed", "global"])
def test_cut_sequences_match_the_model(spark, mode):
    rows = [r for i, t in enumerate(TRACES) for r in trace_records(t, [b"a", b"b", None][i], first_offset=1000 * i)]
    records = frame(spark, rows + rows[::7])  # some records twice
    want = sorted((q["offset"], q["statusA"], q["statusB"], q["valueC"], q["valueD"], q["gate"], q["oldest_input_ts"])
                  for q in M.run([r.asDict() for r in decode_signal_log(records).collect()], mode)["quads"])
    states = []
    for plan in (single_plan(), fixed_plan(40)):
        job = SignalFusion(spark, records, mode, plan)
        got = job.quads_with_gate.select("offset", "statusA", "statusB", "valueC", "valueD", "gate", "oldest_input_ts")
        assert sorted(map(tuple, got.collect())) == want
        states.append(sorted(map(str, job.held_state.collect())))
        job.unpersist()
    assert states[0] == states[1]


def test_quads_take_one_pass_and_no_windows(spark):
    job = SignalFusion(spark, frame(spark, trace_records(TRACES[0])), plan=single_plan())
    plan = job.own_quads._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Window" not in plan
