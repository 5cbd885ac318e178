"""The fusion job against hand-derived traces and against the sequential model."""

import math

import pytest
from pyspark.sql import functions as F

import sequential_model as M
from records import frame, trace_records
from sigfuse.operators.buckets import fixed_plan, plan_buckets, single_plan
from sigfuse.plans.fusion import SignalFusion
from sigfuse.plans.stages import strict_results
from sigfuse.sources.topics import decode_records, decode_signal_log, read_records

# Made-up traces on one station; each token is topic letter = payload.
RULE_TRACES = [
    ("E=start A=1 B=1 C=1.5 D=2.25", [3.75]),
    ("E=start A=0 B=0 C=10 D=4", [2.5]),
    ("E=start A=0 B=0 C=7 D=0", [7.0]),
    ("E=start A=0 B=0 C=7 D=-0.0", [7.0]),
    ("E=start A=1 B=1 C=1 D=-3", [-2.0]),
    ("E=start A=1 B=0 C=5 D=5", []),
    ("E=start A=2 B=2 C=5 D=5", []),
    ("E=start A=1 B=1 C=5 D=-5", []),
    ("E=start A=0 B=0 C=0 D=5", []),
    ("E=start A=1 B=1 C=NaN D=1", [math.nan]),
    ("E=start A=1 B=1 A=0 B=0 C=6 D=3", [2.0]),
    ("E=start A=1 B=1 A=0 C=6 D=3", [9.0]),
    ("E=start A=1 B=1 C=6 D=3 C=1 D=1", [9.0]),
    ("A=1 B=1 C=6 D=3", []),
    ("A=1 B=1 C=6 D=3 E=start C=1 D=1", []),
    ("A=1 B=1 C=6 E=start D=3", [9.0]),
    ("E=start A=1 B=1 C=6 E=close D=3", []),
    ("E=start A=1 B=1 E=close C=6 E=start D=3", [9.0]),
    ("E=start E=start E=close A=1 B=1 C=6 D=3", []),
    ("E=START A=1 B=1 C=6 D=3", []),
    ("E=start A=1 B=1 C=6 D=3 E=9.0 E=stop D=2 C=8 B=0 A=0", [9.0, 4.0]),
    ("E=start A=x A=1 B=1 C=6 D=3", [9.0]),
    ("A=x B=1 C=6 D=3 E=start", []),
]
FAILING_TRACES = ["E=start A=1 B=1 C=x D=3", "E=start A=1 B=0 C=x D=3"]


def _results(spark, rows, mode="keyed", plan=None):
    f = SignalFusion(spark, frame(spark, rows), mode=mode, plan=plan or single_plan())
    return f


def _same_list(got, want):
    if len(got) != len(want):
        return False
    return all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(got, want))


def test_rule_and_gate_traces(spark):
    rows = []
    for i, (trace, _) in enumerate(RULE_TRACES):
        rows += trace_records(trace, key=f"st-{i:03d}".encode(), first_offset=100 * i)
    for plan in (single_plan(), fixed_plan(15)):
        res = _results(spark, rows, plan=plan).results.orderBy("ts").collect()
        by_key = {}
        for r in res:
            by_key.setdefault(r.key, []).append(r.result)
        for i, (trace, want) in enumerate(RULE_TRACES):
            assert _same_list(by_key.get(f"st-{i:03d}", []), want), (trace, plan)


@pytest.mark.parametrize("trace", FAILING_TRACES)
def test_bad_text_at_open_gate_is_quarantined_or_fails(spark, trace):
    f = _results(spark, trace_records(trace))
    assert f.results.count() == 0
    q = f.quarantine.collect()
    assert len(q) == 1 and q[0].bad_fields == ["valueC"]
    with pytest.raises(Exception, match="unparseable gated quad"):
        strict_results(_results(spark, trace_records(trace))).collect()


def test_strict_passes_clean_input(spark):
    f = _results(spark, trace_records("E=start A=1 B=1 C=6 D=3"))
    assert [r.result for r in strict_results(f).collect()] == [9.0]


def _pos(d):
    return (d["topic"], d["partition"], d["offset"])


def _compare_with_model(spark, folder, mode, plan):
    recs = read_records(spark, f"{folder}/signal_records.parquet")
    log = [r.asDict() for r in decode_signal_log(recs).collect()]
    model = M.run(log, mode)
    f = SignalFusion(spark, recs, mode=mode, plan=plan)
    got_q = {_pos(r): r.asDict() for r in f.quads_with_gate.collect()}
    want_q = {_pos(q): q for q in model["quads"]}
    assert set(got_q) == set(want_q)
    for p, q in want_q.items():
        g = got_q[p]
        assert (g["statusA"], g["statusB"], g["valueC"], g["valueD"], g["gate"]) == \
            (q["statusA"], q["statusB"], q["valueC"], q["valueD"], q["gate"]), p
        assert g["oldest_input_ts"] == q["oldest_input_ts"], p
    got_r = {_pos(r): r.result for r in f.results.collect()}
    want_r = {_pos(r): r["result"] for r in M.results(model["quads"])}
    assert set(got_r) == set(want_r)
    assert all(_same_list([got_r[p]], [want_r[p]]) for p in want_r)
    fates = {_pos(r): r.p1_fate for r in f.reading_pairing.rows
             .where(F.col("grp").isNotNull()).collect()}
    assert fates == model["fates"]
    f.unpersist()


@pytest.mark.parametrize("mode", ["keyed", "broadcast", "global"])
def test_odd_tables_match_model(spark, odd, mode):
    _compare_with_model(spark, odd, mode, fixed_plan(5 * 60_000))


@pytest.mark.parametrize("mode", ["keyed", "global"])
def test_small_tables_match_model_with_hot_key_split(spark, small, mode):
    recs = read_records(spark, f"{small}/signal_records.parquet")
    # a tiny target forces every key to be cut into many buckets
    plan = plan_buckets(decode_records(recs), target_rows=50)
    for index in (plan.by_key, plan.of_all):
        assert index.cells.agg(F.max("_bucket")).first()[0] > 10
    _compare_with_model(spark, small, mode, plan)


def test_partitioning_does_not_change_results(spark, small):
    recs = read_records(spark, f"{small}/signal_records.parquet")
    a = SignalFusion(spark, recs).results
    b = SignalFusion(spark, recs.repartition(7).sortWithinPartitions(F.rand(3))).results
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("mode", ["keyed", "broadcast"])
def test_cut_and_uncut_stations_together(spark, small, mode):
    recs = read_records(spark, f"{small}/signal_records.parquet")
    # so small a target that some stations are cut and others are not
    job = SignalFusion(spark, recs, mode=mode, persist=False, target_rows=500)
    whole = SignalFusion(spark, recs, mode=mode, plan=single_plan())
    assert len(job.parts) == 2 and all(part.own_quads.limit(1).count() for part in job.parts)
    a, b = job.quads_with_gate, whole.quads_with_gate
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0
    job.unpersist()
    whole.unpersist()


def test_uncut_stations_are_shuffled_once(spark, small):
    recs = read_records(spark, f"{small}/signal_records.parquet")
    quads = SignalFusion(spark, recs, persist=False, plan=single_plan()).own_quads
    plan = quads._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("mode", ["keyed", "global"])
def test_jobs_for_pairs_keep_no_replaced_readings(spark, mode):
    # made-up stations with many readings that are replaced, cut into buckets of five records
    rows = trace_records("E=start " + "A=1 A=0 A=1 B=1 C=6 C=7 C=8 D=3 B=0 " * 8, key=b"st-1")
    rows += trace_records("A=1 A=0 E=9.0 C=5 C=6 D=1 E=start B=0 B=1 " * 3, key=b"st-2", first_offset=100)
    recs = frame(spark, rows)
    full, thin = (SignalFusion(spark, recs, mode=mode, plan=fixed_plan(50), pairs_only=only) for only in (False, True))
    for stage in ("quads_with_gate", "results", "held_state"):
        a, b = getattr(full, stage), getattr(thin, stage)
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0, stage
    assert thin.reading_pairing.windowed.count() < full.reading_pairing.windowed.count()
    full.unpersist()
    thin.unpersist()
