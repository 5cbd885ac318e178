"""Resuming, increments, feedback and deliveries against one plain run."""

import math

from pyspark.sql import functions as F

import sequential_model as M
from records import frame, trace_records
from sigfuse.plans import delivery, resume, stages
from sigfuse.plans.fusion import RESULT_COLUMNS, InitialState, SignalFusion
from sigfuse.plans.resume import records_after_commits
from sigfuse.session import scratch_path
from sigfuse.sources.tables import offset_commits, pairing_state, signal_records
from sigfuse.sources.topics import decode_signal_log


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resuming_from_held_state_equals_one_run(spark, odd):
    recs = signal_records(spark, odd)
    cut = recs.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = recs.where(F.unix_micros("timestamp") < cut)
    late = recs.where(F.unix_micros("timestamp") >= cut)
    held = SignalFusion(spark, early).held_state
    resumed = SignalFusion(spark, late, initial=InitialState(held)).results
    whole = SignalFusion(spark, recs).results.where(F.unix_micros("ts") >= cut)
    assert resumed.count() > 0
    assert _same(resumed, whole)


def test_restart_from_commits_matches_model(spark, odd):
    recs = records_after_commits(signal_records(spark, odd), offset_commits(spark, odd))
    state = pairing_state(spark, odd).dropDuplicates(["key"]).collect()
    initial = {r.key: {"held_a": r.held_a, "held_b": r.held_b, "held_c": r.held_c,
                       "held_d": r.held_d,
                       "held_ab": tuple(r.held_ab) if r.held_ab else None,
                       "held_cd": tuple(r.held_cd) if r.held_cd else None,
                       "gate_open": r.gate_open} for r in state}
    log = [r.asDict() for r in decode_signal_log(recs).collect()]
    want = {(q["topic"], q["partition"], q["offset"]): q["result"]
            for q in M.results(M.run(log, "keyed", initial=initial)["quads"])}
    got = {(r.topic, r.partition, r.offset): r.result
           for r in resume.fuse_signals_restart(spark, odd).collect()}
    assert set(got) == set(want)
    assert all(got[k] == want[k] or (math.isnan(got[k]) and math.isnan(want[k])) for k in want)


def test_increments_equal_one_run(spark, small):
    recs = signal_records(spark, small)
    first = recs.agg(F.min("timestamp")).first()[0]
    # the first few hours give a chain of several increments, late records included
    part = recs.where(F.col("timestamp") < F.lit(first) + F.expr("INTERVAL 4 HOURS"))
    out, state = scratch_path(spark, "inc-test"), scratch_path(spark, "inc-state-test")
    resume.run_increments(spark, part, out, state)
    chained = spark.read.parquet(out).select(*RESULT_COLUMNS)
    assert _same(chained, SignalFusion(spark, part).results)
    assert len(spark.read.parquet(state).select("hour").distinct().collect()) >= 3


def test_feedback_loop_equals_shared_gate_run(spark, small):
    assert _same(resume.results_feedback_loop(spark, small),
                 stages.fuse_signals_broadcast(spark, small))


def test_feedback_loop_runs_the_job_once(spark, monkeypatch):
    """Echoes that open an open gate take a second round, but no second run of the job."""
    runs = []
    monkeypatch.setattr(resume, "SignalFusion", lambda *a, **k: runs.append(1) or SignalFusion(*a, **k))
    trace = ("A=1 B=1 C=1 D=1 E=start A=1 B=1 C=6 D=3 A=0 B=0 C=NaN D=2 A=x B=1 C=1 D=1 E=close A=1 B=1 C=6 D=4 "
             "E=start A=1 B=1 C=2 D=-2 A=1 B=1 C=7 D=4")
    records = frame(spark, trace_records(trace) + trace_records(trace, key=None, first_offset=100))
    want = SignalFusion(spark, records, mode="broadcast").results
    for message in (resume.result_text, lambda result: F.lit("start")):
        assert _same(resume.feedback_loop(spark, records, message), want)
    assert want.count() == 6 and len(runs) == 2


def test_feedback_loop_without_records(spark):
    assert resume.feedback_loop(spark, frame(spark, [])).isEmpty()


def test_published_text_reads_back(spark, small):
    results = [r.result for r in stages.fuse_signals_keyed(spark, small).collect()]
    msgs = delivery.results_topic_publish(spark, small).collect()
    assert {m.topic for m in msgs} == {"eventE"}
    back = sorted(float(m.value) for m in msgs if m.value != "NaN")
    assert back == sorted(x for x in results if not math.isnan(x))
    assert sum(m.value == "NaN" for m in msgs) == sum(math.isnan(x) for x in results)


def test_table_append_and_dual_delivery(spark, small):
    res = stages.fuse_signals_keyed(spark, small)
    finite = res.where(~F.isnan("result") & (F.abs("result") != float("inf")))
    table = delivery.results_table_append(spark, small)
    cols = ["valueC", "valueD", "statusA", "statusB", "result"]
    assert _same(table.select(*cols), finite.select(*cols))
    assert table.where(F.col("id") <= 0).count() == 0
    assert table.select("id").distinct().count() == table.count()
    dual = delivery.results_dual_delivery(spark, small)
    assert dual.groupBy("sink", "topic", "partition", "offset").count() \
        .where("count > 1").count() == 0
    assert dual.where(F.col("sink") == "eventE").count() == res.count()
    assert dual.where(F.col("sink") == "results_table").count() == finite.count()


def test_replay_and_upsert_leave_one_copy(spark, small):
    res = stages.fuse_signals_keyed(spark, small)
    replay = delivery.results_replay_overwrite(spark, small)
    assert _same(replay.select(*RESULT_COLUMNS), res)
    assert replay.where(F.col("batch") != F.date_trunc("hour", "ts")).count() == 0
    assert _same(delivery.results_upsert_by_origin(spark, small), res)


def test_snapshot_law_check_is_empty(spark, small):
    assert resume.restart_equals_single_run(spark, small).count() == 0
