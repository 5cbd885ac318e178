"""Live jobs on made-up micro-batches: failing sinks, cut copies, late records, stale hours."""

import datetime as dt
import os

from pyspark.sql import functions as F

from records import T0, frame, trace_records
from sigfuse.plans.delivery import FILES_PER_HOUR, read_hours, replace_hours
from sigfuse.plans.fusion import SignalFusion
from sigfuse.session import scratch_path
from sigfuse.streaming import jobs
from sigfuse.streaming.state import STATE, HeldStates, SeenPositions

TRACE = "E=start A=1 B=1 C=6 D=3 A=0 B=0 C=8 D=4 A=1 B=1 C=1 D=1"


def _feed(spark, *batches):
    """A stream that gives each list of records as one micro-batch."""
    inbox = scratch_path(spark, "inbox")
    for n, rows in enumerate(batches):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        for name in os.listdir(inbox):
            if name.endswith(".parquet"):
                path = os.path.join(inbox, name)
                if os.stat(path).st_mtime > 1_000_000:  # the newest one: order files by batch
                    os.utime(path, (n + 1, n + 1))
    return jobs.read_record_files(spark, inbox)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_any_cut_gives_the_same_results_and_copies_count_once(spark):
    rows = trace_records(TRACE)
    for size in (3, 5):
        parts = [rows[i:i + size] for i in range(0, len(rows), size)]
        # the last record of each micro-batch is repeated at the start of the next
        batches = [parts[0], *[[a[-1], *b] for a, b in zip(parts, parts[1:])]]
        out = scratch_path(spark, "live")
        _finish(jobs.start_fusion(_feed(spark, *batches), out, scratch_path(spark, "ckpt")))
        got = jobs.read_results(spark, out).orderBy("offset").collect()
        assert [r.result for r in got] == [9.0, 2.0, 2.0]


def test_a_failing_sink_loses_nothing(spark):
    rows, out = trace_records(TRACE), scratch_path(spark, "live")
    published, stored = [], []

    def publish(messages, batch_id):
        published.extend((batch_id, bytes(m.value).decode()) for m in messages.collect())

    def store(table_rows, batch_id):
        if batch_id == 1 and not any(n == "failed" for n, _ in stored):
            stored.append(("failed", None))
            raise OSError("table is away")
        stored.extend((batch_id, r.result) for r in table_rows.collect())

    _finish(jobs.start_fusion(_feed(spark, rows[:6], rows[6:]), out, scratch_path(spark, "ckpt"),
                              publish=publish, store=store))
    assert sorted(published) == [(0, "9.0")] + [(1, "2.0")] * 4  # the second batch went twice
    assert stored == [(0, 9.0), ("failed", None), (1, 2.0), (1, 2.0)]


def test_a_stopped_micro_batch_runs_again_from_the_same_state(spark):
    rows, out, ckpt = trace_records(TRACE), scratch_path(spark, "live"), scratch_path(spark, "ckpt")
    stream = _feed(spark, rows[:4], rows[4:])

    def broken(messages, batch_id):
        if batch_id == 1:
            raise OSError("broker is away")

    query = jobs.start_fusion(stream, out, ckpt, publish=broken)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    _finish(jobs.start_fusion(stream, out, ckpt))
    assert sorted(r.result for r in jobs.read_results(spark, out).collect()) == [2.0, 2.0, 9.0]


def test_a_micro_batch_saves_only_its_own_stations(spark):
    folder = scratch_path(spark, "held")
    saved = HeldStates(spark, folder, merge_every=3)
    want = {}
    for n in range(11):
        keys = ["a", "b", None] if n == 0 else ["ab"[n % 2]] if n != 4 else []
        for again in range(2 if n in (2, 5, 6) else 1):  # a micro-batch may be run again
            if n:
                start = saved.for_batch(frame(spark, [(k and k.encode(), b"1", "statusA", 0, 0, T0, 0) for k in keys]),
                                        n, "keyed").state
                assert {r.key: r.held_a for r in start.collect()} == {k: want.get(k) for k in keys}
            rows = [(k, f"{n}", None, None, None, None, None, True) for k in keys]
            saved.save(spark.createDataFrame(rows, STATE.replace(", batch_id long", "")), n)
        want |= dict.fromkeys(keys, str(n))
        assert {r.key: r.held_a for r in saved.latest().collect()} == want
    assert spark.read.parquet(f"{folder}/changes-1").count() == 1
    assert len(os.listdir(folder)) == 3 + 2 + 1


def test_a_shared_gate_reaches_stations_that_had_no_records_when_it_switched(spark):
    one = trace_records("A=1 B=1 C=6", key=b"one")
    two = trace_records("E=start A=1", key=b"two", first_offset=10, start=T0 + dt.timedelta(seconds=1))
    rest = trace_records("D=3", key=b"one", first_offset=20, start=T0 + dt.timedelta(seconds=2))
    out = scratch_path(spark, "live")
    _finish(jobs.start_fusion(_feed(spark, one, two, rest), out, scratch_path(spark, "ckpt"), mode="broadcast"))
    assert [(r.key, r.result) for r in jobs.read_results(spark, out).collect()] == [("one", 9.0)]


def test_late_records_of_closed_minutes_are_counted_apart(spark):
    minute = 60_000
    early = trace_records("A=1 A=0 A=1", step_ms=minute)
    late = trace_records("A=1 A=1", first_offset=3, step_ms=2 * minute)
    out = scratch_path(spark, "minutes")
    _finish(jobs.start_minute_counts(_feed(spark, early, late), out, scratch_path(spark, "ckpt")))
    got = sorted((round((r.minute - T0).total_seconds() / 60), r.records, r.late_records, r.closed)
                 for r in jobs.read_minute_counts(spark, out).collect())
    assert got == [(0, 1, 1, True), (1, 1, 0, False), (2, 2, 0, False)]


def test_an_hour_without_results_loses_its_old_ones(spark):
    path = scratch_path(spark, "hours")
    for trace, want in (("E=start A=1 B=1 C=6 D=3", [9.0]), ("E=close A=1 B=1 C=6 D=3", [])):
        job = SignalFusion(spark, frame(spark, trace_records(trace)))
        replace_hours(job.results, job.records, path)
        assert [r.result for r in read_hours(spark, path).collect()] == want


def test_positions_are_taken_once_and_remembered_by_the_block(spark):
    rows = trace_records(" ".join(["A=1"] * 130))
    batches = [rows[:70] + rows[:5], rows[60:100] + rows[3:9], rows[:130]]
    out, ckpt = scratch_path(spark, "distinct"), scratch_path(spark, "ckpt")
    _finish(jobs.start_distinct(_feed(spark, *batches), out, ckpt))
    got = spark.read.parquet(out).groupBy("batch_id").agg(F.count("*"), F.min("offset"), F.max("offset"))
    assert sorted(map(tuple, got.collect())) == [(0, 70, 0, 69), (1, 30, 70, 99), (2, 30, 100, 129)]
    assert SeenPositions(spark, f"{ckpt}/seen").after(3).count() == 3  # 130 offsets in blocks of 64


def test_an_hour_gets_few_files(spark):
    path = scratch_path(spark, "hours")
    job = SignalFusion(spark, frame(spark, trace_records("E=start " + "A=1 B=1 C=6 D=3 " * 60)))
    replace_hours(job.results.repartition(40), job.records, path)
    assert read_hours(spark, path).count() == 60
    assert len(read_hours(spark, path).inputFiles()) <= FILES_PER_HOUR + 1
