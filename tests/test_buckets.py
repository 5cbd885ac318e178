"""Long sequences are cut where their records are, not where time passes."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from records import T0, frame, trace_records
from sigfuse.functions.parsing import is_status, is_value
from sigfuse.operators.buckets import plan_buckets, with_bucket
from sigfuse.plans.reports import open_intervals
from sigfuse.plans.resume import restart_and_save
from sigfuse.plans.stages import routed_results
from sigfuse.plans.fusion import SignalFusion
from sigfuse.sources.tables import offset_commits, pairing_state, signal_records


def test_bursts_are_spread_over_buckets(spark):
    rng = random.Random(2)
    second = dt.timedelta(seconds=1)
    rows = [("hub", T0 + second * rng.choice([rng.random(), 40_000 + rng.random(), 86_000 * rng.random()]))
            for _ in range(20_000)]
    rows += [(f"s{i % 50}", T0 + second * i) for i in range(5_000)] + [(None, T0 + second * rng.random())
                                                                        for _ in range(3_000)]
    log = spark.createDataFrame(rows, "key string, ts timestamp")
    plan = plan_buckets(log, target_rows=500)
    for keyed in (True, False):
        buckets = with_bucket(spark, log, plan, keyed)
        assert buckets.count() == len(rows)
        groups = ["key", "bucket"] if keyed else ["bucket"]
        assert buckets.groupBy(*groups).count().agg(F.max("count")).first()[0] <= 1_000
    short = with_bucket(spark, log, plan, True).where("key = 's1'")
    assert short.select("bucket").distinct().count() == 1


def test_a_sequence_of_very_many_buckets(spark):
    """Buckets follow the order of time and stay small, however many there are."""
    log = spark.range(300_000).selectExpr("'hub' AS key", "timestamp_micros(id * id % 86400007 * 1000) AS ts")
    start = time.perf_counter()
    found = with_bucket(spark, log, plan_buckets(log, target_rows=3), keyed=True)
    spans = found.groupBy("bucket").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"),
                                        F.countDistinct("ts").alias("times")).orderBy("bucket").collect()
    assert len(spans) > 80_000 and sum(r.n for r in spans) == 300_000
    assert all(a.last < b.first for a, b in zip(spans, spans[1:]))
    assert all(r.n <= 6 or r.times <= 4 for r in spans)
    assert time.perf_counter() - start < 60


def test_line_breaks_are_no_part_of_a_number(spark):
    texts = spark.createDataFrame([("1\n",), ("0\r",), ("0\r\n",), ("1",), ("-0",)], "t string")
    assert [r[0] for r in texts.select(is_status("t")).collect()] == [False, False, False, True, True]
    assert all(r[0] for r in texts.select(is_value("t")).collect())  # values are trimmed first


def test_many_commands_of_one_station(spark):
    rows = [("s", T0 + dt.timedelta(seconds=i), 0, i, i % 4 < 2) for i in range(40_000)]
    commands = spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset long, is_open boolean")
    found = open_intervals(commands).collect()
    assert len(found) == 10_000
    assert all((r.closed_at - r.opened_at).seconds == 2 for r in found)


def test_a_saved_restart_can_be_restarted(spark, small):
    records = signal_records(spark, small)
    first = restart_and_save(spark, records, offset_commits(spark, small), pairing_state(spark, small))
    again = restart_and_save(spark, records, first["offsets"], first["state"])
    assert first["results"].count() > 0 and again["results"].count() == 0
    assert again["state"].exceptAll(first["state"]).count() == first["state"].exceptAll(again["state"]).count() == 0


def test_closed_gates_print_and_open_gates_insert(spark):
    records = frame(spark, trace_records("A=1 B=1 C=6 D=3 E=start A=1 B=1 C=2 D=2 A=x B=1 C=2 D=2"))
    results, bad = routed_results(SignalFusion(spark, records))
    assert sorted((r.result, r.route) for r in results.collect()) == [(4.0, "insert"), (9.0, "print")]
    assert [r.bad_fields for r in bad.collect()] == [["statusA"]]
