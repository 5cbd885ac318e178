"""Reports against brute-force computations and their stated laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

import sequential_model as M
from sigfuse.plans import approx, reports, stages
from sigfuse.sources.tables import signal_records
from sigfuse.sources.topics import decode_signal_log


def test_branch_summary_laws(spark, odd):
    for r in reports.result_branch_summary(spark, odd).collect():
        assert r.gated == r.bad_text + r.sum_branch + r.ratio_branch + r.fallback_branch \
            + r.none_branch
        assert r.results == r.sum_branch + r.ratio_branch + r.fallback_branch - r.zero_results


def test_pairing_losses_match_model(spark, odd):
    log = [r.asDict() for r in decode_signal_log(signal_records(spark, odd)).collect()]
    fates = M.run(log, "keyed")["fates"]
    want = {}
    for rec in log:
        if rec["topic"] in M.GROUP:
            c = want.setdefault((rec["key"], rec["topic"]), {"paired": 0, "replaced": 0, "held": 0})
            c[fates[(rec["topic"], rec["partition"], rec["offset"])]] += 1
    got = {(r.key, r.topic): r for r in reports.pairing_loss_report(spark, odd).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        r = got[k]
        assert (r.paired, r.replaced, r.held_at_end) == (c["paired"], c["replaced"], c["held"])
        assert r.records == r.paired + r.replaced + r.held_at_end


def test_held_state_matches_model(spark, odd):
    log = [r.asDict() for r in decode_signal_log(signal_records(spark, odd)).collect()]
    model = M.run(log, "keyed")
    got = {r.key: r for r in stages.held_state_at_end(spark, odd).collect()}
    assert set(got) == {r["key"] for r in log}
    for key, h in model["holds"].items():
        r = got[key]
        ab, cd, q = h["AB"], h["CD"], h["Q"]
        assert (r.held_a, r.held_b) == ((ab[1]["text"], None) if ab and ab[0] == 0 else
                                        (None, ab[1]["text"]) if ab else (None, None))
        assert (r.held_c, r.held_d) == ((cd[1]["text"], None) if cd and cd[0] == 0 else
                                        (None, cd[1]["text"]) if cd else (None, None))
        want_ab = (q[1]["x"], q[1]["y"]) if q and q[0] == 0 else None
        want_cd = (q[1]["x"], q[1]["y"]) if q and q[0] == 1 else None
        assert (tuple(r.held_ab) if r.held_ab else None) == want_ab
        assert (tuple(r.held_cd) if r.held_cd else None) == want_cd
        assert r.gate_open == bool(model["gates"].get(key, False))


def test_open_intervals_and_per_interval_counts(spark, small):
    cmds = sorted((r.asDict() for r in stages.control_command_log(spark, small).collect()),
                  key=lambda c: (c["ts"], c["partition"], c["offset"]))
    want = {}
    state = {}
    for c in cmds:
        k = c["key"]
        if c["is_open"] and not state.get(k):
            want[(c["partition"], c["offset"])] = [k, c["ts"], None]
            state[k] = (c["partition"], c["offset"])
        elif not c["is_open"] and state.get(k):
            want[state[k]][2] = c["ts"]
            state[k] = None
    got = {(r.open_partition, r.open_offset): [r.key, r.opened_at, r.closed_at]
           for r in reports.gate_open_intervals(spark, small).collect()}
    assert got == want
    per = reports.results_per_open_interval(spark, small)
    per_key = per.groupBy("key").agg(F.sum("quads").alias("q"), F.sum("results").alias("r"))
    gated = stages.gate_keyed_quads(spark, small).groupBy("key").count()
    res = stages.fuse_signals_keyed(spark, small).groupBy("key").count()
    g = {r.key: r["count"] for r in gated.collect()}
    rr = {r.key: r["count"] for r in res.collect()}
    for r in per_key.collect():
        assert r.q == g.get(r.key, 0) and r.r == rr.get(r.key, 0)


def test_approximate_quantiles_within_rank_error(spark, small):
    res = stages.fuse_signals_keyed(spark, small).where(~F.isnan("result"))
    exact = {}
    for r in res.collect():
        if abs(r.result) != float("inf"):
            exact.setdefault(r.key, []).append(r.result)
    for r in approx.approx_result_quantiles(spark, small).collect():
        vals = sorted(exact[r.key])
        n = len(vals)
        assert r.results == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, int((q - 0.01) * n) // 1)
            hi = min(n, -(-int(((q + 0.01) * n) * 1e9) // int(1e9)))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and any(lo <= p <= hi for p in positions), (r.key, q)


def test_heavy_keys_and_distinct_estimates(spark, small):
    d = signal_records(spark, small).dropDuplicates(["topic", "partition", "offset"])
    counts = {r.k: r["count"] for r in d.groupBy(
        F.make_valid_utf8(F.col("key").cast("string")).alias("k")).count().collect()}
    n = sum(counts.values())
    heavy = {r.key: r.est_records for r in approx.approx_heavy_keys(spark, small).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in heavy and abs(heavy[k] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert k not in heavy
    exact = (d.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.count_distinct("key").alias("k")))
    est = approx.approx_distinct_keys_hourly(spark, small)
    for r in exact.join(est, ["topic", "hour"]).collect():
        assert abs(r.keys_estimate - r.k) <= 0.05 * r.k
