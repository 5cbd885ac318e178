"""The window form of latest-unconsumed pairing against the state table."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sigfuse.operators.pairing import pair_latest

T0 = dt.datetime(2026, 11, 2)


def state_table(sides):
    """Pairs (left index, right index) and fates from the hold-one state machine."""
    held = None
    pairs, fates = [], {}
    for i, s in enumerate(sides):
        if held is not None and sides[held] != s:
            pairs.append((held, i) if s == 1 else (i, held))
            fates[held] = fates[i] = "paired"
            held = None
        else:
            if held is not None:
                fates[held] = "replaced"
            held = i
    if held is not None:
        fates[held] = "held"
    return pairs, fates


def run_window_form(spark, sequences, bucket_of):
    rows = []
    for key, sides in sequences.items():
        for i, s in enumerate(sides):
            rows.append((key, i, s, bucket_of(key, i), T0 + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, "key string, i int, side int, bucket long, ts timestamp")
    df = df.withColumn("grp", F.lit("g")).withColumn("item", F.struct("i"))
    p = pair_latest(df, ["key"], "bucket", "grp", "side", "item", ["ts", "i"], ["g"],
                    persist=False)
    out = p.rows.select("key", "i", "p_emit", F.col("p_left.i").alias("l"),
                        F.col("p_right.i").alias("r"), "p_fate").collect()
    got_pairs, got_fates = {}, {}
    for r in out:
        got_fates.setdefault(r.key, {})[r.i] = r.p_fate
        if r.p_emit:
            got_pairs.setdefault(r.key, []).append((r.l, r.r))
    return got_pairs, got_fates


GOLDEN = {
    "left first": ("LR", [(0, 1)]),
    "right first": ("RL", [(1, 0)]),
    "one side only": ("LL", []),
    "latest wins": ("LLLR", [(2, 3)]),
    "both consumed": ("LLRR", [(1, 2)]),
    "alternating": ("LRLRL", [(0, 1), (2, 3)]),
    "lead changes": ("LRRL", [(0, 1), (3, 2)]),
    "mixed runs": ("LLRLRRRL", [(1, 2), (3, 4), (7, 6)]),
}


def test_golden_pairs(spark):
    seqs = {name: [0 if c == "L" else 1 for c in s] for name, (s, _) in GOLDEN.items()}
    got, _ = run_window_form(spark, seqs, lambda k, i: 0)
    for name, (_, want) in GOLDEN.items():
        assert sorted(got.get(name, [])) == sorted(want), name


def test_random_sequences_with_random_bucket_cuts(spark):
    rnd = random.Random(7)
    seqs = {}
    for n in range(1, 15):
        for j in range(12):
            seqs[f"k{n}-{j}"] = [rnd.randint(0, 1) for _ in range(n)]
    for j in range(6):
        # long runs of one side and a skewed mix
        seqs[f"long-{j}"] = [int(rnd.random() < 0.2) for _ in range(200)]
    cuts = {k: sorted(rnd.sample(range(1, len(v) + 1), k=min(len(v), rnd.randint(0, 6))))
            for k, v in seqs.items()}

    def bucket_of(key, i):
        return sum(1 for c in cuts[key] if c <= i)

    for buckets in (lambda k, i: 0, bucket_of, lambda k, i: i):
        got_pairs, got_fates = run_window_form(spark, seqs, buckets)
        for key, sides in seqs.items():
            want_pairs, want_fates = state_table(sides)
            assert sorted(got_pairs.get(key, [])) == sorted(want_pairs), (key, sides)
            assert got_fates[key] == want_fates, (key, sides)


def test_tagged_union_pairs_two_inputs(spark):
    from sigfuse.operators.pairing import tagged_union

    # made-up readings of two separate inputs, interleaved by time: L1 L2 R1 R2
    left = spark.createDataFrame([("k", 1, T0), ("k", 2, T0 + dt.timedelta(seconds=1))],
                                 "key string, v int, ts timestamp")
    right = spark.createDataFrame([("k", 10, T0 + dt.timedelta(seconds=2)),
                                   ("k", 20, T0 + dt.timedelta(seconds=3))],
                                  "key string, v int, ts timestamp")
    both = (tagged_union(left, right).withColumn("bucket", F.lit(0).cast("long"))
            .withColumn("grp", F.lit("g")).withColumn("item", F.struct("v")))
    p = pair_latest(both, ["key"], "bucket", "grp", "side", "item", ["ts"], persist=False)
    got = [(r.p_left.v, r.p_right.v) for r in p.rows.where("p_emit").collect()]
    assert got == [(2, 10)]
