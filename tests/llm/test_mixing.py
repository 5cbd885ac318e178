import random
from collections import defaultdict

from sigfuse.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size int, target int"


def mixed(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, s, 1, 2) for i, t, s in rows], SCHEMA)
    return {r.doc_id: r for r in mix_sources(docs, **options).collect()}


def plain_targets(sizes, weights=(5, 2, 1), ceiling=3):
    """Share the total by weight; cap what is above and share the rest anew until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    capped = {}
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        total = sum(w for s, w in weight.items() if s not in capped)
        shares = {s: rest * w / total for s, w in weight.items() if s not in capped}
        above = {s: ceiling * sizes[s] for s, x in shares.items() if x > ceiling * sizes[s]}
        if not above:
            return shares | capped
        capped |= above


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "B", "é", "", None, "z1", "z2"]
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.2)), rng.choices(names, [40, 9, 9, 3, 3, 9, 1, 1])[0])
            for i in range(2500)]
    got = mixed(spark, rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        r = got[i]
        assert r.size == len(text.split()) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
    want = plain_targets(sizes)
    for i, _, source in rows:
        assert got[i].source_size == sizes[source]
        assert abs(got[i].target - want[source]) < 1e-6 * want[source] + 1e-6
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 0.001 * want[source] + 1
    again = mixed(spark, rng.sample(rows, len(rows)))
    assert {i: r.taken for i, r in again.items()} == {i: r.taken for i, r in got.items()}


def test_odd_rows(spark):
    got = mixed(spark, [(1, None, "a"), (2, "", "a"), (3, "x y", "b"), (3, "x y", "b"), (4, "p\xa0q r", None),
                        (None, "x", "a")])
    assert {i: (r.size, r.source_size) for i, r in got.items()} == {1: (0, 0), 2: (0, 0), 3: (2, 2), 4: (2, 2)}
    assert got[1].taken == 0 and got[3].taken + got[4].taken == 4


def test_empty_table(spark):
    assert mixed(spark, []) == {}
    assert mixed(spark, [(1, None, None)])[1].taken == 0
