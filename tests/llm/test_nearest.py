import tracemalloc

import numpy as np
import pyarrow as pa

from sigfuse.llm import nearest
from sigfuse.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in rows], SCHEMA)


def exactly(rows, k):
    """The neighbours of every tenth vector by comparing it with all others."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:k]
        out[int(ids[q])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found(spark, rows, k, **options):
    df = table(spark, rows)
    out = {}
    for r in nearest_neighbours(df, df.where("vec_id % 10 = 0"), k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, 12)) * rng.uniform(0.5, 2, (n, 1))
    return [(i, v.tolist()) for i, v in enumerate(rows)]


def test_finds_most_neighbours(spark):
    rows = vectors(3000)
    got, want = found(spark, rows, 10), exactly(rows, 10)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_is_exact_in_one_leaf_with_copies_and_ties(spark):
    rows = vectors(60)
    rows += [(100 + i, rows[3][1]) for i in range(40)] + [(200, rows[7][1]), (201, rows[7][1])]
    got, want = found(spark, rows, 5), exactly(rows, 5)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))


def test_is_exact_when_vectors_and_queries_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    rows = vectors(400)
    got, want = found(spark, rows, 5), exactly(rows, 5)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}


def test_memory_does_not_grow_with_queries_times_vectors():
    rng = np.random.default_rng(1)
    queries, entries = (pa.table({"same": np.arange(n), "vector": list(rng.normal(size=(n, 4)))}) for n in (8000, 4000))
    tracemalloc.start()
    best = nearest._best(queries, entries, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 3 * 8000
    assert peak < 8000 * 4000 * 8 / 4


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [None, 1.0]), (10, [1.0, 2.0]), (10, [1.0, 2.0]), (None, [1.0, 1.0]),
            (8, [1.0, 2.0, 3.0]), (20, None)]
    assert {q: [i for i, _ in x] for q, x in found(spark, rows, 5).items()} == {0: [10, 1], 10: [1, 0]}


def test_empty_table(spark):
    assert found(spark, [], 5) == {}
