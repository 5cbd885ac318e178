import numpy as np

from sigfuse.llm import hard_negatives as module
from sigfuse.llm.hard_negatives import RTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, tile int"


def plain(rows, anchors, scale=256, k=5, n=10):
    size = max(len(v) for _, v, _ in rows)
    whole = {i: (np.floor(scale * np.array([*v, *[0] * (size - len(v))])).astype(int), label) for i, v, label in rows}
    out = []
    for a in anchors:
        score = {i: int(v @ whole[a][0]) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:k]:
            hard = [i for i in order if whole[i][1] != whole[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(hard[:n], 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 150)
    monkeypatch.setattr(module, "ANCHORS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.5, (6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.2, 5)).tolist(), int(rng.integers(4))) for i in range(700)]
    rows += [(700 + i, rows[3][1], i % 3) for i in range(200)]  # many equal vectors
    rows += [(900, [0.0] * 5, 1), (901, [0.5, 0.5], 2)]
    odd = [(None, [1.0] * 5, 1), (902, None, 1), (903, [1.0, None, 1.0, 1.0, 1.0], 1), (904, [float("nan")] * 5, 1),
           (905, [float("inf")] * 5, 2), (906, [1.0] * 5, None), rows[5]]
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], SCHEMA)
    found = hard_negatives(vectors, vectors.where("vec_id % 30 = 0 OR vec_id > 895"))
    want = plain(rows, [i for i, *_ in rows if i % 30 == 0 or i > 895])
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500


def test_boxes_rule_out_far_vectors():
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(c, 0.5, (500, 4)) for c in (-20, 0, 20)])
    tree = RTree(np.arange(1500), np.arange(1500) % 2, vectors, leaf=50, children=4)
    query = np.ones(4)
    asked = []
    tree.vectors = type("Counted", (), {"dtype": float, "__getitem__": lambda _, part: asked.append(part) or
                                        vectors[module.pack(vectors, 50)][part]})()
    (ids, scores), = tree.search(query, 3, [(None, None)], 1, True, -1)
    own = (vectors @ query)[1::2]
    assert np.allclose(scores, np.sort(own)[::-1][:3]) and len(asked) <= 12


def test_an_empty_table_has_no_negatives(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(vectors, vectors).count() == 0
