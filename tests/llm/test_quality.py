import numpy as np
import pyarrow as pa

from sigfuse.llm.quality import FactorisationMachine, features, fit_quality, score_quality

SCHEMA = "doc_id long, text string, n_chars long, score int, good string"


def prose(rng, n):
    return " ".join("".join(rng.choice(list("aeionrst"), rng.integers(2, 9))) for _ in range(n)).capitalize() + "."


def junk(rng, n):
    """Made-up spam: repeated, shouted or full of marks."""
    word = prose(rng, 1).strip(".")
    return [" ".join([word] * n), prose(rng, n).upper().replace(" ", "!! "), prose(rng, n).replace(" ", "$$$ ")][n % 3]


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)), np.zeros(2), np.ones(2))
    x = np.where(rng.random((5, 7)) < 0.5, rng.random((5, 7)), 0)
    dense = rng.normal(size=(5, 2))
    owner, slot = np.nonzero(x)
    every = np.hstack([x, dense / np.sqrt(2)])
    pairs = [sum(r[i] * r[j] * (model.factors[i] @ model.factors[j]) for i in range(9) for j in range(i)) for r in every]
    want = 1 / (1 + np.exp(-(0.3 + every @ model.weights + pairs)))
    assert np.allclose(model.scores(owner, slot, x[owner, slot], dense), want)


def test_pairs_are_learned_that_single_features_cannot_tell():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (2000, 2)).astype(np.float32)
    y = (x[:, 0] == x[:, 1]).astype(float)
    model = FactorisationMachine.fit(x, np.zeros((2000, 1)), y, steps=1500, rate=0.05)
    owner, slot = np.nonzero(x)
    right = (model.scores(owner, slot, x[owner, slot], np.zeros((2000, 1))) > 0.5) == (y == 1)
    assert right.mean() > 0.95


def test_held_out_documents_are_told_apart(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (prose if i % 3 else junk)(rng, int(rng.integers(8, 60))), 0, 1, "x") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, 7), (4, None)],
                                   "doc_id long, quality int")
    found = score_quality(docs, fit_quality(docs, labels)).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in found]) > 0.95


def test_odd_texts_have_scores(spark):
    rows = [(1, None, None, 0, ""), (2, "", 0, 0, ""), (3, " \n", 2, 0, ""), (4, "word " * 300_000, 1, 0, ""),
            (4, "a", 1, 0, ""), (None, "a", 1, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    found = score_quality(docs, model).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4, 4] and all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs.limit(0), model).count() == 0


def test_features_do_not_depend_on_the_batch():
    texts = ["One two two.", "", None, "ÀÉ 12 12 !!", "x"]
    together = features(pa.array(texts))
    for i, text in enumerate(texts):
        alone = features(pa.array([text], pa.string()))
        assert np.allclose(alone[3][0], together[3][i])
        assert dict(zip(alone[1], alone[2])) == {s: v for o, s, v in zip(*together[:3]) if o == i}
