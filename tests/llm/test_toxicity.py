import random

from sigfuse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# The texts are made up for the test.
ABUSE = ["idiot", "scum", "moron", "pathetic", "blödling"]
SCHEMA = "doc_id long, text string, toxic string"


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(ABUSE).upper() + "!"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def tables(spark, rows):
    return (spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA),
            spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def test_finds_unseen_toxic_documents_and_spares_clean_ones(spark):
    chain = fit_toxicity(*tables(spark, corpus(1500, 1)))
    assert chain.categories == ["group_1", "group_2", "toxic"]
    docs, truth = tables(spark, corpus(500, 2))
    found = {r.doc_id: r for r in score_toxicity(docs, chain).collect()}
    labels = {r.doc_id: r.toxic for r in truth.collect()}
    wrong = [i for i, y in labels.items() if found[i].is_toxic != bool(y)]
    assert len(wrong) <= 5
    kept = drop_toxic(docs, chain)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.is_toxic}


def test_categories_come_from_the_labelled_documents(spark):
    words = {"idiot": "dummkopf", "scum": "ordure", "moron": "trottel", "pathetic": "imbécile", "blödling": "basura"}
    rows = []
    for i, text, toxic in corpus(1500, 3):
        for old, new in words.items():
            text = text.replace(old.upper(), new)
        rows.append((i, text, toxic))
    docs, labels = tables(spark, rows)
    found = score_toxicity(docs, fit_toxicity(docs, labels)).join(labels.where("toxic = 1"), "doc_id").collect()
    groups = [r.p_group_1 > 0.5 for r in found]
    assert 0 < sum(groups) < len(groups)
    assert sum(max(r.p_group_1, r.p_group_2) > 0.5 for r in found) >= 0.95 * len(found)


def test_odd_rows(spark):
    chain = fit_toxicity(*tables(spark, corpus(300, 1)))
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (2, "", "a"), (None, "idiot", "b"),
                                  (3, "a " * 200_000 + "idiot", "c")], SCHEMA)
    got = sorted((r.doc_id, r.is_toxic) for r in score_toxicity(docs, chain).collect())
    assert got == [(1, False), (2, False), (2, False), (3, True)]
    assert drop_toxic(docs, chain).count() == 3


def test_nothing_is_toxic_without_labels(spark):
    docs, labels = tables(spark, corpus(10, 1))
    chain = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, chain).where("is_toxic").count() == 0
    assert score_toxicity(docs.limit(0), chain).count() == 0
