import hashlib
import random

from sigfuse.llm.repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, first string"


def plainly(rows, window):
    """Every window of every document compared with those of the documents before it."""
    seen, out = {}, {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            seen[key] = min(seen.get(key, i), i)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def removed(spark, rows, window):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_words, r.n_removed, r.sha256)
            for r in remove_repeated_passages(docs, window=window).collect()}


def test_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(10, 90))) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, 40)))
                 for _ in range(rng.randint(0, 4))]
        parts += rng.sample(passages, rng.randint(0, 3))
        rng.shuffle(parts)
        rows.append((i * 3, "\n".join(parts)))
    rows += [(900, rows[5][1]), (901, rows[5][1]), (902, None), (903, ""), (904, " \t "),
             (905, "é " * 60), (906, "\xa0é é" * 70), (907, passages[0] * 30), (-4, passages[1])]
    assert removed(spark, rows, 20) == plainly(rows, 20)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    got = removed(spark, [(1, text), (1, text), (None, text), (2, text)], 50)
    assert {i: x[:2] for i, x in got.items()} == {1: (60, 0), 2: (60, 60)}


def test_empty_table(spark):
    assert removed(spark, [], 50) == {}
