import hashlib
import random

from sigfuse.llm.spot_signatures import find_similar, fingerprint_documents, fingerprint_edits

SCHEMA = "doc_id long, text string, run int, borrowed int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, 8) for i, t in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["the", "is", "a", "Der", *(f"w{rng.randint(0, 9999)}." for _ in range(6))])
                    for _ in range(n))


def test_edits_follow_the_order_of_ids(spark):
    rng = random.Random(5)
    rows = [(i * 7 - 50, prose(rng, rng.randint(0, 120))) for i in range(150)]
    rows += [(5000, None), (5001, "é漢👩 x"), (90_000_000_000, "the end")]
    given = rows + [rows[3], (None, "no id")]
    rng.shuffle(given)
    got = {r.doc_id: r for r in fingerprint_edits(documents(spark, given)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1
        if len(text) > 300:
            assert 0.1 < got[i].near_edited < 0.7 and got[i].near_next < 0.1


def test_single_document_and_empty_table(spark):
    (row,) = fingerprint_edits(documents(spark, [(1, "the same again")])).collect()
    assert row.near_next == 1
    assert fingerprint_edits(documents(spark, [])).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    found = fingerprint_documents(documents(spark, [(1, "The big dog."), (2, "The big dog."), (3, "the big cat"),
                                                    (4, None), (5, "  ")])).collect()
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[2] != prints[3]
    assert prints[4] == prints[5] == ""


def test_search_equals_comparing_all(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        words = rng.choice(rows)[1].split() if rows and rng.random() < 0.7 else prose(rng, 150).split()
        for _ in range(rng.choice([0, 1, 3, 8])):
            words[rng.randrange(len(words))] = f"n{rng.randint(0, 999)}"
        rows.append((i, " ".join(words)))
    prints = fingerprint_documents(documents(spark, rows)).cache()
    sets = {r.doc_id: set(r.signatures) for r in prints.collect()}
    want = {(a, b) for a in sets for b in sets
            if a != b and a % 10 == 0 and len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b])}
    got = find_similar(prints.where("doc_id % 10 = 0"), prints, 0.7).collect()
    assert {(r.query_id, r.doc_id) for r in got} == want and want
