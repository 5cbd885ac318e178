import random

from sigfuse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, component long, n long"


def shingles(text, size=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plainly(rows, percent):
    """Links from comparing all pairs, followed to the smallest id."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], SCHEMA)


def edited_copies(rng, n):
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.6:
            words = rng.choice(rows)[1].split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9])):
                words[rng.randrange(len(words))] = f"New{rng.randint(0, 9999)}"
        else:
            words = [f"w{rng.randint(0, 999)}" for _ in range(rng.choice([3, 30, 150, 300]))]
        rows.append((i, " ".join(words)))
    return rows


def test_equals_comparing_all_pairs(spark):
    rows = edited_copies(random.Random(11), 300)
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "one two"), (1004, "ONE  two"), (1005, "one"),
             (1006, "É x"), (1007, "é x")]
    got = near_duplicate_groups(documents(spark, rows), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plainly(rows, 85)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text), (3, text), (7, "other words here"), (None, text)]
    got = drop_near_duplicates(documents(spark, rows))
    assert got.columns == ["doc_id", "text", "component", "n"]
    assert sorted(r.doc_id for r in got.collect()) == [3, 7]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
