import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sigfuse.llm.personal_data import (KINDS, find_personal_data, learn_identifiers, mentions,
                                       personal_data, redact_personal_data)

SCHEMA = "doc_id long, text string, spans int, kind string"
# All personal data here is made up for the test.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plainly(text):
    """Each pattern over the whole text, then its condition."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in EMAIL.finditer(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def card(rng):
    start = "".join(rng.choices("0123456789", k=15))
    return next(start + c for c in "0123456789" if luhn(start + c))


@pytest.mark.parametrize("seed", range(6))
def test_equals_searching_whole_texts(seed):
    rng = random.Random(seed)
    pieces = ["1.2.3.4", "300.1.1.1", "001.2.3.4.5.6", "a@b.c", "a@b", "@x.y", "a@@b.cd.", "x.y+z@m-n.example.com",
              "+1 (017) 555-7713", "+12", "+49.30.1234567", "é", "\n", " ", "-", ".", "(", ")", "+", "@", "1", "0", "ab", "%"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) if rng.random() < 0.9 else card(rng) for _ in range(rng.randint(1, 14)))
        assert find_personal_data(text)[0] == plainly(text), text


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "k") for i, t in rows], SCHEMA)


def test_contexts_reveal_other_identifiers(spark):
    rng = random.Random(1)
    rows = [(i, f"Please charge card no {card(rng)} today") for i in range(40)]
    wrong = "1234567890123456"
    rows += [(100, f"charge card no {wrong}."), (101, f"the number {wrong[::-1]} of atoms"), (102, None), (103, "")]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.learned) for s in r.spans]
           for r in personal_data(documents(spark, rows)).collect()}
    assert not luhn(wrong)
    assert got[0] == [("card", 22, 38, False)]
    assert got[100] == [("card", 15, 31, True)]
    assert got[101] == got[102] == got[103] == []
    texts = {r.doc_id: r.text for r in redact_personal_data(documents(spark, rows)).collect()}
    assert texts[100] == "charge card no [card]." and texts[0] == "Please charge card no [card] today"
    assert texts[102] is None and texts[101] == rows[41][1]


def test_contexts_reveal_identifiers_of_other_shapes(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choices("123456789", k=n))
    rows = [(i, f"my phone +49 30 {number(7)} rings") for i in range(30)]
    national = [f"0171 {number(7)}" for _ in range(20)] + ["123-45-6789", "(030) 555-1234", "DE12 3456 7890 1234"]
    rows += [(100 + i, f"my phone {x}, all day") for i, x in enumerate(national)]
    rows += [(200 + i, f"send a fax to {x}.") for i, x in enumerate(national[:10])]
    rows += [(300, "send a fax to 0800 765432."), (301, "my phone 12345678 87654321"), (302, "about 7654321 atoms"),
             (303, "my phone +49 30 1234567, 0171 7654321")]
    texts = {r.doc_id: r.text for r in redact_personal_data(documents(spark, rows)).collect()}
    assert {texts[100 + i] for i in range(len(national))} == {"my phone [phone], all day"}
    assert texts[300] == "send a fax to [phone]."  # known only from learned strings
    assert texts[301] == "my phone [phone] [phone]"
    assert texts[302] == "about 7654321 atoms"
    assert texts[303] == "my phone [phone], [phone]"


def test_as_good_as_certain_identifiers_are_learned(spark):
    contexts = [f"context {k}" for k in range(12)]
    seeds = spark.range(3000).selectExpr("'phone' AS kind", "concat('+', id) AS string")
    sure = spark.createDataFrame([(None, "0171 7654321")], "kind string, string string")
    found = seeds.union(sure).withColumn("context", F.explode(F.array(*map(F.lit, contexts))))
    assert [tuple(r) for r in learn_identifiers(found).collect()] == [("0171 7654321", "phone")]


def test_identifiers_are_learned_until_nothing_new_is_found(spark):
    """Each group of strings shares its contexts with the one before it, six in a row."""
    groups = [[f"{k} {i}" for i in range(320 >> k)] for k in range(6)]
    rows = [("phone" if k == 0 else None, string, f"context {c} {twin}") for k, group in enumerate(groups)
            for string in group for c in (k, k + 1) for twin in range(3)]
    found = learn_identifiers(spark.createDataFrame(rows, "kind string, string string, context string"))
    assert sorted(r.string for r in found.collect()) == sorted(sum(groups[1:], []))


def test_long_lists_of_contacts_take_time_in_proportion():
    def seconds(n):
        text = "".join(f"a{i}@b.cd, 0171 {i:07d}; " for i in range(n))
        start = time.process_time()
        assert len(mentions(text)) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_odd_rows(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, "mail a@b.cd"), (2, "x" * 300_000 + "@b.cd " + "9" * 300_000)]
    docs = documents(spark, rows)
    assert sorted((r.doc_id, len(r.spans)) for r in personal_data(docs).collect()) == [(1, 1), (1, 1), (2, 1)]
    redacted = redact_personal_data(docs)
    assert redacted.schema == docs.schema
    assert sorted(r.text for r in redacted.where("doc_id IS NULL OR doc_id = 1").collect()) == [
        "[email]", "[email]", "mail [email]"]
    assert personal_data(docs.limit(0)).count() == redact_personal_data(docs.limit(0)).count() == 0
    assert KINDS == ("email", "ip", "card", "phone")
