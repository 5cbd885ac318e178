"""The query for secrets against a plain search with the basic patterns."""

import hashlib
import random
import re

from sigfuse.llm.queries import document_secrets
from sigfuse.llm.secret_scan import RULES

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
SCHEMA = "doc_id long, source string, text string, blob string, kind string"
# Pieces of made-up credentials, put together at random.
PIECES = ["token", "API_KEY", "apikey", "Secret", "passwd", " ", "=", ": ", "'", '"', "AKIA", "ABCDEFGH1234567890", "é",
          "0123456789abcdef", "abcdef12", "x", "\n", "deadbeef", "Zz+/_.=-", "K", "AKIAQ"]


def plain(text):
    spans = {"assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12],
             "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
             "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]}
    order = list(spans)
    listed = sorted((start, order.index(kind), end) for kind in spans for start, end in spans[kind])
    joined = ",".join(f"{order[kind]}:{start}:{end}" for start, kind, end in listed)
    return *(len(found) for found in spans.values()), hashlib.sha256(joined.encode()).hexdigest()


def test_equals_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(400)] + [None, "", "token=" + "a" * 100_000]
    rows = [(i, None, text, "b", "k") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path))
    assert [f"{c} {t}" for c, t in found.dtypes] == [
        "doc_id bigint", "n_assign bigint", "n_access bigint", "n_hex bigint", "base_sha256 string", "spans string"]
    got = {r.doc_id: tuple(r)[1:5] for r in found.collect()}
    assert got == {i: plain(text or "") for i, text in enumerate(texts)}


def test_only_a_named_ledger_is_kept(spark, tmp_path):
    spark.createDataFrame([(1, None, "token=abcdefghijklmnop", "b", "k")], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    ledger = str(tmp_path / "ledger")
    first = document_secrets(spark, str(tmp_path), ledger).collect()
    assert document_secrets(spark, str(tmp_path), ledger).collect() == first
    assert spark.read.parquet(ledger).count() == len(RULES)
    assert document_secrets(spark, str(tmp_path)).collect() == first
