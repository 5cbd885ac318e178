import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sigfuse.llm import manifest
from sigfuse.llm.manifest import folded_root, leaf_digest, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, root string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0]


def plain_roots(rows, fanout):
    trees = defaultdict(list)
    for i, text, lang, *_ in rows:
        trees["" if lang is None else "=" + lang].append((i is not None, i or 0, leaf(i, text)))
    roots = {name: plain_root([x[2] for x in sorted(found)], fanout) for name, found in trees.items()}
    return roots, plain_root([roots[n] for n in sorted(roots, key=str.encode)], fanout)


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 9), (5, 5), (2, 4096)])
def test_roots_and_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    monkeypatch.setattr(manifest, "ORDERED_LEAVES", 10)
    sizes = {None: 1, "de": 37, "en": 16, "é": 3, "": 21}
    rows = [(i * 3 % 101, f"text {i} é", lang, "x", "y") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "no id", "de", None, None), (5, None, "de", None, None), (7, "", "en", None, None),
             (7, "", "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = leaf_digest("doc_id", F.when(F.col("doc_id") == 6, "forged").otherwise(F.col("text")))
    found = merkle_manifest(docs, ["doc_id", "text"], fanout=fanout, now=changed)
    found = found.withColumns({"same": folded_root("leaf"), "folded": folded_root("now")}).collect()
    roots, root = plain_roots(rows, fanout)
    assert sorted(r.leaf for r in found) == sorted(leaf(*r[:2]) for r in rows)
    assert {r.root for r in found} == {r.same for r in found} == {root}
    assert {r.subroot for r in found} == set(roots.values())
    assert all((r.folded == root) == (r.doc_id != 6) for r in found)


def test_an_empty_table_has_an_empty_manifest(spark):
    found = merkle_manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof"] and found.count() == 0


def test_a_single_row_is_its_own_root(spark):
    row = merkle_manifest(spark.createDataFrame([(1, "a", "en", "", "")], SCHEMA), ["text"]).first()
    assert row.leaf == row.subroot == row.root == leaf("a") and row.proof == []
