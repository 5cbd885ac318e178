"""Near-duplicate documents by min-max hashing.

Each document becomes the set of its distinct word shingles. Every hash function
gives two signature values, the smallest and the largest hash of the set, so half
as many functions are evaluated as there are values. Bands of four values put
similar documents into common buckets; links are confirmed on the full sets.

No bucket is expanded into all its pairs:

* documents with equal sets form one class and are compared once;
* a shingle that no other candidate has cannot be shared, so a document with
  too many of them has no link at all, and this also bounds what a pair can
  reach;
* each bucket first compares its members with one of them; afterwards only pairs
  are left that are still in different components and that the bounds allow. One
  bound is the triangle inequality of the Jaccard distance: two documents whose
  likeness to the same third one differs much are not alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import components, id_and, map_arrow, stored
from sigfuse.llm.words import hash_shingles, hash_words, mix, slices, text_bytes

BAND_VALUES = 4
_SEED = 20240611


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    raw, at = text_bytes(texts)
    return hash_shingles(*hash_words(raw, at, lower=True), size)


def min_max_signature(shingles: np.ndarray, begin: np.ndarray, functions: int) -> np.ndarray:
    """The smallest and the largest value under each hash function, one row per non-empty set."""
    rng = np.random.default_rng(_SEED)
    flips = rng.integers(0, 2**63, functions, np.uint64)
    factors = rng.integers(0, 2**63, functions, np.uint64) * np.uint64(2) + np.uint64(1)
    filled = begin[:-1][np.diff(begin) > 0]
    out = np.empty((len(filled), functions, 2), np.uint64)
    for k in range(functions if len(filled) else 0):
        values = (shingles ^ flips[k]) * factors[k]
        out[:, k, 0] = np.minimum.reduceat(values, filled)
        out[:, k, 1] = np.maximum.reduceat(values, filled)
    return out


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            shingles, begin = _shingles(batch["text"].slice(low, high - low), size)
            n = np.zeros((high - low, 3), np.uint64)
            for i in range(high - low):
                own = np.unique(shingles[begin[i]:begin[i + 1]])
                n[i] = len(own), mix(own).sum(), mix(own ^ np.uint64(_SEED)).sum()
            values = min_max_signature(shingles, begin, bands * BAND_VALUES // 2)
            buckets = np.arange(bands, dtype=np.uint64)[None, :]
            for part in values.reshape(len(values), bands, BAND_VALUES).transpose(2, 0, 1):
                buckets = mix(buckets + part)
            ends = np.concatenate([[0], np.cumsum(np.diff(begin) > 0)]) * bands
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), *(pa.array(n[:, k].view(np.int64)) for k in range(3)),
                 pa.ListArray.from_arrays(ends.astype(np.int32), buckets.ravel().view(np.int64) if len(values)
                                          else np.zeros(0, np.int64))],
                ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            shingles, begin = _shingles(batch["text"].slice(low, high - low), size)
            sets = [np.unique(shingles[s:e]).view(np.int64) for s, e in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), pa.array(sets, pa.list_(pa.int64()))],
                ["doc_id", "shingles"])


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The likeness of the full sets of each pair ``(a, b)``, and whether it makes a link."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", (shared / union).alias("likeness"), (100 * shared >= percent * union).alias("linked"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80, shingle_words: int = 5, bands: int = 24) -> DataFrame:
    """Group documents linked, directly or through others, by near-equal texts.

    Two documents are linked when the shared shingles are at least ``percent``
    per cent of all their shingles. ``A``-``Z`` count as lower case. With 24
    bands, a pair at 80 per cent misses every common bucket about 3 times in a
    million; a more similar pair less often.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (whether that is the document itself).
    A text with fewer words than a shingle is one shingle; null texts and texts
    without words are empty and linked with nothing. Rows without an id take no
    part; repeated ids count as one document. Other columns are not read.
    """
    docs = id_and(docs, id_col, F.col(text_col).cast("string").alias("text"))
    signed = stored(map_arrow(
        docs, partial(_signatures, size=shingle_words, bands=bands),
        "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles", "buckets")
                     .agg(F.min("doc_id").alias("doc_id")), "classes")
    rows = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    members = stored(rows.join(shared.select("bucket"), "bucket"), "members")

    sets = stored(map_arrow(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
                            partial(_full_sets, size=shingle_words), "doc_id long, shingles array<long>")
                  .dropDuplicates(["doc_id"]), "sets")
    alone = (sets.select("doc_id", F.explode("shingles").alias("s")).groupBy("s")
             .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("b")).where("doc_id = b")
             .groupBy("doc_id").agg(F.count("*").alias("alone")))
    size = F.size("shingles")
    sets = stored(sets.join(alone, "doc_id", "left").fillna(0, ["alone"])
                  .where(100 * (size - F.col("alone")) >= percent * size), "linkable")

    members = stored(members.join(sets.select("doc_id", "alone"), "doc_id")
                     .join(classes.select("doc_id", "n_shingles", "buckets"), "doc_id"), "members")
    first = members.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    pairs = members.join(first, "bucket").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    compared = stored(_compared(pairs, sets, percent), "compared")
    links = compared.where("linked").select("a", "b")

    groups = components(links).withColumnRenamed("node", "doc_id")
    to_first = compared.select("a", F.col("b").alias("doc_id"), "likeness")
    members = (members.join(groups, "doc_id", "left").join(first, "bucket").join(to_first, ["a", "doc_id"], "left")
               .withColumns({"component": F.coalesce("component", "doc_id"),
                             "likeness": F.coalesce("likeness", F.lit(1.0))}))
    # Of two documents in different groups, one at least is not in the largest group of the
    # bucket. So only the others are compared with all, however large that group is.
    largest = (members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                      F.count("*").alias("groups")).where("groups > 1"))
    members = stored(members.join(largest, "bucket").withColumn("other", F.expr("component <> largest")), "apart")
    apart = (members.where("other").alias("x").join(members.alias("y"), F.expr(f"""
        x.bucket = y.bucket AND x.component <> y.component AND (NOT y.other OR x.doc_id < y.doc_id)
        AND 100 * least(x.n_shingles - x.alone, y.n_shingles - y.alone)
            >= {percent} * greatest(x.n_shingles + y.alone, y.n_shingles + x.alone)
        AND abs(x.likeness - y.likeness) <= {1 - percent / 100 + 1e-9}
        AND element_at(array_intersect(x.buckets, y.buckets), 1) = x.bucket"""))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    links = links.union(_compared(apart, sets, percent).where("linked").select("a", "b"))
    groups = components(links).withColumnRenamed("node", "first")

    firsts = classes.select("set_a", "set_b", F.col("doc_id").alias("first"))
    groups = firsts.join(groups, "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    found = (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
             .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                    F.coalesce(F.min("component_id"), F.col("doc_id")).alias("component_id")))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    All columns are returned unchanged; of repeated ids one row stays, and rows
    without an id go.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, percent)
    kept = groups.where("kept").select(F.col("doc_id").alias(id_col))
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
