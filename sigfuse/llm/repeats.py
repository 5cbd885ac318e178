"""Passages that repeat across documents, found through fixed-block anchors.

Any run of ``window`` words holds a whole block of half its length wherever the
run lies, so it is enough to index the non-overlapping blocks of every document
and to probe that index with every rolling window of block length. A probe and a
block are matched by an anchor, the smallest hash of five words inside them: equal
blocks have equal anchors, and neighbouring rolling windows mostly share one, so
few rows are exchanged for the many windows.

Hits are then extended: all windows around a hit are compared by a 96-bit hash,
and overlapping repeated windows merge into maximal repeats. A passage costs one
row per place it occurs in, not one per pair of places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow
from sigfuse.llm.words import SECOND_BASE, hash_windows, hash_words, mix, slices, text_bytes

ANCHOR_WORDS = 5


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


class _Words:
    """The hashed words of a slice of texts, side by side."""

    def __init__(self, texts: pa.Array):
        self.raw, self.at = text_bytes(texts)
        self.words, self.first = hash_words(self.raw, self.at)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def inside(self, width: int) -> np.ndarray:
        """Whether the run of ``width`` words from each place lies in one text."""
        last = len(self.words) - width + 1
        return self.text[:last] == self.text[width - 1:] if last > 0 else np.zeros(0, bool)

    def anchors(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of equal anchors of rolling blocks start, the anchor, and the run of each block."""
        if len(self.words) < block:
            return (np.zeros(0, np.int64),) * 3
        anchors = _sliding_min(hash_windows(self.words, ANCHOR_WORDS), block - ANCHOR_WORDS + 1)
        inside = self.inside(block)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (
            self.text[1:len(anchors)] != self.text[:len(anchors) - 1])
        starts = np.flatnonzero(new)
        return starts, anchors[starts].view(np.int64), np.cumsum(new) - 1


def _probes(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, and whether one is that of an indexed block."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = _Words(batch["text"].slice(low, high - low))
            starts, anchors, run = part.anchors(block)
            place = np.arange(len(run)) - part.first[part.text[:len(run)]]
            indexed = np.zeros(len(starts), bool)
            indexed[run[place % block == 0]] = True
            real = part.inside(block)[starts]
            ids = batch["doc_id"].slice(low, high - low).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[real]), pa.array(ids[part.text[starts[real]]]), pa.array(indexed[real])],
                ["anchor", "doc_id", "indexed"])


def _among(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list that belongs to its text (null: none)."""
    lists = lists.cast(pa.large_list(pa.int64()))
    counts = lists.value_lengths().fill_null(0).to_numpy()
    marks = mix(np.arange(len(lists), dtype=np.uint64))
    there = lists.flatten().to_numpy().view(np.uint64) ^ np.repeat(marks, counts)
    out = np.zeros(len(values), bool)
    asked = np.flatnonzero(counts[text] > 0)
    out[asked] = np.isin(values[asked].view(np.uint64) ^ marks[text[asked]], there)
    return out


def _near_hits(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows around hits, as far as every block in them is shared."""
    block = window // 2
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = _Words(batch["text"].slice(low, high - low))
            if len(part.words) < window:
                continue
            starts, anchors, run = part.anchors(block)
            shared, hit = (_among(anchors, part.text[starts], batch[name].slice(low, high - low))[run]
                           for name in ("shared", "hits"))
            blocks = window - block + 1
            near = np.flatnonzero(_sliding_min(shared, blocks) & ~_sliding_min(~hit, blocks) & part.inside(window))
            ids = batch["doc_id"].slice(low, high - low).to_numpy()
            # a line that a text repeats counts once
            own = hash_windows(part.words, window)[near] ^ mix(part.text[near].astype(np.uint64))
            near = near[np.unique(own, return_index=True)[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_windows(part.words, window)[near].view(np.int64)),
                 pa.array((hash_windows(part.words, window, SECOND_BASE)[near] >> np.uint64(32)).astype(np.uint32)
                          .view(np.int32)),
                 pa.array(ids[part.text[near]])], ["window_a", "window_b", "doc_id"])


def _without_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            column = lambda name: batch[name].slice(low, high - low)
            part = _Words(column("text"))
            change = np.zeros(len(part.words) + 1, np.int64)
            inside = np.flatnonzero(part.inside(window))
            hit = inside[_among(hash_windows(part.words, window)[inside], part.text[inside], column("windows"))]
            change[hit] += 1
            change[hit + window] -= 1
            copy = column("copy").fill_null(False).to_numpy(zero_copy_only=False) & (part.counts >= window)
            gone = (np.cumsum(change)[:-1] > 0) | copy[part.text]
            removed = np.bincount(part.text[gone], minlength=high - low)
            data, at, first = part.raw.tobytes(), part.at.tolist(), part.first.tolist()
            texts = []
            for i, n in enumerate(removed.tolist()):
                words = data[at[i]:at[i + 1]].split()
                texts.append(b" ".join(compress(words, ~gone[first[i]:first[i + 1]]) if n else words))
            yield pa.RecordBatch.from_arrays(
                [column("doc_id"), pa.array(part.counts), pa.array(removed),
                 pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_words", "n_removed", "text", "sha256"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Remove the words of passages that an earlier document has too.

    A word goes when it lies in a run of ``window`` words that also starts in a
    document with a smaller id. Runs are judged on the texts as given.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the kept words, joined by one space) and ``sha256`` (of that text).
    Null texts count as empty, texts shorter than a window keep all words, rows
    without an id take no part, and of rows with one id one counts. Other
    columns are not read.
    """
    docs = id_and(docs, id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Whole copies repeat every window; only the first of them is searched.
    digests = docs.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (digests.join(first.where("first < last"), "digest").where("doc_id > first")
              .select("doc_id", F.lit(True).alias("copy")))
    texts = docs.join(copies, "doc_id", "left")
    single = texts.where("copy IS NULL").select("doc_id", "text")

    probes = map_arrow(single, partial(_probes, block=window // 2),
                       "anchor long, doc_id long, indexed boolean")
    shared = (probes.groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("indexed").alias("hit"))
              .where("first < last").select("anchor", "hit"))
    hits = (probes.select("anchor", "doc_id").join(shared, "anchor").groupBy("doc_id")
            .agg(F.collect_list("anchor").alias("shared"),
                 F.collect_list(F.when(F.col("hit"), F.col("anchor"))).alias("hits")))

    near = map_arrow(single.join(hits, "doc_id"), partial(_near_hits, window=window),
                     "window_a long, window_b int, doc_id long")
    keys = ["window_a", "window_b"]
    first = (near.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    repeated = (near.join(first, keys).where("doc_id > first")
                .groupBy("doc_id").agg(F.collect_list("window_a").alias("windows")))
    return map_arrow(texts.join(repeated, "doc_id", "left"), partial(_without_repeats, window=window),
                     "doc_id long, n_words long, n_removed long, text string, sha256 string"
                     ).dropDuplicates(["doc_id"])
