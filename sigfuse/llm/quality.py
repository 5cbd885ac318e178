"""Text quality by a factorisation machine.

A document is described by the words it holds (hashed into a fixed number of slots),
by figures of its structure and by its metadata. The model weighs each of these and
every pair of them; the weight of a pair is the inner product of two short vectors, one
for each side, so pairs that were never seen together have weights too. The sum over all
pairs is half of the square of the summed vectors less the sum of their squares, so a
score takes time in proportion to the words of the text.

The model is fitted in memory on a bounded number of labelled documents. Features are
found, and documents scored, where texts are read; texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow
from sigfuse.llm.words import hash_words, slices, text_bytes, word_bounds

SLOTS = 2048
#: Labelled documents that the model is fitted on at most, chosen by a hash of the id.
TRAINING_DOCUMENTS = 8_000
FACTORS = 8
#: Score from which a document counts as good.
THRESHOLD = 0.3

_KINDS = {"capitals": range(65, 91), "small": range(97, 123), "digits": range(48, 58), "breaks": (10, 13),
          "marks": (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)), "beyond": range(128, 256)}
_kind = np.full(256, len(_KINDS), np.int64)
for _number, _codes in enumerate(_KINDS.values()):
    _kind[list(_codes)] = _number
N_STRUCTURE = len(_KINDS) + 5


def structure(raw: np.ndarray, at: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Figures of each text: its length, the kinds of its bytes, its words and their repetition."""
    texts, sizes, counts = len(at) - 1, np.diff(at), np.diff(first)
    kinds = np.stack([np.diff(np.concatenate([[0], np.cumsum(_kind[raw] == k)])[at]) for k in range(len(_KINDS))], 1)
    starts, ends, _ = word_bounds(raw, at)
    owner = np.repeat(np.arange(texts), counts)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=texts)
    order = np.lexsort((words, owner))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=texts)
    marked = np.bincount(owner[_kind[raw[ends - 1]] == list(_KINDS).index("marks")], minlength=texts)
    some = np.maximum(counts, 1)
    return np.column_stack([kinds / np.maximum(sizes, 1)[:, None], np.log1p(counts), sizes / some / 10, again / some,
                            distinct / some, marked / some])


def features(texts: pa.Array, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per occurring slot: its text, number and value; and the structure of each text.

    Values grow with the logarithm of the occurrences; those of a text have the length 1.
    """
    raw, at = text_bytes(texts)
    words, first = hash_words(raw, at)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs, n = np.unique(owner * slots + (words % np.uint64(slots)).astype(np.int64), return_counts=True)
    owner, value = pairs // slots, 1 + np.log(n)
    length = np.sqrt(np.bincount(owner, value**2, len(texts)))
    return owner, pairs % slots, value / length[owner], structure(raw, at, words, first)


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors whose products weigh the pairs."""

    constant: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, dense: np.ndarray, y: np.ndarray, factors: int = FACTORS, steps: int = 600,
            batch: int = 256, rate: float = 0.02, ridge: float = 1e-4, seed: int = 5) -> FactorisationMachine:
        """Fit by stochastic gradient steps of adaptive size; ``dense`` columns are standardised first."""
        rng = np.random.default_rng(seed)
        size = x.shape[1] + dense.shape[1]
        if not len(y):  # nothing to learn from: one half
            return cls(0.0, np.zeros(size), np.zeros((size, factors)), np.zeros(dense.shape[1]), np.ones(dense.shape[1]))
        centre, spread = dense.mean(0), dense.std(0) + 1e-3
        # the last entry of the parameters is the constant; column 0 holds the weights, the others the factors
        p = np.zeros((size + 1, factors + 1), np.float32)
        p[:size, 1:] = rng.normal(0, 0.01, (size, factors))
        share = (y.sum() + 1) / (len(y) + 2)
        p[size, 0] = np.log(share / (1 - share))
        dense = np.clip((dense - centre) / spread, -5, 5) / np.sqrt(dense.shape[1])
        mean, square = np.zeros_like(p), np.zeros_like(p)
        for step in range(1, steps + 1):
            rows = rng.integers(len(y), size=batch)
            part = np.hstack([x[rows], dense[rows]]).astype(np.float32)
            v = p[:size, 1:]
            sums = part @ v
            score = p[size, 0] + part @ p[:size, 0] + 0.5 * (sums**2 - part**2 @ v**2).sum(1)
            error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) / batch).astype(np.float32)
            slope = ridge * p
            slope[:size, 0] += part.T @ error
            slope[:size, 1:] += part.T @ (error[:, None] * sums) - (part**2).T @ error[:, None] * v
            slope[size, 0] = error.sum()
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(float(p[size, 0]), p[:size, 0].astype(float), p[:size, 1:].astype(float), centre, spread)

    def scores(self, owner: np.ndarray, slot: np.ndarray, value: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """The probability of each text, in time linear in its features."""
        dense = np.clip((dense - self.centre) / self.spread, -5, 5) / np.sqrt(dense.shape[1])
        words = len(self.weights) - dense.shape[1]
        total = self.constant + dense @ self.weights[words:] + np.bincount(owner, value * self.weights[slot], len(dense))
        for k in range(self.factors.shape[1]):
            v = self.factors[:, k]
            terms = value * v[slot]
            sums = np.bincount(owner, terms, len(dense)) + dense @ v[words:]
            total += 0.5 * (sums**2 - np.bincount(owner, terms**2, len(dense)) - dense**2 @ v[words:] ** 2)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """The metadata columns as numbers of moderate size; nulls are 0."""
    columns = [batch[name].fill_null(0).to_numpy(zero_copy_only=False) for name in batch.schema.names
               if name.startswith("meta_")]
    found = np.column_stack([np.zeros((batch.num_rows, 0)), *columns])
    return np.sign(found) * np.log1p(np.abs(np.nan_to_num(found)))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            owner, slot, value, dense = features(part["text"])
            at = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["good"], pa.ListArray.from_arrays(at, pa.array(slot, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(value, pa.float32())),
                 pa.array(list(np.hstack([dense, _metadata(part)])), pa.list_(pa.float64()))],
                ["doc_id", "good", "slots", "values", "dense"])


def _texts(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    return id_and(docs, id_col, F.col(text_col).cast("string").alias("text"),
                  *[F.col(c).cast("double").alias(f"meta_{k}") for k, c in enumerate(metadata)])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", metadata: tuple[str, ...] = ("n_chars",),
                limit: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit the model on at most ``limit`` labelled documents.

    ``labels`` says by id whether a document is good (1) or not (0); other labels and
    rows without an id are left out. ``metadata`` names numeric columns of ``docs``.
    Without labelled documents every score is one half.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("good"))
              .groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = _texts(docs, id_col, text_col, metadata).join(F.broadcast(sample), "doc_id")
    rows = map_arrow(texts, _training_rows, """doc_id long, good double, slots array<int>, values array<float>,
                     dense array<double>""").toPandas().sort_values("doc_id")
    x = np.zeros((len(rows), SLOTS), np.float32)
    for i, (slot, value) in enumerate(zip(rows["slots"], rows["values"])):
        x[i, np.asarray(slot, int)] = value
    dense = np.array(rows["dense"].tolist(), float).reshape(len(rows), N_STRUCTURE + len(metadata))
    return FactorisationMachine.fit(x, dense, rows["good"].to_numpy(float))


def _scored(batches: Iterator[pa.RecordBatch], model: FactorisationMachine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            owner, slot, value, dense = features(part["text"])
            scores = model.scores(owner, slot, value, np.hstack([dense, _metadata(part)]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  metadata: tuple[str, ...] = ("n_chars",), threshold: float = THRESHOLD) -> DataFrame:
    """The quality of every document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1: good).

    A row per row with an id. Null texts are scored as empty, null metadata as 0.
    """
    scored = map_arrow(_texts(docs, id_col, text_col, metadata), partial(_scored, model=model),
                       "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
