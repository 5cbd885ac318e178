"""Toxic documents by a classifier chain.

The categories of toxicity are predicted one after the other. Each category has a
linear model over short letter sequences in the text and the probabilities of the
categories before it. While training, those probabilities come from models that
have not seen the document (out-of-fold), so that later models learn from inputs
as uncertain as those they meet in use.

The categories before toxicity itself are groups of the labelled toxic documents,
split by which telling sequences occur together; no list of words is needed.

The sequences (grams) are the most telling of the labelled documents, in whatever
language. Models are fitted in memory on a bounded number of labelled documents;
scoring runs where texts are read and reads them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow
from sigfuse.llm.words import slices, text_bytes

GRAM_BYTES = (5, 7)
#: Labelled documents that the models are fitted on at most, chosen by a hash of the id.
TRAINING_DOCUMENTS = 10_000
TRAINING_GRAMS = 256
FOLDS = 3
#: Probability from which a document counts as toxic.
THRESHOLD = 0.4

_letters = np.arange(256, dtype=np.uint8)
_letters[[c for c in range(128) if not chr(c).isalpha()]] = 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of five and of seven bytes inside words as numbers, and the text each belongs to.

    Texts are in lower case. Characters other than letters count as spaces; a
    run may begin or end with one, so that it can tell where a word starts or ends.
    """
    lower = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    raw, at = text_bytes(pc.binary_join_element_wise(none, lower, none, space))
    raw = _letters[raw].astype(np.uint64)
    space = raw == 32
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    found, owners = [], []
    for size in GRAM_BYTES:
        n = max(len(raw) - size + 1, 0)
        values = np.zeros(n, np.uint64)
        inside = owner[:n] == owner[len(owner) - n:]
        for k in range(size):
            values = (values << np.uint64(8)) | raw[k:k + n]
            if 0 < k < size - 1:
                inside &= ~space[k:k + n]
        found.append(values[inside].view(np.int64))
        owners.append(owner[:n][inside])
    return np.concatenate(found), np.concatenate(owners)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a batch each gram occurs."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            found, owner = grams(batch["text"].slice(low, high - low))
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            toxic = batch["toxic"].slice(low, high - low).to_numpy(zero_copy_only=False)[owner[new]]
            kinds, place = np.unique(found[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds), pa.array(np.bincount(place[toxic], minlength=len(kinds))),
                 pa.array(np.bincount(place[~toxic], minlength=len(kinds)))], ["gram", "toxic", "other"])


class Presence:
    """Which of the known grams occur in each text."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(self.known)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        found, owner = grams(texts)
        likely = self.maybe[self._slot(found)]
        found, owner = found[likely], owner[likely]
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        out = np.zeros((len(texts), len(self.known)), bool)
        if len(self.known):
            real = self.known[at] == found
            out[owner[real], at[real]] = True
        return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression (the last is the constant), by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    if not y.any():  # nothing to learn from: never
        w[-1] = -30
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def group_toxic(x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Two groups of the toxic rows of ``x`` (which grams occur in each document), by name.

    They are split along the direction in which the occurrence of grams varies most,
    so grams that occur together stay together. Every toxic row is in one group.
    """
    rows = x[toxic].astype(float)
    side = np.zeros(len(rows), bool)
    if rows.size:
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)
        rows -= rows.mean(0)
        direction = np.linalg.eigh(rows.T @ rows)[1][:, -1]
        side = rows @ (direction * np.sign(direction[np.abs(direction).argmax()])) > 0
    groups = {}
    for name, members in (("group_1", side), ("group_2", ~side)):
        groups[name] = np.zeros(len(x))
        groups[name][toxic] = members
    return groups


@dataclass
class ToxicityChain:
    """Fitted models, in the order in which they are applied."""

    categories: list[str]
    known: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, known: np.ndarray, x: np.ndarray, labels: dict[str, np.ndarray], folds: int = FOLDS) -> ToxicityChain:
        """Fit one model per category, the earlier categories entering by out-of-fold probabilities."""
        fold = np.arange(len(x)) % folds
        x = x.astype(float)
        weights = []
        for y in labels.values():
            weights.append(fit_logistic(x, y))
            unseen = np.zeros(len(x))
            for k in range(folds):
                unseen[fold == k] = predict(fit_logistic(x[fold != k], y[fold != k]), x[fold == k])
            x = np.column_stack([x, unseen])
        return cls(list(labels), known, weights)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category."""
        x = x.astype(float)
        for w in self.weights:
            x = np.column_stack([x, predict(w, x)])
        return x[:, len(self.known):]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> ToxicityChain:
    """Fit the chain on at most ``limit`` labelled documents.

    ``labels`` says by id whether a document is toxic (1) or not (0); rows with
    other labels or without an id are left out. The chain's first categories are
    the groups of :func:`group_toxic`; it ends with toxicity as a whole. Without labelled documents nothing is toxic.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).cast("long").alias("doc_id"), (F.col(label_col) == 1).alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = id_and(docs, id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    counted = (map_arrow(texts, _count_grams, "gram long, toxic long, other long").groupBy("gram")
               .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    totals = sample.agg(F.sum(F.col("toxic").cast("long")), F.count("*")).first()
    n_toxic, n_other = totals[0] or 0, totals[1] - (totals[0] or 0)
    # Grams of toxic documents first, by how sure the difference is.
    rate = F.col("toxic") / max(n_toxic, 1) - F.col("other") / max(n_other, 1)
    spread = F.sqrt((F.col("toxic") + F.col("other") + 1) / (totals[1] + 1))
    best = counted.where("toxic >= 3").orderBy((rate / spread).desc(), "gram").limit(TRAINING_GRAMS)
    known = np.sort(np.array([r.gram for r in best.select("gram").collect()], np.int64))
    rows = map_arrow(texts.select("doc_id", "text", "toxic"),
                     partial(_training_rows, known=known), "doc_id long, toxic boolean, present array<int>"
                     ).toPandas().sort_values("doc_id")
    x = np.zeros((len(rows), len(known)), bool)
    for i, present in enumerate(rows["present"]):
        x[i, np.asarray(present, int)] = True
    toxic = rows["toxic"].to_numpy(bool)
    return ToxicityChain.fit(known, x, group_toxic(x, toxic) | {"toxic": toxic.astype(float)})


def _training_rows(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    presence = Presence(known)
    for batch in batches:
        for low, high in slices(batch["text"]):
            found = [np.flatnonzero(x).astype(np.int32) for x in presence(batch["text"].slice(low, high - low))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), batch["toxic"].slice(low, high - low),
                 pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "present"])


def _scored(batches: Iterator[pa.RecordBatch], chain: ToxicityChain, text: str, only_below: float | None
            ) -> Iterator[pa.RecordBatch]:
    presence = Presence(chain.known)
    for batch in batches:
        for low, high in slices(batch[text]):
            part = batch.slice(low, high - low)
            found = chain.probabilities(presence(part[text]))
            if only_below is not None:
                yield part.filter(pa.array(found[:, -1] < only_below))
            else:
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x) for x in found.T)],
                                                 ["doc_id", *chain.categories])


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """The probability of each category and whether the document counts as toxic.

    Returns a row per row with an id: ``doc_id``, ``is_toxic`` and one
    ``p_<category>`` column per category. Null texts are scored as empty.
    """
    docs = id_and(docs, id_col, F.col(text_col).cast("string").alias("text"))
    scored = map_arrow(docs, partial(_scored, chain=chain, text="text", only_below=None),
                       ", ".join(["doc_id long", *(f"{c} double" for c in chain.categories)]))
    return scored.select("doc_id", (F.col(chain.categories[-1]) >= threshold).alias("is_toxic"),
                         *(F.col(c).alias(f"p_{c}") for c in chain.categories))


def drop_toxic(docs: DataFrame, chain: ToxicityChain, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text is not toxic, with all their columns."""
    return map_arrow(docs, partial(_scored, chain=chain, text=text_col, only_below=threshold), docs.schema)
