"""Packing tokenised documents into training sequences by vector best fit.

A sequence (a bin) has three capacities: tokens, number of documents, and
attention cost (the sum of the squared lengths). Documents are placed longest
first. Among the open sequences that can take a document under every capacity,
the one is chosen whose residual capacities suit it best: by the largest weighted
dot product of demand and residual, or by the smallest weighted norm of what
would be left.

Texts are tokenised where they are read; only lengths and digests are exchanged.
Documents are spread evenly over groups that each fill thousands of sequences, so
packing them apart costs at most one half-empty sequence in a group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow, stored
from sigfuse.llm.words import slices

#: Words whose ids a worker remembers at most; then it starts anew. Results do not depend on it.
REMEMBERED_WORDS = 600_000
#: Tokens that are packed together in one task.
GROUP_TOKENS = 16_000_000
#: Pieces that are packed together at most, about; only very short ones reach it.
GROUP_PIECES = 500_000

#: Characters at which Python splits a string but a tokenizer's white space does not.
_ODD_SPACES = "\x1c\x1d\x1e\x1f"
_PUNCTUATION = ".,;:!?$%&*#|"


class WordTokenizer:
    """Token ids of texts from a tokenizer that never joins words across white space.

    Each word is encoded once and remembered, so a text costs one lookup a word.
    The tokenizer must lower its input, part letters from punctuation and mark
    the last token of a word: then a word of letters only is encoded in lower
    case, apart from the punctuation behind it, and many words in one call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        for k in range(0, len(words), 10_000):
            for found in self.tokenizer.encode_batch_fast(words[k:k + 10_000], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        for k in range(0, len(words), 10_000):
            some = words[k:k + 10_000]
            found, = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(some):
                yield from (data[s:e] for s, e in zip([0, *ends], ends))
            else:  # the tokenizer parts some word in a way of its own
                yield from self._encode(some)

    def _learn(self, words: set[str]) -> None:
        letters, others, joined = {}, set(), {}
        for word in words:
            if word.isalpha():
                body = word
            else:
                body = word.rstrip(_PUNCTUATION)
            low = body.lower()
            # Some letters become a letter and a mark. How a capital sigma is lowered depends on its place.
            if body.isalpha() and (low.isascii() or normalize("NFC", low).isalpha() and "\u03a3" not in body):
                letters[low] = None
                if low != word:
                    joined[word] = low
            else:
                others.add(word)
        tails = [word[len(low):] for word, low in joined.items()]
        others.update(tails)
        known = self.known
        for kind, encode in ((letters, self._encode_letters), (others, self._encode)):
            new = [w for w in kind if w not in known]
            known.update(zip(new, encode(new), strict=True))
        for (word, low), tail in zip(joined.items(), tails):
            known[word] = known[low] + known[tail]

    def __call__(self, texts: list[str], remembered: int = REMEMBERED_WORDS) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        plain = [t.lower() if t.isascii() and "<|" not in t else t for t in texts]  # "<|" starts special tokens
        a, b, c, d = _ODD_SPACES
        split = [[t] if a in t or b in t or c in t or d in t else t.split() for t in plain]
        if len(self.known) > remembered:
            self.known.clear()
        self._learn(set().union(*split).difference(self.known))
        known = self.known
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end: bytes, limit: int,
            remembered: int) -> Iterator[pa.RecordBatch]:
    tokenize = _tokenizer(path)
    for batch in batches:
        for low, high in slices(batch["text"]):
            rows = []
            for doc, ids in zip(batch["doc_id"].slice(low, high - low).to_pylist(),
                                tokenize(batch["text"].slice(low, high - low).to_pylist(), remembered)):
                ids += end
                rows += [(doc, k, k * limit, len(cut := ids[4 * k * limit:4 * (k + 1) * limit]) // 4,
                          zlib.crc32(cut)) for k in range(-(-len(ids) // (4 * limit)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], by: str = "dot",
             weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for items sorted longest first.

    ``capacity``: tokens, documents and attention cost of a bin. An item that
    exceeds a capacity alone gets a bin of its own.
    """
    full = np.array(capacity, float)
    scale = np.array(weights) / full**2
    left = np.empty((64, 3))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = np.empty(64, np.int64)
    n_open = n_bins = 0
    least = float(lengths[-1]) if len(lengths) else 0.0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        room = left[:n_open]
        fits = np.flatnonzero((room[:, 0] >= need[0]) & (room[:, 1] >= need[1]) & (room[:, 2] >= need[2]))
        if len(fits):
            if by == "dot":  # a tight bin counts more than a roomy one
                score = (full - room[fits]) @ (scale * need)
            else:
                score = -((room[fits] - need) ** 2 @ scale)
            at = fits[np.argmax(score)]
        else:
            if n_open == len(left):
                left, number = np.concatenate([left, left]), np.concatenate([number, number])
            at, left[n_open], number[n_open] = n_open, full, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = number[at], full[0] - left[at, 0]
        left[at] -= need
        if left[at, 0] < least or left[at, 1] < 1 or left[at, 2] < least**2:  # nothing more fits
            n_open -= 1
            left[at], number[at] = left[n_open], number[n_open]
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = 4096, documents: int | None = None, attention: int | None = None,
                   end_id: int = 1, by: str = "dot",
                   remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``tokens`` tokens.

    ``tokenizer`` is the path of a word-level BPE file that every executor can
    read. Each document ends with ``end_id``. Only documents longer than a
    sequence are cut, into pieces of full length and a rest. ``documents`` and
    ``attention`` bound the pieces in a sequence and the sum of their squared
    lengths (None: no bound beyond that of the tokens). Workers keep up to
    ``remembered`` words between tasks; fewer take less memory and more time.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null and empty texts are a single ``end_id``; rows without an id
    take no part; repeated rows are packed as often as they occur.
    """
    docs = id_and(docs, id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    names = "doc_id long, piece long, start long, length long, ids_crc32 long"
    end = np.array([end_id], "<u4").tobytes()
    pieces = stored(map_arrow(docs, partial(_pieces, path=tokenizer, end=end, limit=tokens,
                                            remembered=remembered), names), "pieces")
    total, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(-(-total // GROUP_TOKENS), -(-count // GROUP_PIECES), 1)
    capacity = (tokens, documents or tokens, attention or tokens**2)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, group["offset"] = best_fit(group["length"].to_numpy(), capacity, by)
        group["sequence_id"] = (group["part"].to_numpy() << 32) + bins
        return group.drop(columns="part")

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("part").applyInPandas(pack, names + ", sequence_id long, offset long"))
