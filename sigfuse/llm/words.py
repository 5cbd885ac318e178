"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. All of these are single bytes in UTF-8, so
words are found and hashed on the raw bytes of many texts at once, without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1_000_000

_is_separator = np.zeros(256, bool)
_is_separator[list(SEPARATORS)] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_byte_values = np.random.default_rng(20240501).integers(1, 2**63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Growing tables of the powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.bases, self.tables = (base, pow(base, -1, 2**64)), (np.zeros(0, np.uint64),) * 2

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = tuple(_powers(b, max(n, 1 << 16)) for b in self.bases)
        return self.tables[0][:n], self.tables[1][:n]


_byte_powers = _Powers(0xC2B2AE3D27D4EB4F)
_word_powers = {BASE: _Powers(BASE), SECOND_BASE: _Powers(SECOND_BASE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends.

    Null texts count as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes of text each, at least one row."""
    at = text_bytes(texts)[1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and the number of the first word of each text."""
    edge = np.concatenate([[True], _is_separator[raw], [True]])
    starts = edge[:-1] & ~edge[1:]
    ends = ~edge[:-1] & edge[1:]
    inner = at[(at > 0) & (at < len(raw))]
    touching = inner[~edge[inner] & ~edge[inner + 1]]  # a word ends and the next text's begins
    starts[touching] = True
    ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, at)


def hash_words(raw: np.ndarray, at: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the first word of each text (and the total)."""
    if lower:
        raw = _lower[raw]
    starts, ends, first = word_bounds(raw, at)
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # bounded slices of whole words, for very long texts
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + SLICE_BYTES, "right")))
        low = starts[done]
        part = raw[low:ends[upto - 1]]
        up, down = _byte_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values[part] * up[:-1], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(out), first


def hash_windows(words: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, across text borders too."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _word_powers[base](len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, repeats included, and where each text's begin.

    A text with fewer words than ``size`` has one shingle, its whole sequence; a
    text without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    source = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], n)
    out = np.zeros(begin[-1], np.uint64)
    windows = hash_windows(words, size)
    whole = np.repeat(counts >= size, n)
    out[whole] = windows[source[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for k in range(length):
                total = mix(total + words[first[short] + k] + np.uint64(length))
            out[begin[short]] = total
    return out, begin
