"""Document fingerprints from spot signatures.

A spot signature is a common word (the anchor) with the chain of content words that
follow it. Common words are spread through running prose but rare in headings,
lists and boilerplate, so the set of signatures describes what a text says. The
start of each line and sentence is an anchor too, so that texts without common
words are not left without signatures.

Fingerprints are compared by the Jaccard similarity of their sets. Sets of very
different length cannot be similar, so they are partitioned by length, and a set
is only compared with others of a length that allows the wanted similarity.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow
from sigfuse.llm.words import hash_words, mix, slices, text_bytes

#: Common words of English, German, French and Spanish after which signatures start.
ANCHORS = ("a an the is are was that this "
           "der die das ein eine ist war "
           "le la les un une est des "
           "el los las una es")
CHAIN_WORDS = 2

_LINE_START = b"\x01"  # stands for a word of its own, which no text can hold after cleaning
_clean = np.arange(256, dtype=np.uint8)
_clean[[c for c in range(128) if not chr(c).isalnum()]] = 32
_clean[list(b"\n.!?")] = 10


def _hashed(words: str | bytes) -> np.ndarray:
    return hash_words(*text_bytes(pa.array([words if isinstance(words, str) else words.decode()])))[0]


_ANCHOR_HASHES = np.sort(np.concatenate([_hashed(ANCHORS), _hashed(_LINE_START)]))


def signature_sets(texts: pa.Array, chain: int = CHAIN_WORDS) -> list[np.ndarray]:
    """The sorted distinct signatures of each text, as 32-bit hashes."""
    texts = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    none = pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(none, texts, pa.scalar("\n", pa.large_string()))
    raw, at = text_bytes(texts)
    clean = _clean[raw]
    # a word of its own marks the start of each line and sentence
    lines = np.flatnonzero(clean == 10)
    marked = np.insert(clean, lines + 1, 1)
    marked[np.flatnonzero(marked == 10)] = 32
    moved = at + np.searchsorted(lines, at)
    marked = np.insert(marked, np.flatnonzero(marked == 1) + 1, 32)
    moved = moved + np.searchsorted(lines, at)
    words, first = hash_words(marked, moved)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    anchor = np.isin(words, _ANCHOR_HASHES)
    content = np.append(np.flatnonzero(~anchor), len(words))
    following = np.searchsorted(content, np.arange(len(words)))  # the next content word from each place
    at_anchor = np.flatnonzero(anchor)
    values, alive = words[at_anchor], np.zeros(len(at_anchor), bool)
    for k in range(chain):
        place = content[np.minimum(following[at_anchor] + k, len(content) - 1)]
        there = place < len(words)
        there[there] = text[place[there]] == text[at_anchor[there]]
        values = mix(values + np.where(there, words[np.minimum(place, len(words) - 1)], np.uint64(k)))
        alive |= there
    values = (values >> np.uint64(32)).astype("<u4")[alive]
    ends = np.searchsorted(text[at_anchor[alive]], np.arange(len(texts) + 1))
    return [np.unique(values[s:e]) for s, e in zip(ends[:-1], ends[1:])]


def as_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: the sorted signatures in base 64."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets; 0 without comparing if their lengths rule out ``least``."""
    small, large = sorted((len(a), len(b)))
    if small < least * large:
        return 0.0
    if not large:
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            sets = signature_sets(batch["text"].slice(low, high - low))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), pa.array([x.view("<i4") for x in sets], pa.list_(pa.int32())),
                 pa.array([as_text(x) for x in sets], pa.string())], ["doc_id", "signatures", "fingerprint"])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every whole text: ``doc_id``, ``signatures`` and the same as text.

    Equal texts have equal fingerprints. Null texts and texts without content
    words have an empty one. Rows without an id take no part; other columns are
    not read.
    """
    docs = id_and(docs, id_col, F.col(text_col).cast("string").alias("text"))
    return map_arrow(docs, _fingerprints, "doc_id long, signatures array<int>, fingerprint string")


def find_similar(queries: DataFrame, fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents whose fingerprints are similar to those of the queries.

    Both tables come from :func:`fingerprint_documents`. Sets that are similar
    enough share one of their first signatures and lie in the same or a
    neighbouring partition of lengths; what the lengths allow is then compared
    in full. Returns ``query_id, doc_id, likeness`` without the query itself;
    empty fingerprints are similar to nothing.
    """
    size = F.size("signatures")
    first = F.expr(f"slice(signatures, 1, CAST(size(signatures) - ceil({least} * size(signatures)) + 1 AS INT))")
    length_class = F.floor(F.log(size.cast("double")) / -np.log(least))
    parts = lambda df, name, classes: df.where(size > 0).select(
        F.col("doc_id").alias(name), F.explode(classes).alias("class"), first.alias("first")).select(
        name, "class", F.explode("first").alias("signature"))
    near = F.sequence(length_class - 1, length_class + 1)
    pairs = (parts(queries, "query_id", near).join(parts(fingerprints, "doc_id", F.array(length_class)),
                                                   ["class", "signature"])
             .where("query_id <> doc_id").select("query_id", "doc_id").distinct())
    sets = lambda df, name: df.select(F.col("doc_id").alias(name), F.col("signatures").alias(f"of_{name}"))
    both = pairs.join(sets(queries, "query_id"), "query_id").join(sets(fingerprints, "doc_id"), "doc_id")
    a, b = F.size("of_query_id"), F.size("of_doc_id")
    shared = F.size(F.array_intersect("of_query_id", "of_doc_id"))
    return (both.where(F.least(a, b) >= least * F.greatest(a, b))
            .select("query_id", "doc_id", (shared / (a + b - shared)).alias("likeness")).where(F.col("likeness") >= least))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with an edited copy and with the next text of its run of rows."""
    last = None
    for batch in batches:
        rows = list(zip(batch["run"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                        batch["borrowed"].to_pylist()))
        rows = [last, *rows] if last else rows
        rows = [b for a, b in zip([None, *rows], rows) if a is None or (a[0], a[1], a[3]) != (b[0], b[1], b[3])]
        last = rows[-1] if rows else None
        found = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[3]]
        for k in range(0, len(found), 500):
            pairs = found[k:k + 500]
            texts, nexts = [a[2] for a, _ in pairs], [b[2] for _, b in pairs]
            edited = [x[:len(x) - len(x) // 2] + y[:len(x) // 2] for x, y in zip(texts, nexts)]
            own, changed, after = (signature_sets(pa.array(x, pa.string())) for x in (texts, edited, nexts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[1] for a, _ in pairs]), pa.array([len(x) for x in texts], pa.int64()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                 pa.array([as_text(x) for x in own]), pa.array([as_text(x) for x in changed]),
                 pa.array([likeness(x, y) for x, y in zip(own, changed)]),
                 pa.array([likeness(x, y) for x, y in zip(own, after)])],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each document changes when half of its text is replaced.

    The second half of a text is replaced by the beginning of the next document,
    by ascending id (after the last comes the first). Documents are dealt into
    ranges of ids, each ending with a copy of the first document of the next
    range, so the order over all documents needs no single task.

    Returns one row per document: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (the likeness to the edited and to the next text). Null texts are empty, rows
    without an id take no part, and of rows with one id one counts.
    """
    docs = id_and(docs, id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = 4 * ranges  # several to a partition, so that partitions are about equal
    bounds = sorted(set(docs.approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.1 / runs)))
    below = F.filter(F.array(*[F.lit(int(b)).cast("long") for b in bounds]), lambda b: b <= F.col("doc_id"))
    docs = docs.withColumn("run", F.size(below) if bounds else F.lit(0))
    firsts = sorted(docs.groupBy("run").agg(F.min("doc_id")).collect())  # one row per range
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    places = F.array(F.struct(F.col("run"), F.lit(False).alias("borrowed")))
    if before:
        copies = F.create_map(*[x for first, run in before.items()
                                for x in (F.lit(first).cast("long"), F.lit(run))])[F.col("doc_id")]
        places = F.when(copies.isNull(), places).otherwise(
            F.concat(places, F.array(F.struct(copies.alias("run"), F.lit(True).alias("borrowed")))))
    dealt = (docs.select("doc_id", "text", F.explode(places).alias("place"))
             .select("doc_id", "text", "place.*")
             .repartition(ranges, "run").sortWithinPartitions("run", "borrowed", "doc_id"))
    return map_arrow(dealt, _edited, """doc_id long, n_chars long, edited_sha256 string, fingerprint string,
                     edited_fingerprint string, near_edited double, near_next double""")
