"""Secrets in every version of every document, scanned once per content.

A ledger records, by content address (the SHA-256 of a text), which rules have been
applied to a text in which version and what they found. A scan looks only at texts
whose address and rule versions are not in the ledger yet; findings are then joined
back to every document that holds the text. Copies and unchanged documents cost
nothing, and a new rule does not repeat the old ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow, stored
from sigfuse.llm.words import slices


@dataclass(frozen=True)
class Rule:
    """A pattern and what its matches must fulfil; others are dropped without a second try."""

    kind: str
    version: int
    pattern: re.Pattern
    hint: tuple[str, ...]  # a text with a match holds one of these
    keep: Callable[[re.Match], bool] = bool

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        if not self.hint or any(h in text for h in self.hint):
            yield from (m.span() for m in self.pattern.finditer(text) if self.keep(m))


def _long_value(match: re.Match) -> bool:
    return len(match[2]) >= 12


#: In the order in which spans with equal starts are listed.
RULES = (
    Rule("assign", 1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                 r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), (":", "="), _long_value),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]{14,}"), ("AKIA",)),
    Rule("hex", 1, re.compile(r"[0-9a-f]{16,}"), ()),
    Rule("private_key", 1, re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"), ("PRIVATE KEY",)),
    Rule("web_token", 2, re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), ("eyJ",)),
)

LEDGER = "blob string, kind string, version int, spans array<struct<start: long, end: long>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = {(r.kind, r.version): r for r in RULES}
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = (pa.string(), pa.string(), pa.int32(), pa.list_(span))
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            rows = []
            for blob, text, missing in zip(*(part[name].to_pylist() for name in ("blob", "text", "missing"))):
                for pair in missing:
                    found = rules[pair["kind"], pair["version"]].find(text)
                    rows.append((blob, pair["kind"], pair["version"], [{"start": s, "end": e} for s, e in found]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             ["blob", "kind", "version", "spans"])


class SecretLedger:
    """What has been scanned so far; each scan adds a table of its own.

    ``known`` are ledger tables of earlier scans, such as :attr:`tables` of another
    ledger; without them everything is new. A ledger with a ``folder`` is kept there, so
    that later runs go on from it.
    """

    def __init__(self, spark: SparkSession, known: list[DataFrame] | None = None, folder: str | None = None):
        self.spark, self.tables, self.folder = spark, list(known or []), folder
        if folder:
            spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)  # makes a missing folder
            self.tables.append(self._kept())

    def _kept(self) -> DataFrame:
        """The ledger in the folder; what a stopped run wrote twice counts once."""
        return self.spark.read.schema(LEDGER).parquet(self.folder).dropDuplicates(["blob", "kind", "version"])

    def _add(self, found: DataFrame) -> None:
        if self.folder:
            found.write.mode("append").parquet(self.folder)
            self.tables[-1] = self._kept()
        else:
            self.tables.append(stored(found, "ledger"))

    def entries(self) -> DataFrame:
        """One row per scanned text and rule version."""
        out = self.spark.createDataFrame([], LEDGER)
        for table in self.tables:
            out = out.union(table)
        return out

    def scan(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Scan the texts that are new to the ledger, and return the findings of all documents.

        Returns per row with an id ``doc_id``, ``blob`` and ``spans`` (``start``,
        ``place``, ``kind``, ``end``; sorted by start, then by the order of the
        rules). Positions count code points, ends are exclusive. Null texts count as empty.
        """
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        docs = id_and(docs, id_col, text.alias("text")).withColumn("blob", F.sha2("text", 256))
        rules = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in RULES])
        contents = docs.select("blob", "text").dropDuplicates(["blob"])
        missing = rules
        if self.tables:
            done = self.entries().groupBy("blob").agg(F.collect_list(F.struct("kind", "version")).alias("done"))
            contents = contents.join(done, "blob", "left")
            missing = F.when(F.col("done").isNull(), rules).otherwise(F.array_except(rules, "done"))
        new = contents.select("blob", "text", missing.alias("missing")).where(F.size("missing") > 0)
        self._add(map_arrow(new, _scan, LEDGER))

        place = F.create_map(*[F.lit(x) for k, r in enumerate(RULES) for x in (r.kind, k)])
        current = F.array_contains(rules, F.struct("kind", "version"))
        found = (self.entries().where(current & (F.size("spans") > 0))
                 .select("blob", "kind", F.explode("spans").alias("span"))
                 .groupBy("blob").agg(F.sort_array(F.collect_list(
                     F.struct("span.start", place[F.col("kind")].alias("place"), "kind", "span.end"))).alias("spans")))
        return docs.select("doc_id", "blob").join(found, "blob", "left").select(
            "doc_id", "blob", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
