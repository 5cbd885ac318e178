"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.llm.mixing import mix_sources
from sigfuse.llm.near_duplicates import near_duplicate_groups
from sigfuse.llm.nearest import nearest_neighbours
from sigfuse.llm.packing import pack_documents
from sigfuse.llm.personal_data import KINDS, personal_data
from sigfuse.llm.quality import fit_quality, score_quality
from sigfuse.llm.repeats import remove_repeated_passages
from sigfuse.llm.secret_scan import SecretLedger
from sigfuse.llm.spot_signatures import fingerprint_edits
from sigfuse.llm.tables import read_table
from sigfuse.llm.toxicity import fit_toxicity, score_toxicity
from sigfuse.llm.warc import archive_round_trip


def _listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a chain fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, linked from 85 per cent of common shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word runs that earlier documents have."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return packed.withColumn("piece", F.col("piece").cast("int"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how far it follows an edit of half the text."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, folder: str, ledger_folder: str | None = None) -> DataFrame:
    """The secrets in every document: counts and positions of the basic kinds, and all positions.

    With a ``ledger_folder`` the ledger is kept there, and a later run that names it scans
    only new texts and rules. Without one, every text is scanned.
    """
    kinds = ("assign", "access", "hex")
    ledger = SecretLedger(spark, folder=ledger_folder)
    found = ledger.scan(read_table(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS LONG)").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(f"filter(spans, s -> s.kind IN {kinds})"), 256)
                        .alias("base_sha256"), _listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages, written as archives and read back."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights of 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, folder, "documents"), (5, 2, 1))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts and positions of fixed patterns, and all positions."""
    found = personal_data(read_table(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}' AND NOT s.learned)) AS LONG)").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("filter(spans, s -> NOT s.learned)"), 256)
                        .alias("base_sha256"), _listed("spans").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
