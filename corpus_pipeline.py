"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, as a table written to the shared
folder. All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.llm.mixing import mix_sources
from sigfuse.llm.near_duplicates import drop_near_duplicates
from sigfuse.llm.packing import pack_documents
from sigfuse.llm.personal_data import redact_personal_data
from sigfuse.llm.tables import read_table, stored
from sigfuse.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them.

    A document that is taken twice comes twice. All copies are whole: the one in each
    source that reaches the target is kept if at least half its words lie below it.
    Copies keep the id. Texts without words and rows without an id go, as no mix takes them.
    """
    copies = F.expr("(2 * taken + size) DIV (2 * size)").alias("copies")
    taken = mix_sources(docs).where("taken > 0").select("doc_id", copies).where("copies > 0")
    return docs.join(taken, "doc_id").withColumn("copy", F.expr("explode(sequence(1L, copies))")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, remembered=50_000)  # other stages need the memory too


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
