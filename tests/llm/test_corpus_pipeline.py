import os

from pyspark.sql import functions as F

import corpus_pipeline
from sigfuse.llm.mixing import mix_sources
from sigfuse.llm.tables import stored


def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stored(stage(spark, kept[-1], small), "stage"))
        assert kept[-1].columns == docs.columns
    counts = [x.count() for x in kept]
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert kept[3].where("text LIKE '%@%.example.com%'").count() == 0
    assert kept[4].select("doc_id", "text").subtract(kept[3].select("doc_id", "text")).count() == 0  # whole texts
    # Each source has its target, up to half of the one text that reaches it (and rounding to whole words).
    words = "regexp_count(text, '[^\\\\x20\\\\x09-\\\\x0D]+')"
    after = {r.source: r.n for r in kept[4].groupBy("source").agg(F.expr(f"sum({words})").alias("n")).collect()}
    taken = mix_sources(kept[3]).join(kept[3].select("doc_id", "source").distinct(), "doc_id")
    for r in taken.groupBy("source").agg(F.first("target").alias("target"), F.max(
            F.expr("if(size > 0 AND taken % size > 0, least(taken % size, size - taken % size), 0)")).alias("cut")).collect():
        assert abs(after.get(r.source, 0) - r.target) <= r.cut + 1
    pieces = corpus_pipeline.packed(spark, kept[4], small)
    assert pieces.where("start = 0").count() == kept[4].count()
