"""Steps shared by the corpus operators: reading documents, cutting lineage, linking."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigfuse.session import scratch_path, ship_package

#: A word, as a pattern of the JVM's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and(docs: DataFrame, id_col: str, *columns: Column) -> DataFrame:
    """The id as ``doc_id`` (long) and the named columns; rows without an id take no part."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), *columns).where(
        F.col("doc_id").isNotNull())


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """Apply a function of this package to the Arrow batches of a table."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What follows starts from these files, also when executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: the smallest node reachable from each node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    is an aggregation and a join; the number of rounds grows with the logarithm
    of the longest chain. Returns ``node, component``, without lone nodes.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        edges = stored(small, "links")
