"""Where a job finds its tables: one parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigfuse.sources.topics import read_records


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def signal_records(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded broker records of the five topics."""
    return read_records(spark, table_path(folder, "signal_records"))


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Committed offsets of a stopped run (batch, topic, partition, next offset)."""
    return spark.read.parquet(table_path(folder, "offset_commits"))


def pairing_state(spark: SparkSession, folder: str) -> DataFrame:
    """Held items and gates of a stopped run, one row per key."""
    return spark.read.parquet(table_path(folder, "pairing_state"))


def stored_results(spark: SparkSession, folder: str) -> DataFrame:
    """The results table as written so far."""
    return spark.read.parquet(table_path(folder, "stored_results"))
