"""Delivering results: control-topic messages, the results table and files.

Every result is published as keyless text on the job's own control topic, and
the finite ones are inserted into a results table in batches of 10.
Here each sink is a Spark writer:

* topic messages go to Kafka (``format("kafka")``) or, for replay and
  testing, to a parquet folder with the same columns;
* results-table rows go to a JDBC table with ``batchsize`` and
  ``numPartitions`` (the connection limit), or to a parquet table;
* both are written per batch, the batch is kept for the second write and a
  failure of either fails (and so retries) the batch as a whole.

File sinks write each batch into its own ``batch_id`` folder with overwrite,
so a retried or replayed batch replaces rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.time import utc_hour, utc_instant
from sigfuse.functions.rules import result_text
from sigfuse.plans.fusion import RESULT_COLUMNS, SignalFusion
from sigfuse.plans.outputs import write_fusion, write_tables
from sigfuse.plans.results_table import ORIGIN, PartTable, append_table, read_table, stored_rows, table_rows
from sigfuse.plans.stages import fusion
from sigfuse.session import scratch_path
from sigfuse.sources.tables import signal_records
from sigfuse.sources.topics import CONTROL

JDBC_BATCH_SIZE = 10
JDBC_MAX_CONNECTIONS = 10


# -- messages ---------------------------------------------------------------
def topic_messages(results: DataFrame, topic: str = CONTROL) -> DataFrame:
    """Kafka-shaped keyless messages, one per result, with the origin in a header."""
    origin = F.concat_ws(":", "topic", "partition", "offset")
    return results.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(result_text("result"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(F.struct(F.lit("origin").alias("key"),
                         F.encode(origin, "UTF-8").alias("value"))).alias("headers"))


def publish_kafka(messages: DataFrame, servers: str) -> None:
    """Publish messages to Kafka (each row names its topic)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .save())


def publish_files(messages: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of messages to ``path/batch_id=N``, replacing a previous try."""
    messages.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages from a file sink as text, with their origin header split out."""
    m = spark.read.parquet(path)
    origin = F.split(F.decode(F.col("headers")[0]["value"], "UTF-8"), ":")
    return m.select("topic", F.decode("value", "UTF-8").alias("value"),
                    origin[0].alias("origin_topic"),
                    origin[1].cast("int").alias("origin_partition"),
                    origin[2].cast("long").alias("origin_offset"))


# -- results table ------------------------------------------------------------
def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = JDBC_BATCH_SIZE,
                max_connections: int = JDBC_MAX_CONNECTIONS) -> None:
    """Append rows to a JDBC table in batches over a bounded number of connections.

    The database assigns ``id`` and ``processed_at``. Spark flushes the last
    partial batch of each connection and fails the job on a failed insert.
    """
    rows = rows.select("valueC", "valueD", "statusA", "statusB", "result")
    (rows.write.mode("append")
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(max_connections))
     .jdbc(url, table, properties=properties or {}))


# -- both sinks ---------------------------------------------------------------
def deliver_batch(spark: SparkSession, results: DataFrame, batch_id: int, topic_path: str,
                  table_path: str, quarantine_path: str) -> None:
    """Write one batch of results to the topic sink and the table sink.

    The batch is kept while both writes run; an error in either propagates,
    so the caller (a ``foreachBatch`` or a batch job) retries the whole batch.
    """
    kept = results.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_files(topic_messages(kept), topic_path, batch_id)
        rows, bad = table_rows(kept)
        append_table(spark, rows, table_path, batch_id)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={int(batch_id)}")
    finally:
        kept.unpersist()


def with_retries(deliver: Callable[[], None], tries: int = 3) -> None:
    """Repeat a delivery that fails; its sinks replace what an earlier try wrote."""
    for left in reversed(range(tries)):
        try:
            return deliver()
        except Exception:
            if not left:
                raise


def delivered(spark: SparkSession, topic_path: str, table_path: str) -> DataFrame:
    """Every delivery found in the two file sinks, by the record that completed the result."""
    sent = read_published(spark, topic_path).select(
        F.lit("eventE").alias("sink"), F.col("origin_topic").alias("topic"),
        F.col("origin_partition").alias("partition"), F.col("origin_offset").alias("offset"),
        F.col("value").cast("double").alias("result"))
    stored = stored_rows(spark, table_path).select(
        F.lit("results_table").alias("sink"), F.col("origin_topic").alias("topic"),
        F.col("origin_partition").alias("partition"), F.col("origin_offset").alias("offset"),
        "result")
    return sent.unionByName(stored)


# -- jobs -----------------------------------------------------------------------
def results_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each keyed result as keyless text on the control topic; read back."""
    path = scratch_path(spark, "published")
    publish_files(topic_messages(fusion(spark, folder).results), path, 0)
    return read_published(spark, path).select("topic", "value")


def results_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Store each finite keyed result as a results-table row; read the table back."""
    path = scratch_path(spark, "results-table")
    rows, bad = table_rows(write_fusion(fusion(spark, folder))["results"])
    append_table(spark, rows, path, 0)
    write_tables(spark, "non-finite-results", quarantine=bad)
    return read_table(spark, path)


def results_dual_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver keyed results to both sinks as one batch; list every delivery read back."""
    topic_path = scratch_path(spark, "dual-topic")
    table_path = scratch_path(spark, "dual-table")
    quarantine_path = scratch_path(spark, "dual-quarantine")
    results = write_fusion(fusion(spark, folder))["results"]
    with_retries(lambda: deliver_batch(spark, results, 0, topic_path, table_path, quarantine_path))
    return delivered(spark, topic_path, table_path)


#: Files that the results of an hour are dealt to, at most.
FILES_PER_HOUR = 8


def replace_hours(results: DataFrame, records: DataFrame, path: str) -> None:
    """Write results into one folder per hour, replacing every hour that has ``records``.

    Each of those hours also gets one row without a position, so that an hour whose
    rerun has no results loses its old ones.
    """
    hours = records.select(utc_hour("timestamp").alias("batch")).distinct()
    rows = results.withColumn("batch", utc_hour("ts")).unionByName(hours, allowMissingColumns=True)
    # an hour goes to a few tasks, so that it gets few files
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(FILES_PER_HOUR))
    (rows.repartition("batch", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The results in a folder split by hour, with ``batch``, the start of the hour."""
    return spark.read.parquet(path).where(F.col("topic").isNotNull()).select(
        *RESULT_COLUMNS, F.col("batch").cast("timestamp").alias("batch"))


def results_replay_overwrite(spark: SparkSession, folder: str, replays: int = 2) -> DataFrame:
    """Write results split by hour, twice (a replay); the folder holds each once."""
    path = scratch_path(spark, "results-by-batch")
    for _ in range(replays):
        job = fusion(spark, folder)
        replace_hours(job.results, job.records, path)
        job.unpersist()
    return read_hours(spark, path)


# -- upsert by origin ---------------------------------------------------------
RESULT_SCHEMA = """key string, ts timestamp, topic string, partition int, offset long, statusA int, statusB int,
                   valueC double, valueD double, result double"""


def merge_by_origin(table: PartTable, results: DataFrame) -> None:
    """Merge results into a table keyed by origin: replace or insert, never delete.

    The table is split by hour; only the hours of the new results are written again.
    """
    new = results.withColumn("part", F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("string"))
    hours = new.select("part").distinct()
    kept = table.read(hours).join(new.select(*ORIGIN), ORIGIN, "left_anti")
    table.replace(kept.unionByName(new), hours)


def results_upsert_by_origin(spark: SparkSession, folder: str,
                             first_cutoff: str = "2026-11-02 15:00:00") -> DataFrame:
    """Merge results of an early run, then of a full run, into a table keyed by origin."""
    table = PartTable(spark, scratch_path(spark, "results-by-origin"), RESULT_SCHEMA)
    records = signal_records(spark, folder)
    for part in (records.where(F.col("timestamp") < utc_instant(first_cutoff)), records):
        merge_by_origin(table, write_fusion(SignalFusion(spark, part, persist=False))["results"])
    return table.read().select(*RESULT_COLUMNS)
