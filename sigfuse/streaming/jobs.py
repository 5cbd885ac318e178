"""Live jobs over a stream of broker records.

The source is any streaming DataFrame with the broker record schema: Kafka
(from the earliest offsets) or a folder of record files. Each micro-batch is
run by the same code as a recorded table, starting from what the micro-batch
before it left: held readings and pairs, gates, and the last record of each
topic partition. A late record is processed when it arrives, never dropped.

What a micro-batch leaves is saved under the query's checkpoint folder after its
outputs are written. A micro-batch that failed is therefore run again from the same
start, and its files replace those of the failed try. Only stations with new records
are read into a micro-batch and saved after it; see ``streaming.state``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigfuse.functions.parsing import is_finite
from sigfuse.functions.time import utc_minute
from sigfuse.operators.buckets import ROWS_PER_BUCKET, single_plan
from sigfuse.operators.sequence import previous_max
from sigfuse.plans.delivery import (append_table, delivered, publish_files, table_rows,
                                    topic_messages, with_retries)
from sigfuse.plans.fusion import GLOBAL, KEYED, RESULT_COLUMNS, SignalFusion
from sigfuse.plans.record_checks import late_rows, unusable_records
from sigfuse.plans.resume import STATE_COLUMNS
from sigfuse.sources.topics import (ALL_TOPICS, POSITION, RECORD_SCHEMA, SIGNAL_TOPICS, STATUS_A, STATUS_B,
                                    VALUE_C, VALUE_D, distinct_records, utf8_text)
from sigfuse.streaming.state import HeldStates, SeenPositions

#: Milliseconds by which the readings of a topic may arrive late.
TOPIC_LATENESS_MS = {STATUS_A: 0, STATUS_B: 100, VALUE_C: 150, VALUE_D: 1000}

#: A sink takes the rows of a micro-batch and its number.
Sink = Callable[[DataFrame, int], None]


def read_record_files(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of broker records from parquet files, oldest file first.

    A micro-batch takes ``files_per_batch`` files (None: all that are there).
    """
    files = spark.readStream.schema(RECORD_SCHEMA)
    return (files.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else files).parquet(path)


def read_kafka(spark: SparkSession, servers: str, topics=ALL_TOPICS,
               max_offsets: int | None = None) -> DataFrame:
    """A stream of broker records from Kafka, from the earliest offsets."""
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics))
         .option("startingOffsets", "earliest"))
    if max_offsets:
        r = r.option("maxOffsetsPerTrigger", max_offsets)
    return r.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def with_declared_watermark(records: DataFrame) -> DataFrame:
    """Declare on the record timestamp how late each signal topic may be; the control topic has no bound.

    Each topic is a stream with its own watermark; together they have the least of
    them. No result depends on it.
    """
    topic = F.col("topic")
    out = records.where(~topic.isin(*TOPIC_LATENESS_MS))
    for name, ms in TOPIC_LATENESS_MS.items():
        out = out.unionByName(records.where(topic == name).withWatermark("timestamp", f"{ms} milliseconds"))
    return out


# -- micro-batches that continue one another -------------------------------------
def last_records(records: DataFrame) -> DataFrame:
    """Of each topic partition, the records with the greatest offset and the greatest time."""
    ends = records.groupBy("topic", "partition").agg(
        F.max(F.struct("offset", "timestamp")).alias("_far"),
        F.max(F.struct("timestamp", "offset")).alias("_late"))
    both = F.array(*[F.struct(F.col(f"{end}.offset"), F.col(f"{end}.timestamp"))
                     for end in ("_far", "_late")])
    return ends.select("topic", "partition", F.explode(both).alias("_r")).select(
        "topic", "partition", "_r.*")


def start_batches(records: DataFrame, checkpoint: str,
                  step: Callable[[DataFrame, int, DataFrame | None], None],
                  available_now: bool = True) -> StreamingQuery:
    """Start a query that calls ``step(new, batch_id, last)`` for each micro-batch.

    ``last`` holds the last records of each topic partition so far (None at first).
    Copies of a record follow it directly; those cut off from it by the border of
    a micro-batch are left out of ``new``.
    """
    folder = f"{checkpoint}/last-records"

    def body(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new, ends, last = kept, kept.select(*POSITION, "timestamp"), None
            if batch_id:
                last = batch.sparkSession.read.parquet(f"{folder}/slot={(batch_id - 1) % 2}")
                new = kept.join(last.select(*POSITION), list(POSITION), "left_anti")
                ends = ends.unionByName(last)
            step(new, batch_id, last)
            last_records(ends).write.mode("overwrite").parquet(f"{folder}/slot={batch_id % 2}")
        finally:
            kept.unpersist()

    query = records.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def start_job(records: DataFrame, checkpoint: str, deliver: Callable[[SignalFusion, int], None],
              mode: str = KEYED, available_now: bool = True) -> StreamingQuery:
    """Start the fusion job on a stream; ``deliver`` gets the job of each micro-batch."""
    saved = HeldStates(records.sparkSession, f"{checkpoint}/held-state")

    def step(new: DataFrame, batch_id: int, last: DataFrame | None) -> None:
        held = saved.for_batch(new, batch_id, mode) if batch_id else None
        small = new.count() <= ROWS_PER_BUCKET  # then no station has to be cut
        job = SignalFusion(new.sparkSession, new, mode, initial=held, plan=single_plan() if small else None,
                           pairs_only=True)
        try:
            deliver(job, batch_id)
            saved.save(job.held_state, batch_id)
        finally:
            job.unpersist()

    return start_batches(records, checkpoint, step, available_now)


def held_state_from_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a live job holds after its last micro-batch, as a snapshot to resume from."""
    return HeldStates(spark, f"{checkpoint}/held-state").latest().select(*STATE_COLUMNS)


def start_stage(records: DataFrame, out: str, checkpoint: str,
                stage: Callable[[SignalFusion], DataFrame], mode: str = KEYED) -> StreamingQuery:
    """Run one stage of the job live, such as its pairs or quads, into files."""
    return start_job(records, checkpoint, lambda job, n: write_batch(stage(job), out, n), mode)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch, replacing those of an earlier try."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# -- the whole live job ------------------------------------------------------------
def deliveries(out: str, publish: Sink | None = None, store: Sink | None = None
               ) -> Callable[[SignalFusion, int], None]:
    """Write what a micro-batch gives and hand its results to both sinks.

    ``publish`` takes the messages for the control topic and ``store`` the rows for
    the results table; by default both write files under ``out``. When either fails,
    both get the micro-batch again, so a failure may repeat results but loses none.
    """
    publish = publish or (lambda messages, n: publish_files(messages, f"{out}/topic", n))
    store = store or (lambda rows, n: append_table(rows.sparkSession, rows, f"{out}/table", n))

    def deliver(job: SignalFusion, batch_id: int) -> None:
        write_batch(job.results, f"{out}/results", batch_id)
        write_batch(job.quarantine, f"{out}/quarantine", batch_id)
        write_batch(job.null_values, f"{out}/null_values", batch_id)
        results = job.spark.read.parquet(f"{out}/results/batch_id={batch_id}")
        rows, not_finite = table_rows(results)
        write_batch(not_finite, f"{out}/not_finite", batch_id)

        def both() -> None:
            publish(topic_messages(results), batch_id)
            store(rows, batch_id)

        with_retries(both)

    return deliver


def start_fusion(records: DataFrame, out: str, checkpoint: str, mode: str = KEYED,
                 watermark: bool = False, available_now: bool = True,
                 publish: Sink | None = None, store: Sink | None = None) -> StreamingQuery:
    """Start the live job: pair, gate, parse and rule, delivering every micro-batch."""
    source = with_declared_watermark(records) if watermark else records
    return start_job(source, checkpoint, deliveries(out, publish, store), mode, available_now)


def read_results(spark: SparkSession, out: str, mode: str = KEYED) -> DataFrame:
    """Everything the live job has written to its results folder."""
    cols = RESULT_COLUMNS if mode != GLOBAL else RESULT_COLUMNS[1:]
    return spark.read.parquet(f"{out}/results").select(*cols)


def read_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """Each result that the sinks in ``out`` got, with the sink's name."""
    return delivered(spark, f"{out}/topic", f"{out}/table")


# -- running totals ----------------------------------------------------------------
TOTAL_COLUMNS = ["key", "results", "finite_results", "min_result", "max_result", "last_ts"]


def totals_of(results: DataFrame) -> DataFrame:
    """Per-key totals of a set of results."""
    fin = F.when(is_finite("result"), F.col("result"))
    return results.groupBy("key").agg(
        F.count(F.lit(1)).alias("results"), F.count(fin).alias("finite_results"),
        F.min(fin).alias("min_result"), F.max(fin).alias("max_result"),
        F.max("ts").alias("last_ts"))


def merge_totals(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two sets of per-key totals."""
    both = prior.select(*TOTAL_COLUMNS).unionByName(batch.select(*TOTAL_COLUMNS))
    return both.groupBy("key").agg(
        F.sum("results").alias("results"), F.sum("finite_results").alias("finite_results"),
        F.min("min_result").alias("min_result"), F.max("max_result").alias("max_result"),
        F.max("last_ts").alias("last_ts"))


def start_totals(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the live job with running per-key totals, one snapshot per micro-batch.

    A snapshot merges its micro-batch into the snapshot before it.
    """
    deliver = deliveries(out)

    def with_totals(job: SignalFusion, batch_id: int) -> None:
        deliver(job, batch_id)
        new = totals_of(job.spark.read.parquet(f"{out}/results/batch_id={batch_id}"))
        if batch_id:
            new = merge_totals(job.spark.read.parquet(f"{out}/totals/batch_id={batch_id - 1}"), new)
        write_batch(new, f"{out}/totals", batch_id)

    return start_job(records, checkpoint, with_totals)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest running-totals snapshot."""
    t = spark.read.parquet(f"{out}/totals")
    last = t.agg(F.max("batch_id")).first()[0]
    return t.where(F.col("batch_id") == last).select(*TOTAL_COLUMNS)


# -- record-level live jobs ----------------------------------------------------------
def start_distinct(records: DataFrame, out: str, checkpoint: str,
                   view: Callable[[DataFrame], DataFrame] = lambda new: new) -> StreamingQuery:
    """Write each record position once, however often and whenever it arrives.

    ``view`` makes the written rows of a micro-batch from its new records; it keeps
    their positions.
    """
    seen = SeenPositions(records.sparkSession, f"{checkpoint}/seen")

    def body(batch: DataFrame, batch_id: int) -> None:
        write_batch(view(seen.unseen(batch, batch_id)), out, batch_id)
        seen.add(batch.sparkSession.read.parquet(f"{out}/batch_id={batch_id}"), batch_id)

    return (records.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_quarantine(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Set aside null values and readings that never parse, as they arrive.

    Only positions of unusable records are remembered, to leave out their copies.
    """
    return start_distinct(unusable_records(records), out, checkpoint)


def start_ingest_stamps(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the signal log with the micro-batch processing time on the four signal topics."""
    return start_distinct(records.where(F.col("value").isNotNull()), out, checkpoint, ingest_stamped)


def ingest_stamped(records: DataFrame) -> DataFrame:
    """Decoded records with the present time on those of the four signal topics."""
    return records.select(utf8_text("key").alias("key"), F.col("timestamp").alias("ts"), "topic",
                          "partition", "offset", utf8_text("value").alias("payload"),
                          F.when(F.col("topic").isin(*SIGNAL_TOPICS), F.current_timestamp())
                          .alias("ingested_at"))


def start_late_report(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Report each record behind the greatest time of earlier offsets, when it arrives."""
    partition = ["topic", "partition"]

    def step(new: DataFrame, batch_id: int, last: DataFrame | None) -> None:
        seen = previous_max(distinct_records(new), partition, "offset", "timestamp",
                            "max_earlier_ts")
        if last is not None:
            before = last.groupBy(*partition).agg(F.max("timestamp").alias("_before"))
            seen = seen.join(before, partition, "left").withColumn(
                "max_earlier_ts", F.greatest("max_earlier_ts", "_before"))
        write_batch(late_rows(seen), out, batch_id)

    return start_batches(records, checkpoint, step)


def start_minute_counts(records: DataFrame, out: str, checkpoint: str,
                        lateness_ms: int = 30_000) -> StreamingQuery:
    """Count records per topic and minute; a minute closes ``lateness_ms`` after its end.

    Time is the greatest timestamp of earlier micro-batches. Records of a closed
    minute are counted apart, as late.
    """
    def step(new: DataFrame, batch_id: int, last: DataFrame | None) -> None:
        now = None if last is None else last.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        minute = utc_minute("timestamp")
        late = F.lit(False) if now is None else _closed(minute, F.lit(now), lateness_ms)
        counts = distinct_records(new).groupBy("topic", minute.alias("minute")).agg(
            F.count_if(~late).alias("records"), F.count_if(late).alias("late_records"),
            F.max(F.unix_micros("timestamp")).alias("newest"))
        write_batch(counts, out, batch_id)

    return start_batches(records, checkpoint, step)


def _closed(minute: F.Column, now: F.Column, lateness_ms: int) -> F.Column:
    return F.unix_micros(minute) + 60_000_000 + lateness_ms * 1000 <= now


def read_minute_counts(spark: SparkSession, out: str, lateness_ms: int = 30_000) -> DataFrame:
    """Counts per topic and minute so far, and whether the minute is closed."""
    counts = spark.read.parquet(out)
    now = F.lit(counts.agg(F.max("newest")).first()[0])
    return counts.groupBy("topic", "minute").agg(
        F.sum("records").alias("records"), F.sum("late_records").alias("late_records")).withColumn(
        "closed", _closed(F.col("minute"), now, lateness_ms))
