"""Resuming and chaining runs: restart from a snapshot, hourly increments, feedback.

A run's state is small per key: the held reading of each pairing, the held
pair and the gate. ``SignalFusion`` accepts that state as its starting point
(held items are placed before every record of their key), so a resumed or
incremental run gives the same rows as one run over everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.time import utc_hour
from sigfuse.functions.rules import command_flag, result_text
from sigfuse.operators.buckets import ROWS_PER_BUCKET, plan_buckets, single_plan
from sigfuse.plans.fusion import (BROADCAST, KEYED, RESULT_COLUMNS, InitialState, SignalFusion,
                                  typed_quads, with_rule)
from sigfuse.plans.outputs import write_fusion, write_tables
from sigfuse.plans.record_checks import resume_offsets
from sigfuse.session import scratch_path
from sigfuse.sources.tables import offset_commits, pairing_state, signal_records
from sigfuse.sources.topics import CONTROL, ORDER, SIGNAL_TOPICS, decode_records

STATE_COLUMNS = ["key", "held_a", "held_b", "held_c", "held_d", "held_ab", "held_cd",
                 "gate_open"]


def records_after_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records at or above the resume offset of their topic partition.

    The resume table has one row per committed topic partition; partitions
    without a commit are read from their first record.
    """
    resume = resume_offsets(commits).select(
        "topic", "partition", F.col("resume_offset").alias("_resume"))
    joined = records.join(resume, on=["topic", "partition"], how="left")
    return (joined.where(F.col("_resume").isNull() | (F.col("offset") >= F.col("_resume")))
            .drop("_resume"))


def resume_run(spark: SparkSession, records: DataFrame, commits: DataFrame,
               state: DataFrame, mode: str = KEYED) -> SignalFusion:
    """The fusion job resumed from committed offsets and a held-state snapshot."""
    snapshot = state.dropDuplicates(["key"]).select(*STATE_COLUMNS)
    return SignalFusion(spark, records_after_commits(records, commits), mode=mode,
                        initial=InitialState(snapshot), pairs_only=True)


def fuse_signals_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Results of the records a stopped run had not yet processed, from its state."""
    return restart_and_save(spark, signal_records(spark, folder), offset_commits(spark, folder),
                            pairing_state(spark, folder))["results"]


def restart_and_save(spark: SparkSession, records: DataFrame, commits: DataFrame,
                     state: DataFrame) -> dict[str, DataFrame]:
    """Resume a stopped run and save all that the next restart needs.

    Writes ``results``, ``quarantine``, ``null_values``, the new held ``state`` of
    every station with state or records, and the new ``offsets`` (with the columns
    of a commit table) of every topic partition.
    """
    run = resume_run(spark, records, commits, state)
    offsets = (records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
               .join(resume_offsets(commits), ["topic", "partition"], "full")
               .select((F.coalesce("committed_batch", F.lit(-1)) + 1).cast("long").alias("batch_id"),
                       "topic", "partition", F.greatest("_end", "resume_offset").alias("next_offset"),
                       F.current_timestamp().alias("committed_at")))
    return write_fusion(run, "restart", state=run.held_state, offsets=offsets)


def restart_next_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state from which a resumed run can be stopped and resumed again."""
    return restart_and_save(spark, signal_records(spark, folder), offset_commits(spark, folder),
                            pairing_state(spark, folder))["state"]


def run_increments(spark: SparkSession, records: DataFrame, out_path: str,
                   state_path: str) -> None:
    """Run the keyed job hour by hour, carrying held items and gates forward.

    Each hour's results are written to ``out_path/hour=...`` (a rerun replaces
    that hour) and its end state to ``state_path/hour=...``, which the next
    hour starts from. The written state also cuts the lineage between hours. Records are
    dealt to hours once, and stations are cut only in hours that hold too much of one.
    """
    hour = F.unix_micros(utc_hour("timestamp")).alias("hour")
    longest = records.groupBy(hour, "key").agg(F.count(F.lit(1)).alias("n")).groupBy("hour").agg(F.max("n"))
    hours = sorted(map(tuple, longest.collect()))
    dealt = scratch_path(spark, "hours")
    spread = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(spark.sparkContext.defaultParallelism))
    (records.withColumn("hour", hour).repartition("hour", spread)
     .write.partitionBy("hour").parquet(dealt))
    prior = None
    for h, most in hours:
        part = spark.read.schema(records.schema).parquet(f"{dealt}/hour={h}")
        initial = None if prior is None else InitialState(spark.read.schema(state_schema).parquet(prior))
        plan = single_plan() if most <= ROWS_PER_BUCKET else plan_buckets(decode_records(part))
        run = SignalFusion(spark, part, mode=KEYED, plan=plan, initial=initial, pairs_only=True)
        run.results.write.mode("overwrite").parquet(f"{out_path}/hour={h}")
        prior = f"{state_path}/hour={h}"
        state_schema = run.held_state.schema
        run.held_state.write.mode("overwrite").parquet(prior)
        run.unpersist()


def fuse_signals_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed job as a chain of hourly increments; equals one run over everything."""
    out_path = scratch_path(spark, "increments")
    state_path = scratch_path(spark, "increment-state")
    run_increments(spark, signal_records(spark, folder), out_path, state_path)
    return spark.read.parquet(out_path).select(*RESULT_COLUMNS)


_TOPIC_INDEX = {t: i for i, t in enumerate(SIGNAL_TOPICS)}


def echo_records(results: DataFrame, message: Callable[[str], Column] = result_text) -> DataFrame:
    """Each result as an unkeyed control record at the time of its completing record.

    The echo's partition (negative, so it never meets a real one) encodes the
    completing record's partition and topic, and its offset is that record's
    offset, so every echo has its own position.
    """
    topic_index = F.lit(None).cast("int")
    for t, i in _TOPIC_INDEX.items():
        topic_index = F.when(F.col("topic") == t, F.lit(i)).otherwise(topic_index)
    return results.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(message("result"), "UTF-8").alias("value"),
        F.lit(CONTROL).alias("topic"),
        (F.lit(-1) - (F.col("partition") * len(SIGNAL_TOPICS) + topic_index)).alias("partition"),
        F.col("offset").alias("offset"),
        F.col("ts").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def feedback_loop(spark: SparkSession, records: DataFrame,
                  message: Callable[[str], Column] = result_text) -> DataFrame:
    """Publish results to the control topic and read them back until they stay the same.

    Echoes carry no readings, so they can only switch the gate: quads and their results
    are computed once, and each round looks them up in the gate that the commands among
    the last echoes give. Without new commands the results are settled. ``message`` makes
    an echo's text from a result; texts that close the gate before their own result may
    never settle.
    """
    job = SignalFusion(spark, records, mode=BROADCAST, pairs_only=True)
    try:
        results = with_rule(typed_quads(job.quads, ["key", *ORDER])).where(F.col("result") != 0.0)
        kept = write_tables(spark, "feedback", results=results.select(*RESULT_COLUMNS), commands=job.commands)
    finally:
        job.unpersist()
    heard = kept["commands"].limit(0)
    while True:
        gated = job.shared_gate(kept["results"], kept["commands"].unionByName(heard))
        current = write_tables(spark, "feedback-round", results=gated.where("gate").select(*RESULT_COLUMNS))["results"]
        said = decode_records(echo_records(current, message)).withColumn("cmd", command_flag("payload"))
        said = said.where(F.col("cmd").isNotNull()).select(*ORDER, "cmd")
        if said.exceptAll(heard).isEmpty() and heard.exceptAll(said).isEmpty():
            return current
        heard = said


def results_feedback_loop(spark: SparkSession, folder: str) -> DataFrame:
    """The echo loop: results written to the control topic and read back until stable."""
    return feedback_loop(spark, signal_records(spark, folder))


def snapshot_differences(spark: SparkSession, records: DataFrame,
                         cut_quantile: float = 0.5) -> DataFrame:
    """Results that differ between one run and a run resumed from a snapshot.

    The records are cut at a time (``cut_quantile`` of their timestamps); the
    held state after the first part is the snapshot, and the second part is
    resumed from it. Result rows at or after the cut that only one of the two
    runs produced are listed with ``source`` ``resumed`` or ``single``; an
    empty answer means the snapshot carries everything a restart needs.
    """
    cut = records.select(F.percentile_approx(F.unix_micros("timestamp"), cut_quantile)).first()[0]
    early = records.where(F.unix_micros("timestamp") < F.lit(cut))
    late = records.where(F.unix_micros("timestamp") >= F.lit(cut))
    snapshot = SignalFusion(spark, early, pairs_only=True).held_state
    resumed = SignalFusion(spark, late, initial=InitialState(snapshot), pairs_only=True).results
    single = SignalFusion(spark, records, persist=False).results.where(F.unix_micros("ts") >= F.lit(cut))
    return (resumed.exceptAll(single).withColumn("source", F.lit("resumed"))
            .unionByName(single.exceptAll(resumed).withColumn("source", F.lit("single")))
            .select("source", *RESULT_COLUMNS))


def restart_equals_single_run(spark: SparkSession, folder: str) -> DataFrame:
    """Law check of the held-state snapshot: resumed results against one run."""
    return snapshot_differences(spark, signal_records(spark, folder))
