"""Reports over the fusion job: gates, losses, branches, ages and signal quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigfuse.functions.time import utc_hour
from sigfuse.functions.parsing import is_finite, parse_status, parse_value
from sigfuse.functions.rules import BRANCH_FALLBACK, BRANCH_NONE, BRANCH_RATIO, BRANCH_SUM
from sigfuse.operators.asof import latest_before
from sigfuse.operators.buckets import with_bucket
from sigfuse.plans.fusion import AB, SignalFusion
from sigfuse.plans.stages import control_commands, fusion
from sigfuse.sources.tables import signal_records
from sigfuse.sources.topics import ORDER, VALUE_C, VALUE_D, decode_signal_log


def _hour(col: str = "ts") -> F.Column:
    return utc_hour(col).alias("hour")


def gate_switches(commands: DataFrame) -> DataFrame:
    """The commands that change their key's gate, which is closed at first."""
    w = Window.partitionBy("key").orderBy("ts", "partition", "offset")
    before = F.coalesce(F.lag("is_open").over(w), F.lit(False))
    return commands.withColumn("_before", before).where(F.col("is_open") != F.col("_before")).drop("_before")


def open_intervals(commands: DataFrame) -> DataFrame:
    """Gate-open intervals per key from its commands (a start finding the gate
    closed opens one; the next close ends it)."""
    w = Window.partitionBy("key").orderBy("ts", "partition", "offset")
    c = gate_switches(commands).withColumn("closed_at", F.lead("ts").over(w))
    return c.where(F.col("is_open")).select(
        "key", F.col("partition").alias("open_partition"), F.col("offset").alias("open_offset"),
        F.col("ts").alias("opened_at"), "closed_at")


def gate_open_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, when its control gate was open."""
    return open_intervals(control_commands(signal_records(spark, folder)))


def gate_closed_quad_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: quads completed, passed by the keyed gate, and lost while closed."""
    q = fusion(spark, folder).quads_with_gate
    return (q.groupBy("key")
            .agg(F.count(F.lit(1)).alias("quads"), F.count_if("gate").alias("passed"))
            .withColumn("dropped", F.col("quads") - F.col("passed")))


def _branches(f: SignalFusion) -> DataFrame:
    from sigfuse.functions.rules import status_branch, status_result
    p = f.parsed
    return (p.withColumn("branch", F.when(F.col("parsed"),
                                          status_branch("statusA", "statusB", "valueD")))
            .withColumn("result", F.when(F.col("parsed"), status_result(
                "statusA", "statusB", "valueC", "valueD"))))


def result_branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: gated quads split into bad text, rule branches, true zeros, results."""
    b = _branches(fusion(spark, folder))
    br = F.col("branch")
    return (b.groupBy("key")
            .agg(F.count(F.lit(1)).alias("gated"),
                 F.count_if(~F.col("parsed")).alias("bad_text"),
                 F.count_if(br == BRANCH_SUM).alias("sum_branch"),
                 F.count_if(br == BRANCH_RATIO).alias("ratio_branch"),
                 F.count_if(br == BRANCH_FALLBACK).alias("fallback_branch"),
                 F.count_if(br == BRANCH_NONE).alias("none_branch"),
                 F.count_if((br != BRANCH_NONE) & (F.col("result") == 0.0)).alias("zero_results"),
                 F.count_if(F.col("parsed") & (F.col("result") != 0.0)).alias("results")))


def results_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and hour: result counts and the range and mean of finite results."""
    r = fusion(spark, folder).results
    fin = F.when(is_finite("result"), F.col("result"))
    return (r.groupBy("key", _hour())
            .agg(F.count(F.lit(1)).alias("results"),
                 F.count(fin).alias("finite"),
                 F.min(fin).alias("min_result"), F.max(fin).alias("max_result"),
                 F.avg(fin).alias("mean_result")))


def result_input_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per result: age of its oldest input reading when the quad completed."""
    r = fusion(spark, folder).ruled.where(F.col("result") != 0.0)
    age = F.floor((F.unix_micros("ts") - F.unix_micros("oldest_input_ts")) / 1000).cast("long")
    return r.select("key", "ts", "topic", "partition", "offset", "oldest_input_ts",
                    age.alias("age_ms"))


def value_signal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, value topic and hour: bad, non-finite and zero readings and the range."""
    log = decode_signal_log(signal_records(spark, folder).where(
        F.col("topic").isin(VALUE_C, VALUE_D)))
    v = log.withColumn("v", parse_value("payload"))
    fin = F.when(is_finite("v"), F.col("v"))
    return (v.groupBy("key", "topic", _hour())
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("v").isNull()).alias("bad"),
                 F.count_if(F.col("v").isNotNull() & ~is_finite("v")).alias("non_finite"),
                 F.count_if(F.col("v") == 0.0).alias("zeros"),
                 F.min(fin).alias("min_value"), F.max(fin).alias("max_value"),
                 F.avg(fin).alias("mean_value")))


def status_agreement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and hour: share of status pairs that select a rule branch."""
    r = fusion(spark, folder).reading_pairing.rows
    pairs = r.where(F.col("p1_emit") & (F.col("grp") == AB)).select(
        "key", "ts", parse_status(F.col("p1_left.text")).alias("a"),
        parse_status(F.col("p1_right.text")).alias("b"))
    match = ((F.col("a") == 1) & (F.col("b") == 1)) | ((F.col("a") == 0) & (F.col("b") == 0))
    return (pairs.groupBy("key", _hour())
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.coalesce(match, F.lit(False))).alias("matching"))
            .withColumn("match_share", F.col("matching") / F.col("pairs")))


def pairing_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and data topic: readings paired, overwritten, or still waiting."""
    r = fusion(spark, folder).reading_pairing.rows.where(F.col("grp").isNotNull())
    fate = F.col("p1_fate")
    return (r.groupBy("key", "topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(fate == "paired").alias("paired"),
                 F.count_if(fate == "replaced").alias("replaced"),
                 F.count_if(fate == "held").alias("held_at_end")))


def results_per_open_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and gate-open interval: quads passed and results produced.

    Each gated quad belongs to the interval opened by the latest opening start
    before it; that as-of lookup runs on the job's time buckets, so a busy
    station is not handled by a single task.
    """
    f = fusion(spark, folder)
    intervals = open_intervals(control_commands(f.records))
    opens = intervals.select(
        "key", F.col("opened_at").alias("ts"), F.lit("eventE").alias("topic"),
        F.col("open_partition").alias("partition"), F.col("open_offset").alias("offset"),
        F.struct("open_partition", "open_offset").alias("_open"),
        F.lit(None).cast("boolean").alias("_result"))
    quads = (_branches(f)
             .select("key", *ORDER, F.lit(None).cast("struct<open_partition:int,open_offset:bigint>")
                     .alias("_open"),
                     (F.col("parsed") & (F.col("result") != 0.0)).alias("_result")))
    both = opens.unionByName(quads).withColumn("_kn", F.col("key").isNull()).withColumn(
        "_k", F.coalesce("key", F.lit("")))
    both = with_bucket(spark, both, f.plan, keyed=True)
    tagged = latest_before(both, "_open", ["_k", "_kn"], "bucket", ORDER, "_interval")
    per = (tagged.where(F.col("_result").isNotNull())
           .groupBy(F.col("key").alias("_pkey"),
                    F.col("_interval.open_partition").alias("_pp"),
                    F.col("_interval.open_offset").alias("_po"))
           .agg(F.count(F.lit(1)).alias("quads"), F.count_if("_result").alias("results")))
    cond = [F.col("key").eqNullSafe(F.col("_pkey")), F.col("open_partition") == F.col("_pp"),
            F.col("open_offset") == F.col("_po")]
    out = intervals.join(per, on=cond, how="left")
    return out.select("key", "open_partition", "open_offset", "opened_at",
                      F.coalesce("quads", F.lit(0)).cast("long").alias("quads"),
                      F.coalesce("results", F.lit(0)).cast("long").alias("results"))
