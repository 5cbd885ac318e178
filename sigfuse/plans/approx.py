"""One-pass approximate summaries: quantiles, distinct stations, heavy stations.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary, so
the work is partial-aggregated before the shuffle); ``ACCURACY`` bounds the
rank error to 1/ACCURACY of the group size. Distinct counts use HyperLogLog++
(``approx_count_distinct``) with a 1% relative standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.time import utc_hour
from sigfuse.functions.parsing import is_finite, parse_value
from sigfuse.plans.stages import fusion
from sigfuse.sources.tables import signal_records
from sigfuse.sources.topics import VALUE_C, VALUE_D, decode_signal_log, distinct_records, utf8_text

ACCURACY = 10_000
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01


def _quantiles(col: str, qs: list[float], names: list[str]) -> list[F.Column]:
    arr = F.percentile_approx(col, qs, ACCURACY)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def approx_result_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: approximate median, p90 and p99 of its finite results."""
    r = fusion(spark, folder).results.where(is_finite("result"))
    q = (r.groupBy("key")
         .agg(F.count(F.lit(1)).alias("results"),
              F.percentile_approx("result", [0.5, 0.9, 0.99], ACCURACY).alias("_q")))
    return q.select("key", "results", *[F.col("_q")[i].alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and value topic: approximate p01, median and p99 of finite readings."""
    log = decode_signal_log(signal_records(spark, folder).where(
        F.col("topic").isin(VALUE_C, VALUE_D)))
    v = log.withColumn("v", parse_value("payload")).where(is_finite("v"))
    q = (v.groupBy("key", "topic")
         .agg(F.count(F.lit(1)).alias("readings"),
              F.percentile_approx("v", [0.01, 0.5, 0.99], ACCURACY).alias("_q")))
    return q.select("key", "topic", "readings", *[F.col("_q")[i].alias(n)
                                                  for i, n in enumerate(["p01", "p50", "p99"])])


def approx_distinct_keys_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour: exact record count and estimated distinct stations."""
    d = distinct_records(signal_records(spark, folder))
    return (d.groupBy("topic", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct(utf8_text("key"), DISTINCT_RSD).alias("keys_estimate")))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stations holding at least one percent of all distinct records, with counts.

    Per-station counts are combined map-side, so only one partial count per
    station and task crosses the shuffle; the share is tested against one total.
    """
    d = distinct_records(signal_records(spark, folder))
    per_key = d.groupBy(utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("est_records"))
    total = d.count()
    return per_key.where(F.col("est_records") >= F.lit(total * HEAVY_SHARE))
