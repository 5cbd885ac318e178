"""Checks and repairs of the stored results table.

Replays re-insert whole stretches and failed flushes resend buffered rows, so
the table holds repeated results under new ids. A result is identified by its
five value columns; Spark's grouping and join keys treat NaN as equal to NaN
and -0.0 as equal to 0.0, which is the intended equality here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.parsing import is_finite
from sigfuse.functions.rules import status_result
from sigfuse.operators.sequence import running_count
from sigfuse.plans.outputs import write_tables
from sigfuse.plans.stages import fusion
from sigfuse.sources.tables import stored_results

TUPLE = ["valueC", "valueD", "statusA", "statusB", "result"]
STORED_COLUMNS = ["id", "valueC", "valueD", "statusA", "statusB", "result", "processed_at"]


def find_duplicates(stored: DataFrame) -> DataFrame:
    """Result tuples stored more than once, with their id and time ranges."""
    return (stored.groupBy(*TUPLE)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.min("processed_at").alias("first_processed_at"),
                 F.max("processed_at").alias("last_processed_at"))
            .where(F.col("copies") > 1))


def first_inserts(stored: DataFrame) -> DataFrame:
    """One row per result tuple: the one inserted first (smallest id), unchanged."""
    first = (stored.groupBy(*TUPLE)
             .agg(F.min_by(F.struct(*STORED_COLUMNS), "id").alias("_row")))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in STORED_COLUMNS])


def replay_stretches(stored: DataFrame) -> DataFrame:
    """Stretches of rows that insert earlier rows again, in the same order.

    In id order, a repeat continues a stretch when the row before it repeats the
    original just before its own; rows and originals are numbered to tell.
    """
    originals = stored.groupBy(*TUPLE).agg(F.min("id").alias("original_id"))
    rows = stored.join(originals, TUPLE).select("id", "original_id", "processed_at")
    is_original = F.col("id") == F.col("original_id")
    rows = running_count(rows, [], "id", F.lit(True), "row")
    rows = running_count(rows, [], "id", is_original, "place")
    places = rows.where(is_original).select("original_id", "place")
    repeats = write_tables(stored.sparkSession, "stored-repeats", repeats=rows.where(~is_original)
                           .drop("place").join(places, "original_id"))["repeats"]
    continued = repeats.select((F.col("row") + 1).alias("row"), (F.col("place") + 1).alias("place"),
                               F.lit(True).alias("continues"))
    marked = repeats.join(continued, ["row", "place"], "left")
    return (running_count(marked, [], "id", F.col("continues").isNull(), "stretch")
            .groupBy("stretch")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("original_id").alias("original_first_id"),
                 F.max("original_id").alias("original_last_id"),
                 F.min_by("processed_at", "id").alias("inserted_at"))
            .drop("stretch"))


def stored_replay_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Where replays and resent buffers inserted results again, and which rows they repeat."""
    return replay_stretches(stored_results(spark, folder))


def stored_results_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the results table written more than once."""
    return find_duplicates(stored_results(spark, folder))


def stored_results_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The results table with one row per distinct result, keeping the first insert."""
    distinct = first_inserts(stored_results(spark, folder))
    return write_tables(spark, "stored-results", table=distinct)["table"]


def stored_results_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose result does not follow the status rule."""
    s = stored_results(spark, folder)
    expected = status_result("statusA", "statusB", "valueC", "valueD")
    return (s.withColumn("expected", expected)
            .where(~F.col("result").eqNullSafe(F.col("expected")))
            .select("id", "valueC", "valueD", "statusA", "statusB", "result", "expected"))


def compare_counts(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Result tuples whose stored and computed counts differ."""
    a = stored.groupBy(*TUPLE).agg(F.count(F.lit(1)).alias("stored"))
    b = computed.groupBy(*TUPLE).agg(F.count(F.lit(1)).alias("computed"))
    both = a.join(b, on=TUPLE, how="full")
    both = both.select(*TUPLE, F.coalesce("stored", F.lit(0)).alias("stored"),
                       F.coalesce("computed", F.lit(0)).alias("computed"))
    return both.where(F.col("stored") != F.col("computed"))


def reconcile_stored_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results against a fresh run of the keyed job: tuples whose counts differ."""
    computed = fusion(spark, folder).results.where(is_finite("result")).select(*TUPLE)
    return compare_counts(stored_results(spark, folder).select(*TUPLE), computed)
