"""Time buckets that split long per-key sequences into parallel pieces.

The pairing and gating rules are sequential per key. Run naively as one
window per key, a key that holds a large share of all records would be sorted
and scanned by a single task. Instead each key's sequence is cut into
contiguous time buckets; buckets are processed in parallel and a small
per-bucket summary carries the state across cuts (see ``pairing`` and
``asof``). Because bucket boundaries follow the record order (it starts with
the timestamp), the carry is exact.

Cuts follow the rows, so that buckets are about equal however unevenly records
arrive. The rows of each sequence are counted, and those of a long one once more by time
cell (a minute); a cell belongs to the bucket that the rows before it have reached. Cells that hold more
than a bucket are counted again by the millisecond. A row then finds its bucket by
one lookup of its cell, and one of its millisecond if its cell is such a crowded one;
neither depends on how many buckets there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigfuse.session import scratch_path

#: Rows of a bucket, about.
ROWS_PER_BUCKET = 100_000
#: Rows that a task of a bucketed exchange should get, about; it may hold several buckets.
ROWS_PER_TASK = 1_000_000
#: Microseconds of a time cell, and of the parts of a crowded one.
CELL_US = 60_000_000
PART_US = 1_000
#: Bucket of the sequences that are not cut; the buckets of the others count from 0.
WHOLE = -1


def _cell(us: Column, width: int) -> Column:
    return F.floor(us / F.lit(width)).cast("long")


def _reached(groups: list[str], order: str) -> Column:
    """Rows of the group before each row of a table of counts."""
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(before), F.lit(0))


@dataclass
class BucketIndex:
    """The buckets of the sequences that are longer than one.

    ``cells`` has the ``_bucket`` of each ``_key`` and ``_cell``; ``parts``, if there
    are crowded cells, what the ``_key`` and ``_part`` of a row add to it.
    """

    cells: DataFrame
    parts: DataFrame | None


class BucketPlan:
    """Where the sequences of a log are cut; measured when first needed.

    ``fixed_us`` cuts every sequence by a width in microseconds instead;
    without a log and a width, every sequence is one bucket (``known_rows`` are those of
    all sequences, if known).
    """

    def __init__(self, log: DataFrame | None = None, key: str = "key", ts: str = "ts",
                 target_rows: int = ROWS_PER_BUCKET, fixed_us: int | None = None, known_rows: int = 0):
        self.fixed_us, self.target_rows, self.known_rows = fixed_us, target_rows, known_rows
        self._log = None if log is None else log.select(
            F.col(key).alias("_key"), F.unix_micros(F.col(ts)).alias("_us"))

    def _written(self, table: DataFrame) -> DataFrame:
        path = scratch_path(table.sparkSession, "buckets")
        table.write.parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    @cached_property
    def _counts(self) -> DataFrame:
        """Rows by key: all that the cuts need to know of most of the log."""
        return self._written(self._log.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")))

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        """Rows of all sequences together, and of the longest one."""
        if self._log is None:
            return self.known_rows, 0
        return tuple(int(n or 0) for n in self._counts.agg(F.sum("_n"), F.max("_n")).first())

    @property
    def rows(self) -> int:
        """Rows of the measured log."""
        return self._sizes[0]

    def _index(self, log: DataFrame) -> BucketIndex:
        """The buckets of the sequences in ``log``, which are all longer than one."""
        target = F.lit(self.target_rows)
        counts = log.groupBy("_key", _cell(F.col("_us"), CELL_US).alias("_cell")).agg(F.count(F.lit(1)).alias("_n"))
        cells = self._written(
            counts.select("_key", "_cell", F.floor(_reached(["_key"], "_cell") / target).alias("_bucket"),
                          (F.col("_n") > target).alias("_crowded")))
        crowded = cells.where("_crowded").select(F.col("_key").alias("_k"), F.col("_cell").alias("_c"))
        if not crowded.limit(1).count():
            return BucketIndex(cells, None)
        rows = log.withColumns({"_cell": _cell(F.col("_us"), CELL_US), "_part": _cell(F.col("_us"), PART_US)})
        parts = (rows.join(crowded, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_cell") == F.col("_c")),
                           "left_semi")
                 .groupBy("_key", "_cell", "_part").agg(F.count(F.lit(1)).alias("_n")))
        added = F.floor(_reached(["_key", "_cell"], "_part") / target)
        return BucketIndex(cells, self._written(parts.select("_key", "_part", added.alias("_added"))
                                                .where("_added > 0")))

    @cached_property
    def by_key(self) -> BucketIndex | None:
        """The buckets of every key that is longer than one."""
        if self._sizes[1] <= self.target_rows:
            return None
        long = self._counts.where(F.col("_n") > self.target_rows).select(F.col("_key").alias("_long"))
        return self._index(self._log.join(long, F.col("_key").eqNullSafe(F.col("_long")), "left_semi"))

    @property
    def one_bucket(self) -> bool:
        """Whether no key is cut into buckets."""
        return self.fixed_us is None and self.by_key is None

    @cached_property
    def of_all(self) -> BucketIndex | None:
        """The buckets of all rows taken as one sequence (its ``_key`` is empty)."""
        if self.rows <= self.target_rows:
            return None
        return self._index(self._log.select(F.lit("").alias("_key"), "_us"))


def fixed_plan(width_ms: int) -> BucketPlan:
    """Cut every sequence into buckets of ``width_ms`` milliseconds."""
    return BucketPlan(fixed_us=int(width_ms) * 1000)


def single_plan(rows: int = 0) -> BucketPlan:
    """One bucket per key: the plain per-key window form, for a log of ``rows`` if known."""
    return BucketPlan(known_rows=rows)


def plan_buckets(log: DataFrame, key: str = "key", ts: str = "ts",
                 target_rows: int = ROWS_PER_BUCKET) -> BucketPlan:
    """Cut the sequences of ``log`` into buckets of about ``target_rows`` rows."""
    return BucketPlan(log, key, ts, target_rows)


def with_bucket(spark: SparkSession, df: DataFrame, plan: BucketPlan, keyed: bool,
                key: str = "key", ts: str = "ts", out: str = "bucket") -> DataFrame:
    """Add the bucket number of each row under ``plan``.

    ``keyed=False`` means all rows form one sequence. The plan must have been measured
    on a log with these rows; rows before all others of their sequence may be added.
    The index is joined from written tables, so Spark knows their sizes and broadcasts
    them only when small.
    """
    us = F.unix_micros(F.col(ts))
    if plan.fixed_us is not None:
        return df.withColumn(out, F.floor(us / F.lit(plan.fixed_us)).cast("long"))
    index = plan.by_key if keyed else plan.of_all
    if index is None:
        return df.withColumn(out, F.lit(0).cast("long"))

    def looked_up(df: DataFrame, table: DataFrame, place: str, width: int) -> DataFrame:
        table = table.withColumnsRenamed({"_key": "_index_key", place: "_index_place"})
        same = F.col("_sequence").eqNullSafe(F.col("_index_key")) & (
            _cell(us, width) == F.col("_index_place"))
        return df.join(table, same, "left").drop("_index_key", "_index_place")

    df = df.withColumn("_sequence", F.col(key) if keyed else F.lit(""))
    df = looked_up(df, index.cells.drop("_crowded"), "_cell", CELL_US)
    bucket = F.coalesce("_bucket", F.lit(WHOLE))
    if index.parts is not None:
        df = looked_up(df, index.parts, "_part", PART_US)
        bucket += F.coalesce("_added", F.lit(0))
    return df.withColumn(out, bucket.cast("long")).drop("_sequence", "_bucket", "_added")


def has_cuts(plan: BucketPlan, keyed: bool) -> bool:
    """Whether some sequence has several buckets under ``plan``."""
    return plan.fixed_us is not None or (plan.by_key if keyed else plan.of_all) is not None


def in_cut_sequence(plan: BucketPlan, keyed: bool, bucket: str = "bucket") -> Column:
    """Whether a row with a ``bucket`` of ``plan`` may belong to a sequence of several buckets."""
    if plan.fixed_us is not None:
        return F.lit(True)
    index = plan.by_key if keyed else plan.of_all
    return F.lit(False) if index is None else F.col(bucket) > WHOLE


def shuffle_partitions(spark: SparkSession, rows: int = 0) -> int:
    """Partition count for the bucketed exchanges of a log with so many rows.

    Given explicitly, so adaptive execution cannot merge the buckets of a small
    table back into a single task; never fewer than the cores available.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
