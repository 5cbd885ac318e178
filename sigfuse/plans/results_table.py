"""The results table in files: parts that are replaced as a whole.

Rows are written first and become visible by a commit, a small file that names the
parts written with them. A part is a micro-batch or an hour; its newest commit counts.
So a failed write shows nothing, a repeated one replaces what it wrote before, and a
reader never meets half of a change. Other parts are not touched.

Replaced files stay where they are, as readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigfuse.functions.parsing import is_finite

ORIGIN = ["topic", "partition", "offset"]
TABLE_COLUMNS = ["id", "valueC", "valueD", "statusA", "statusB", "result", "processed_at"]
STORED = """id long, valueC double, valueD double, statusA int, statusB int, result double, processed_at timestamp,
            origin_topic string, origin_partition int, origin_offset long"""
_COMMITS = "part string, version long, last_id long"


class PartTable:
    """A table of parts in a folder of its own; the folder is made when missing."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(f"{path}/commits")

    def commits(self) -> DataFrame:
        """The newest commit of each part."""
        rows = self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")
        return rows.groupBy("part").agg(F.max("version").alias("version"), F.max_by("last_id", "version").alias("last_id"))

    def _newest(self) -> int | None:
        return self.commits().agg(F.max("version")).first()[0]

    def read(self, parts: DataFrame | None = None) -> DataFrame:
        """The rows of all parts, or of those in a column ``part``, with the part."""
        valid, newest = self.commits().select("part", "version"), self._newest()
        if newest is None:
            return self.spark.createDataFrame([], f"{self.schema}, part string")
        if parts is not None:
            valid = valid.join(parts, "part", "left_semi")
        rows = self.spark.read.schema(f"{self.schema}, version long, part string").parquet(f"{self.path}/data")
        committed = rows.where(F.col("version") <= newest)  # never opens files of a write under way
        return committed.join(valid, ["part", "version"], "left_semi").drop("version")

    def replace(self, rows: DataFrame, parts: DataFrame, last_id: int | None = None) -> None:
        """Replace the given ``parts`` by ``rows`` (with their ``part``); a part without rows becomes empty."""
        newest = self._newest()
        version = 0 if newest is None else newest + 1
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/version={version}")
        (parts.select("part", F.lit(version).cast("long").alias("version"), F.lit(last_id).cast("long").alias("last_id"))
         .distinct().coalesce(1).write.mode("append").parquet(f"{self.path}/commits"))


def numbered(rows: DataFrame, staging: str, after: int) -> tuple[DataFrame, int]:
    """Add ``id``: whole numbers from ``after`` + 1 without gaps; also return the last one.

    Rows are written to ``staging`` with their place in it, so every later reading agrees.
    """
    rows.withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(staging)
    staged = rows.sparkSession.read.parquet(staging).withColumn("_task", F.shiftrightunsigned("_place", 33))
    sizes = staged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1 + F.lit(after)
    return (staged.join(starts, "_task").withColumn("id", number).drop("_task", "_place", "_before"),
            after + staged.count())


def table_rows(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into storable rows (finite) and quarantined rows (NaN, infinite).

    Storable rows keep the origin position of the result next to the five
    stored values.
    """
    ok = is_finite("result")
    cols = ["valueC", "valueD", "statusA", "statusB", "result"]
    return (results.where(ok).select(*cols, *[F.col(c).alias(f"origin_{c}") for c in ORIGIN]),
            results.where(~ok))


def append_table(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of a micro-batch to the results table, replacing those of an earlier try.

    Ids go on from those of the batches before it, without gaps.
    """
    table = PartTable(spark, path, STORED)
    part = f"{batch_id:012d}"
    after = table.commits().where(F.col("part") < part).agg(F.max("last_id")).first()[0] or 0
    rows, last = numbered(rows, f"{path}/staged", after)
    rows = rows.select(*TABLE_COLUMNS[:-1], F.date_trunc("second", F.current_timestamp()).alias("processed_at"),
                       *[f"origin_{c}" for c in ORIGIN], F.lit(part).alias("part"))
    table.replace(rows, spark.range(1).select(F.lit(part).alias("part")), last)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The results table with the position of the record behind each result."""
    return PartTable(spark, path, STORED).read().drop("part")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The results table."""
    return stored_rows(spark, path).select(*TABLE_COLUMNS)
