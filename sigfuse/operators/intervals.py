"""When one shared flag is on, as intervals that rows are looked up in.

Time is divided into cells of equal width. Each interval is cut where cells meet, so a
row is compared only with the intervals of its own cell, and the intervals of different
cells are found in parallel. What a cell begins with is the last flag of the cells
before it; that takes one row per cell with flags, however many flags there are.

The intervals of a rarely switched flag are few; then Spark sends them to the rows,
which stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds of a cell.
CELL_US = 10_000_000


def _cell(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(CELL_US)).cast("long")


def open_intervals(flags: DataFrame, flag: str, order, first_us: int, last_us: int) -> DataFrame:
    """The stretches between ``first_us`` and ``last_us`` in which the latest ``flag`` is true.

    ``order`` names the columns that rank the flags, time first. Returns ``_cell``,
    ``_start`` and ``_end``: positions of flags, null at the border of the cell. The
    intervals of a cell do not overlap.
    """
    position = F.struct(*order)
    in_cell = Window.partitionBy("_cell").orderBy("_start")
    rows = flags.select(_cell(order[0]).alias("_cell"), position.alias("_start"), F.col(flag).alias("_on"))
    changed = F.coalesce(F.lag("_on").over(in_cell) != F.col("_on"), F.lit(True))
    inside = (rows.withColumn("_changed", changed).where("_changed")
              .withColumn("_end", F.lead("_start").over(in_cell)).where("_on").select("_cell", "_start", "_end"))

    low, high = first_us // CELL_US, last_us // CELL_US
    cells = rows.groupBy("_cell").agg(F.min("_start").alias("_first"), F.max_by("_on", "_start").alias("_left_on"))
    following = Window.orderBy("_cell")
    begun = (cells.withColumns({"_next": F.lead("_cell").over(following), "_end": F.lead("_first").over(following)})
             .where("_left_on")
             .withColumns({"_low": F.greatest(F.col("_cell") + 1, F.lit(low)),
                           "_high": F.least(F.coalesce("_next", F.lit(high)), F.lit(high))})
             .where("_low <= _high")
             .select("_next", "_end", F.explode(F.sequence("_low", "_high")).alias("_cell")))
    from_border = begun.select("_cell", F.lit(None).cast(rows.schema["_start"].dataType).alias("_start"),
                               F.when(F.col("_cell") == F.col("_next"), F.col("_end")).alias("_end"))
    return inside.unionByName(from_border)


def within_intervals(df: DataFrame, intervals: DataFrame, order, out: str) -> DataFrame:
    """Add ``out``: whether the position of each row lies in one of the intervals."""
    at = F.struct(*order)
    inside = ((_cell(order[0]) == F.col("_cell"))
              & (F.col("_start").isNull() | (at > F.col("_start"))) & (F.col("_end").isNull() | (at < F.col("_end"))))
    return (df.join(intervals.withColumn("_within", F.lit(True)), inside, "left")
            .withColumn(out, F.coalesce("_within", F.lit(False))).drop("_cell", "_start", "_end", "_within"))
