"""The latest flag before each row: an as-of lookup done with windows.

Used for the control gate: a row passes when the latest command before it (in
record order, within the same group columns) is a start. Inside a bucket this
is a running ``last(ignorenulls)``; across buckets the last flag of every
earlier bucket is carried forward over the small per-bucket summary and joined
back on the partitioning columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.operators.pairing import window


def running_last(flag: str, keys: list[str], bucket: str, order) -> Column:
    """Latest non-null ``flag`` at or before each row, within its bucket."""
    w = window([*keys, bucket], order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(flag, ignorenulls=True).over(w)


def bucket_last(flag: str, keys: list[str], bucket: str, order) -> Column:
    """The last non-null ``flag`` of each row's whole bucket (same on every row)."""
    w = window([*keys, bucket], order).rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    return F.last(flag, ignorenulls=True).over(w)


def bucket_carry(df: DataFrame, flag: str, keys: list[str], bucket: str, order,
                 out: str = "_carry", bucket_last_col: str | None = None) -> DataFrame:
    """Per (group columns, bucket): the latest non-null ``flag`` of earlier buckets.

    ``order`` ranks rows within a bucket; every bucket present in ``df`` gets a
    row, so buckets without flags still receive the carried value. When the
    rows already carry their bucket's last flag (``bucket_last_col``, from
    :func:`bucket_last`), the summary is a plain hash aggregate.
    """
    if bucket_last_col is not None:
        last_in = (df.groupBy(*keys, bucket)
                   .agg(F.first(bucket_last_col, ignorenulls=True).alias("_last")))
    else:
        last_in = (df.groupBy(*keys, bucket)
                   .agg(F.max_by(flag, F.when(F.col(flag).isNotNull(),
                                              F.struct(*order))).alias("_last")))
    w = window(keys, [bucket]).rowsBetween(Window.unboundedPreceding, -1)
    return last_in.select(*keys, bucket, F.last("_last", ignorenulls=True).over(w).alias(out))


def latest_before(df: DataFrame, flag: str, keys: list[str], bucket: str, order,
                  out: str, default=None) -> DataFrame:
    """Add ``out``: the latest non-null ``flag`` at or before each row, over all buckets."""
    carry = bucket_carry(df, flag, keys, bucket, order)
    value = F.coalesce(running_last(flag, keys, bucket, order), F.col("_carry"))
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return df.join(carry, on=[*keys, bucket], how="left").withColumn(out, value).drop("_carry")


def filled_forward(df: DataFrame, columns: list[str], keys: list[str], bucket: str, order: str) -> DataFrame:
    """Nulls of ``columns`` replaced by the latest earlier value of the group, over all buckets."""
    last_in = df.groupBy(*keys, bucket).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns])
    earlier = window(keys, [bucket]).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in.select(*keys, bucket, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                            for c in columns])
    filled = {c: F.coalesce(running_last(c, keys, bucket, [order]), F.col(f"_carry_{c}")) for c in columns}
    return df.join(carry, on=[*keys, bucket], how="left").withColumns(filled).drop(
        *[f"_carry_{c}" for c in columns])
