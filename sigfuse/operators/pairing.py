"""Latest-unconsumed pairing of two interleaved sides, as window functions.

Rule (per group, in record order): hold at most one item. An item meeting a
held item of the other side emits the pair ``(left, right)`` and empties the
hold; otherwise it replaces the hold and the replaced item is lost. Items
held at the end emit nothing. For ``L1 L2 R1 R2`` the only pair is
``(L2, R1)``; this is neither a zip nor an as-of join.

Window form. Number the rows ``rn``; a row *starts a run* when it is first or
has the same side as the row before it; ``run_start`` is the latest run start
at or before the row. A row emits exactly when ``rn - run_start`` is odd, and
its partner is the row before it.

Buckets. Each group may be cut into time buckets (see ``buckets``) that are
numbered in parallel. A bucket's outcome depends on what the previous bucket
left held only through its first alternating run: when the previous bucket
ends holding an item of the other side, the parity of that run flips and its
first row pairs with the carried item. Whether a bucket ends holding an item
follows the recurrence ``held_b = odd(tail_b) xor (chain_b and held_b-1)``,
where ``tail_b`` is the length of the bucket's final alternating run and
``chain_b`` says the whole bucket is one alternating run continuing the
previous bucket's last side. The recurrence is solved with two running sums
over the (small) per-bucket summary, and the result is joined back to the rows
on the same columns they are partitioned by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIRED = "paired"
REPLACED = "replaced"
HELD = "held"


def window(parts, order) -> Window:
    """``Window.partitionBy(parts).orderBy(order)``, accepting empty ``parts``."""
    spec = Window.partitionBy(*parts) if parts else Window.partitionBy()
    return spec.orderBy(*order)


@dataclass
class Pairing:
    """Annotated rows plus the per-bucket summary they were carried with.

    ``rows`` gains ``{p}emit`` (the row completes a pair), ``{p}left`` and
    ``{p}right`` (the pair's items, on emitting rows) and ``{p}fate``
    (``paired``, ``replaced`` or ``held`` at the end) on participating rows.
    ``summary`` has one row per (group columns, bucket, group) with
    ``held`` (the bucket ends holding ``last_item``) and ``is_last`` (no
    later bucket in the group).
    """

    rows: DataFrame
    summary: DataFrame
    windowed: DataFrame


def pair_latest(df: DataFrame, keys: list[str], bucket: str, group: str, side: str,
                item: str, order, groups=None, prefix: str = "p_",
                persist: bool = True, cut: Column | None = None, kept: Column | None = None) -> Pairing:
    """Pair the latest unconsumed left item with the latest unconsumed right item.

    ``keys`` and ``bucket`` must be non-null and should be the columns ``df`` is
    already partitioned by; ``group`` names the pairing a row belongs to (null
    when the row does not take part); ``side`` is 0 for left and 1 for right;
    ``item`` is the struct reported for the row. ``order`` must be total.

    By default each group is numbered in its own window order. When other
    rows must stay interleaved in the same pass (``groups`` lists the group
    values), all groups are numbered over the shared (keys, bucket) order with
    running aggregates restricted to each group instead.

    The numbered rows feed both the bucket summary and the join back, so with
    ``persist`` they are kept (memory, then local disk) and computed once;
    a lost block is recomputed from its lineage. ``cut``, a condition on the key and
    bucket columns, tells which rows are of groups that have several buckets (by default
    all may be): only those are summarised, so without ``persist`` only they are
    computed twice.

    With ``kept``, a condition on the columns of ``df``, the rows are thinned before they
    are kept: what stays is each row that has it, that may complete a pair, or that is the
    last of its group in a bucket. ``groups`` must not be given then.
    """
    part = [*keys, bucket, group]
    g = F.col(group)
    s = F.col(side)
    if groups is None:
        w = window(part, order)
        w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = (df
                .withColumn("_rn", F.row_number().over(w))
                .withColumn("_more", F.lead(F.lit(True)).over(w))
                .withColumn("_next_side", F.lead(side).over(w))
                .withColumn("_first_side", F.first(side).over(w_run))
                .withColumn("_prev_side", F.lag(side).over(w))
                .withColumn("_prev_item", F.lag(item).over(w)))
        starts = F.col("_prev_side").isNull() | (F.col("_prev_side") == s)
        rows = rows.withColumn("_run_start",
                               F.max(F.when(starts, F.col("_rn"))).over(w_run))
        # the number of rows is asked for only where the group ends
        rows = rows.withColumn("_n", F.when(F.col("_more").isNull(), F.col("_rn"))).drop("_more")
    else:
        w = window([*keys, bucket], order)
        w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_before = w.rowsBetween(Window.unboundedPreceding, -1)
        w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

        def per_group(make) -> Column:
            expr = None
            for value in groups:
                expr = (F.when(g == value, make(value)) if expr is None
                        else expr.when(g == value, make(value)))
            return expr

        def previous(col: str):
            return lambda v: F.last(F.when(g == v, F.col(col)), ignorenulls=True).over(w_before)

        rows = (df
                .withColumn("_rn", per_group(lambda v: F.count(F.when(g == v, 1)).over(w_run)))
                .withColumn("_n", per_group(lambda v: F.count(F.when(g == v, 1)).over(w_all)))
                .withColumn("_first_side", per_group(
                    lambda v: F.first(F.when(g == v, s), ignorenulls=True).over(w_run)))
                .withColumn("_prev_side", per_group(previous(side)))
                .withColumn("_prev_item", per_group(previous(item))))
        starts = F.col("_prev_side").isNull() | (F.col("_prev_side") == s)
        rows = rows.withColumn("_run_start", per_group(
            lambda v: F.max(F.when((g == v) & starts, F.col("_rn"))).over(w_run)))
    own_odd = ((F.col("_rn") - F.col("_run_start")) % 2) == 1
    in_first_run = F.col("_run_start") == 1  # what an earlier bucket left may turn these round
    if kept is not None:
        rows = rows.where(own_odd | in_first_run | (F.col("_rn") == F.col("_n")) | kept)
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    windowed = rows

    # Every summary field is a property of the group's last row in the bucket,
    # so the summary is a filter of the numbered rows, not an aggregation.
    several = rows if cut is None else rows.where(cut)
    summary = (several.where(F.col(group).isNotNull() & (F.col("_rn") == F.col("_n")))
               .select(*part, "_n", "_first_side", F.col(side).alias("_last_side"),
                       F.col(item).alias("last_item"),
                       F.col("_run_start").alias("_last_run_start")))
    ws = window([*keys, group], [bucket])
    ws_run = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail = F.col("_n") - F.col("_last_run_start") + 1
    summary = (summary
               .withColumn("_tail_odd", (tail % 2).cast("int"))
               .withColumn("_prev_last_side", F.lag("_last_side").over(ws))
               .withColumn("_prev_last_item", F.lag("last_item").over(ws))
               .withColumn("_next_first_side", F.lead("_first_side").over(ws)))
    chain = ((tail == F.col("_n")) & F.col("_prev_last_side").isNotNull()
             & (F.col("_first_side") != F.col("_prev_last_side")))
    summary = summary.withColumn("_seg", F.sum(F.when(chain, 0).otherwise(1)).over(ws_run))
    wseg = window([*keys, group, "_seg"], [bucket]).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    summary = summary.withColumn("held", (F.sum("_tail_odd").over(wseg) % 2) == 1)
    summary = (summary
               .withColumn("_prev_held", F.lag("held").over(ws))
               .withColumn("_carry_flip",
                           F.coalesce(F.col("_prev_held") & (F.col("_first_side")
                                                             != F.col("_prev_last_side")),
                                      F.lit(False)))
               .withColumn("_carry_item", F.when(F.col("_carry_flip"), F.col("_prev_last_item")))
               .withColumn("is_last", F.col("_next_first_side").isNull()))
    # One carry row per (keys, bucket), holding every group's carry in a map, so
    # the join keys are exactly the columns the rows are partitioned by and
    # the large side is never reshuffled for the join.
    carry = (summary
             .groupBy(*keys, bucket)
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 F.col(group), F.struct("_carry_flip", "_carry_item", "_next_first_side"))))
                  .alias("_carry_map")))
    if groups is not None:  # the next row of the same group, needed for fates only (pruned otherwise)
        rows = rows.withColumn("_next_side", F.lead(side).over(window(part, order)))
    rows = rows.join(carry, on=[*keys, bucket], how="left")
    mine = F.try_element_at(F.col("_carry_map"), F.col(group))
    rows = (rows
            .withColumn("_carry_flip", mine.getField("_carry_flip"))
            .withColumn("_carry_item", mine.getField("_carry_item"))
            .withColumn("_next_first_side", mine.getField("_next_first_side"))
            .drop("_carry_map"))
    flip = F.coalesce(F.col("_carry_flip"), F.lit(False)) & in_first_run
    emit = (own_odd != flip) & F.col(group).isNotNull()
    partner = F.when(F.col("_rn") == 1, F.col("_carry_item")).otherwise(F.col("_prev_item"))
    rows = rows.withColumn(f"{prefix}emit", emit)
    e = F.col(f"{prefix}emit")
    next_emits = F.col("_next_side").isNotNull() & (F.col("_next_side") != s) & ~e
    fate = (F.when(F.col(group).isNull(), F.lit(None).cast("string"))
            .when(e | next_emits, F.lit(PAIRED))
            .when(F.col("_next_side").isNotNull(), F.lit(REPLACED))
            .when(F.col("_next_first_side").isNull(), F.lit(HELD))
            .when(F.col("_next_first_side") != s, F.lit(PAIRED))
            .otherwise(F.lit(REPLACED)))
    rows = (rows
            .withColumn(f"{prefix}left", F.when(e, F.when(s == 0, F.col(item)).otherwise(partner)))
            .withColumn(f"{prefix}right", F.when(e, F.when(s == 1, F.col(item)).otherwise(partner)))
            .withColumn(f"{prefix}fate", fate)
            .drop("_rn", "_n", "_first_side", "_prev_side", "_next_side", "_prev_item",
                  "_run_start",
                  "_carry_flip", "_carry_item", "_next_first_side"))
    return Pairing(rows=rows, summary=summary.select(*part, "held", "last_item", "is_last"),
                   windowed=windowed)


def tagged_union(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """Interleave two inputs, keeping duplicates and remembering the side (0 or 1)."""
    return (left.withColumn(side, F.lit(0))
            .unionByName(right.withColumn(side, F.lit(1)), allowMissingColumns=True))
