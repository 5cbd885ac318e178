"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it. Of all rates that
give each source its target of words, those closest to one in relative entropy are
wanted. The problem is convex; its dual has one multiplier per source, and the
rates are tilted exponentially by it and the size of the document, below a ceiling.
Newton steps find the multipliers of all sources at once, on counts of documents by
source and size.

Rates are then rounded into copies: each document is taken as often as its rate has
whole parts, and the fractions are settled in a random order until the target is
met; the copy that reaches it is cut there. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.tables import WORD, id_and, stored

#: The steps end when every source is this close to its target, in proportion.
TOLERANCE = 1e-4
#: Documents whose order is settled in one task, about.
ORDERED_DOCUMENTS = 5_000


def source_targets(sources: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """The target of each source of a table with ``source`` and ``source_size``.

    Sources in order (by code point, null last) have the weights in turn and
    share the total size by them. No target exceeds ``ceiling`` times the size of
    its source; what is above goes to the others by weight until none is above.

    The sources that reach their ceiling are those with the least room for their
    weight, so one sorted pass settles all: with the sources before it at their
    ceilings, a source is below its own exactly if its share of the rest is.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    room = ranked.withColumn("limit", F.col("source_size") * F.lit(float(ceiling)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = room.withColumn("level", rest / F.sum("weight").over(after))
    open_level = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(
        (F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)
    return share.withColumn("open", open_level["level"]).select(
        *sources.columns,
        F.when(F.col("open").isNull(), F.col("limit"))
        .otherwise(F.least("limit", F.col("open") * F.col("weight"))).alias("target"))


def _rate(multiplier: Column, size: Column, ceiling: float) -> Column:
    """The tilted rate of a document: 1 without a tilt, between 0 and the ceiling."""
    tilt = F.exp(F.least(F.greatest(multiplier * size, F.lit(-500.0)), F.lit(500.0)))
    return ceiling * tilt / (ceiling - 1 + tilt)


def balance(sizes: DataFrame, targets: DataFrame, ceiling: float) -> DataFrame:
    """The multiplier of each source at which the tilted rates meet its target.

    ``sizes`` counts the documents (``n``) by ``key`` and ``size``; ``targets``
    has ``key``, ``source_size`` and ``target``. A Newton step that leaves the
    interval known to hold the solution is replaced by halving the interval, so every
    source settles; one whose multiplier no longer moves before that fails the job.
    """
    limit = F.col("source_size") * ceiling
    start = targets.withColumns({
        "multiplier": F.lit(0.0), "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"),
        "error": F.when((F.col("target") >= limit) | (F.col("target") <= 0), 0.0).otherwise(1.0)})
    state = stored(start, "multipliers")
    while True:
        rate = _rate(F.col("multiplier"), F.col("size"), ceiling)
        words = F.col("n") * F.col("size")
        sums = (sizes.join(state.where(F.col("error") > TOLERANCE), "key").groupBy("key")
                .agg(F.sum(words * rate).alias("taken"),
                     F.sum(words * F.col("size") * rate * (1 - rate / ceiling)).alias("slope")))
        excess = F.col("taken") - F.col("target")
        now = F.col("multiplier")
        state = (state.join(sums, "key", "left")
                 .withColumns({"low": F.when(excess < 0, now).otherwise(F.col("low")),
                               "high": F.when(excess > 0, now).otherwise(F.col("high")),
                               "error": F.coalesce(F.abs(excess) / F.col("target"), "error")}))
        # Without a bound on one side yet, the interval reaches twice as far as so far.
        reach = F.greatest(F.abs(now) * 3, F.lit(1e-4))
        low, high = F.coalesce("low", now - reach), F.coalesce("high", now + reach)
        newton = now - excess / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > low) & (newton < high)
        step = F.when(F.col("error") <= TOLERANCE, now).when(inside, newton).otherwise((low + high) / 2)
        state = stored(state.withColumns({"multiplier": step, "stuck": step == now}).drop("taken", "slope"),
                       "multipliers")
        unsettled, stuck = state.where(F.col("error") > TOLERANCE).agg(F.count("*"), F.count_if("stuck")).first()
        if not unsettled:
            break
        if stuck:
            raise RuntimeError(f"{stuck} sources cannot come closer to their targets")
    return state.select("key", F.round("multiplier", 12).alias("multiplier"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", ceiling: int = 3) -> DataFrame:
    """How many words of each document a mix takes that gives sources their target weights.

    The mix has as many words as the documents. Sources by code point (null last)
    have the weights in turn; none gives more than ``ceiling`` times its size.

    Returns one row per id: ``doc_id``, ``size`` (words of the text; null: 0),
    ``source_size``, ``target`` (of its source), ``taken`` (words, copies counted:
    2.5 times the size means two copies and the first half of a third) and ``rate``. Each source's words add up to its target. Rows without an
    id take no part; of rows with one id one counts. Reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    docs = id_and(docs, id_col, F.col(source_col).cast("string").alias("source"), size.alias("size"))
    docs = docs.groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("row")).select("doc_id", "row.*")
    docs = stored(docs.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sizes")
    sizes = stored(docs.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "counts")

    sources = sizes.groupBy("key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(sources, weights, ceiling), "targets")
    multipliers = balance(sizes.where("size > 0"), targets.drop("source"), ceiling)
    full, none = F.col("target") >= F.col("source_size") * ceiling, F.col("target") <= 0
    rate = (F.when(none, 0.0).when(full, float(ceiling))
            .otherwise(_rate(F.col("multiplier"), F.col("size"), ceiling)))
    rated = (docs.select("doc_id", "size", "key").join(targets.drop("source").join(multipliers, "key"), "key")
             .withColumn("rate", rate).withColumn("whole", F.floor("rate")))
    part = F.col("rate") - F.col("whole")

    # Fractions: documents come in an order that favours large ones, each with one copy more,
    # until the source has its target. Sums over parts of the order place each document in it.
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) + 1) / F.lit(float(2**40 + 1))
    ranges = -(-docs.count() // ORDERED_DOCUMENTS) or 1
    rated = rated.withColumn("turn", F.when((part > 0) & (F.col("size") > 0), chance / (chance + part)))
    rated = stored(rated.repartitionByRange(ranges, "key", "turn", "doc_id")
                   .withColumn("part", F.spark_partition_id()), "rates")
    sums = rated.groupBy("key", "part").agg(
        F.sum(F.when(F.col("turn").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("whole") * F.col("size")).alias("certain"), F.first("target").alias("target"))
    source = Window.partitionBy("key")
    before = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = F.round(F.first("target").over(source)).cast("long") - F.sum("certain").over(source)
    sums = sums.select("key", "part", (left - F.coalesce(F.sum("words").over(before), F.lit(0))).alias("left"))
    ordered = Window.partitionBy("key", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    settled = rated.where("turn IS NOT NULL").join(sums, ["key", "part"]).withColumn(
        "left", F.col("left") - F.coalesce(F.sum("size").over(ordered), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", "left"))
    columns = ["doc_id", "size", "source_size", "target"]
    return (settled.select(*columns, (F.col("whole") * F.col("size") + extra).alias("taken"), "rate")
            .union(rated.where("turn IS NULL").select(*columns, F.col("whole") * F.col("size"), "rate")))
