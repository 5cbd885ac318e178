"""Hard negatives for contrastive training, found in R-trees.

For an anchor and one of its positives (near vectors of the same label), a hard
negative has another label and scores nearly as high as the positive, within a window.

The vectors are tiled over the cluster: cut into slabs along one coordinate and each
slab along the next. A task packs the vectors of one tile into an R-tree by the same
rule (sort-tile-recursive), on further coordinates. Each node of the tree has a
bounding box; for an anchor, each coordinate of the box gives an interval of products,
and their sum bounds the scores below the node. The search opens the most promising
node first and leaves out nodes that lie outside the window or below the worst of the
best found so far. So the answer is exact. Vectors without structure have wide boxes;
then a search meets most of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.tables import stored
from sigfuse.session import ship_package

#: Vectors of a tile, and anchors searched for in one task, about.
TILE = 20_000
ANCHORS = 5_000
#: Vectors of a leaf and children of an inner node.
LEAF = 256
CHILDREN = 8


def pack(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the vectors in which every ``leaf`` of them lie close together."""
    by_spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:3] if len(vectors) else []

    def tile(rows: np.ndarray, dims: np.ndarray) -> np.ndarray:
        if len(rows) <= leaf or not len(dims):
            return rows
        rows = rows[np.argsort(vectors[rows, dims[0]], kind="stable")]
        slabs = int(np.ceil((len(rows) / leaf) ** (1 / len(dims))))
        size = -(-len(rows) // (slabs * leaf)) * leaf  # whole leaves
        return np.concatenate([tile(rows[k:k + size], dims[1:]) for k in range(0, len(rows), size)])

    return tile(np.arange(len(vectors)), by_spread)


class RTree:
    """A packed R-tree as flat arrays; level 0 holds the leaves, the last level the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF,
                 children: int = CHILDREN):
        order = pack(vectors, leaf)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.leaf, self.children = leaf, children
        starts = np.arange(0, len(ids), leaf)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        lows, highs, self.first = [low], [high], [0]
        while len(low) > 1:
            starts = np.arange(0, len(low), children)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.first.append(self.first[-1] + len(lows[-1]))
            lows.append(low)
            highs.append(high)
        self.sizes = [len(x) for x in lows]
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def search(self, query: np.ndarray, k: int, windows: list[tuple[int | None, int | None]], label: int,
               same: bool, own: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the ids and scores of the ``k`` best vectors whose score lies in it.

        They have the given label, or another one unless ``same``. Ties go to the
        smaller id; the vector with the id ``own`` takes no part.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        most, least = self.high @ up + self.low @ down, self.low @ up + self.high @ down
        scores = {}

        def in_leaf(n: int) -> tuple[np.ndarray, np.ndarray]:
            if n not in scores:
                part = slice(n * self.leaf, (n + 1) * self.leaf)
                fits = np.flatnonzero(((self.labels[part] == label) == same) & (self.ids[part] != own))
                scores[n] = self.ids[part][fits], (self.vectors[part] @ query)[fits]
            return scores[n]

        answers = []
        for low, high in windows:
            low, high = -np.inf if low is None else low, np.inf if high is None else high
            ids, best, kth = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype), low
            level = len(self.sizes) - 1
            queue = [(-most[-1], level, 0)]
            while queue:
                bound, level, n = heapq.heappop(queue)
                if -bound < kth:
                    break
                if level:
                    for child in range(n * self.children, min((n + 1) * self.children, self.sizes[level - 1])):
                        at = self.first[level - 1] + child
                        if most[at] >= kth and least[at] <= high:
                            heapq.heappush(queue, (-most[at], level - 1, child))
                    continue
                new, found = in_leaf(n)
                inside = (found >= kth) & (found <= high)
                if inside.any():
                    ids, best = np.concatenate([ids, new[inside]]), np.concatenate([best, found[inside]])
                    first = np.lexsort((ids, -best))[:k]
                    ids, best = ids[first], best[first]
                    kth = max(low, best[-1]) if len(best) == k else low
            answers.append((ids, best))
        return answers


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers as the rows of a matrix; as floats where their products stay exact."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    out = flat.reshape(len(column), -1)
    return out.astype(float) if out.size and np.abs(out).max() ** 2.0 * out.shape[1] < 2**52 else out


def _search(asked: pa.Table, rows: pa.Table, k: int, same: bool) -> pa.Table:
    """Search one tile for some anchors."""
    found = [(np.zeros(0, np.int64),) * 4]
    if len(asked) and len(rows):
        both = _matrix(pa.chunked_array([*rows["vector"].chunks, *asked["vector"].chunks]))
        tree = RTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), both[:len(rows)])
        for query, own, label, windows in zip(both[len(rows):], asked["vec_id"].to_pylist(),
                                              asked["label"].to_pylist(), asked["windows"].to_pylist()):
            spans = [(w["low"], w["high"]) for w in windows]
            for window, (ids, scores) in zip(windows, tree.search(query, k, spans, label, same, own)):
                n = len(ids)
                found.append((np.full(n, own), np.full(n, window["positive_id"]), ids, scores.astype(np.int64)))
    return pa.table([np.concatenate(x) for x in zip(*found)], ["anchor_id", "positive_id", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, scale: int = 256,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The best hard negatives of each anchor, for each of its best positives.

    ``anchors`` holds rows of ``vectors``. Vectors are scaled and rounded down to whole
    numbers, so scores (inner products) are exact. An anchor's positives are the
    ``positives`` best other vectors with its label. For each, the ``negatives`` best
    vectors with other labels are returned whose score is within ``window``, in per cent
    of the positive's score, ends included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id. Rows without
    an id or label, and vectors that are null or hold null or non-finite numbers, take no
    part. Shorter vectors count as filled up with zeros; repeated rows count once. Labels
    are whole numbers. Scores must fit 64 bits.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.expr("forall(raw, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("raw"), whole.alias("vector"))
                .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).drop("raw")
                .dropDuplicates(["vec_id"]))

    rows = clean(vectors)
    n, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    filled = F.expr(f"concat(vector, array_repeat(0L, {dimensions or 0} - size(vector)))")
    tiles = -(-n // TILE) or 1
    slabs = int(np.ceil(np.sqrt(tiles)))
    cuts = F.array().cast("array<long>")
    if slabs > 1:
        shares = [k / slabs for k in range(1, slabs)]
        cuts = F.array(*[F.lit(c) for c in rows.agg(F.percentile_approx(F.get("vector", F.lit(0)), shares)).first()[0]])
    slab = F.size(F.filter(cuts, lambda cut: cut < F.get("vector", F.lit(0))))
    tiled = stored(rows.withColumn("vector", filled).withColumn("slab", slab)
                   .repartitionByRange(tiles, "slab", F.get("vector", F.lit(1)), "vec_id")
                   .select("vec_id", "label", "vector", F.spark_partition_id().alias("tile")), "tiles")

    asked = stored(clean(anchors).withColumn("vector", filled), "anchors")
    blocks = -(-asked.count() // ANCHORS) or 1
    every_block = tiled.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    last_tile = tiled.agg(F.max("tile")).first()[0] or 0

    def found(asked: DataFrame, k: int, same: bool) -> DataFrame:
        def search(a: pa.Table, b: pa.Table) -> pa.Table:
            return _search(a, b, k, same)

        asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                 .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(last_tile)))))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (asked.groupBy("tile", "block").cogroup(every_block.groupBy("tile", "block"))
                .applyInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    open_window = F.expr("array(named_struct('positive_id', -1L, 'low', CAST(NULL AS LONG), 'high', CAST(NULL AS LONG)))")
    near = stored(found(asked.withColumn("windows", open_window), positives, True).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    low, high = window
    bounds = near.groupBy("vec_id").agg(F.collect_list(F.expr(
        f"""named_struct('positive_id', positive_id, 'low', CAST(ceil({low} * positive_score / 100BD) AS LONG),
                         'high', CAST(floor({high} * positive_score / 100BD) AS LONG))""")).alias("windows"))
    wanted = found(asked.join(bounds, "vec_id"), negatives, False)
    return (wanted.join(near.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
