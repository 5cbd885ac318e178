"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits the space by random directions at the median of a sample, so the
forest is small and is sent to every task. All vectors are indexed under the leaf
they fall into in each tree. A search walks all trees at once with one priority
queue: the closest unexplored side of any split, in whichever tree, comes next,
until enough leaves are gathered. The vectors in those leaves are then ranked by
their exact inner products with the query.

Equal vectors are indexed once. A leaf that holds many vectors is cut into blocks,
each ranked by a task of its own, and so are the queries that visit it; no task
depends on how many vectors or queries share a leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow, stored

#: Vectors that the splits are fitted on at most, chosen by a hash of the vector.
SAMPLE = 50_000
#: Sampled vectors that are not split any further.
LEAST_LEAF = 500
#: Vectors of one leaf that a task ranks at a time, about.
BLOCK = 20_000
#: Queries that a task ranks them for, about, and how many of these at a time.
QUERY_BLOCK = 20_000
QUERY_SLICE = 500


@dataclass
class Forest:
    """Random-projection trees as flat arrays; node 0 of each tree is its root."""

    normals: list[np.ndarray]
    cuts: list[np.ndarray]
    children: list[np.ndarray]  # two per node; negative: a leaf, numbered from -1 down
    norm: float  # no vector is longer

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, trees: int, leaf: int, seed: int = 17) -> Forest:
        """Split the sample until at most ``leaf`` vectors are left on a side."""
        rng = np.random.default_rng(seed)
        forest = cls([], [], [], norm)
        points = forest.lifted(sample)
        for _ in range(trees):
            normals, cuts, children, leaves = [], [], [], 0
            todo = [(np.arange(len(points)), None)]
            while todo:
                rows, parent = todo.pop()
                if len(rows) > leaf:
                    # the direction between two random points follows the data
                    a, b = points[rng.choice(rows, 2, replace=False)]
                    normal = a - b if np.any(a != b) else rng.normal(size=points.shape[1])
                    side = points[rows] @ normal
                    cut = float(np.median(side))
                    here = len(cuts)
                    normals.append(normal / np.linalg.norm(normal))
                    cuts.append(cut / np.linalg.norm(normal))
                    children.append([0, 0])
                    if not 0 < (right := side > cut).sum() < len(rows):
                        right = np.arange(len(rows)) % 2 == 1
                    todo += [(rows[~right], (here, 0)), (rows[right], (here, 1))]
                else:
                    leaves += 1
                    here = -leaves
                if parent:
                    children[parent[0]][parent[1]] = here
            forest.normals.append(np.array(normals, np.float32).reshape(len(cuts), points.shape[1]))
            forest.cuts.append(np.array(cuts, np.float32))
            forest.children.append(np.array(children, np.int32).reshape(len(cuts), 2))
        return forest

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more coordinate that makes them equally long.

        Among these, the largest inner product with a query is the smallest distance.
        """
        unit = vectors / (self.norm or 1)
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(1)))
        return np.column_stack([unit, rest]).astype(np.float32)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = self.lifted(vectors)
        out = np.full((len(points), len(self.cuts)), -1, np.int32)
        for t, (normals, cuts, children) in enumerate(zip(self.normals, self.cuts, self.children)):
            node = np.zeros(len(points), np.int32) if len(cuts) else out[:, t].copy()
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                side = (np.einsum("ij,ij->i", points[inner], normals[at]) > cuts[at]).astype(int)
                node[inner] = children[at, side]
            out[:, t] = node
        return out

    def search(self, query: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
        """The ``n_leaves`` most promising (tree, leaf) pairs over all trees."""
        length = np.linalg.norm(query)
        point = np.append(query / length, 0).astype(np.float32)
        sides = [(normals @ point - cuts).tolist() for normals, cuts in zip(self.normals, self.cuts)]
        queue = [(-np.inf, t, 0 if len(cuts) else -1) for t, cuts in enumerate(self.cuts)]
        heapq.heapify(queue)
        found = []
        while queue and len(found) < n_leaves:
            cost, tree, node = heapq.heappop(queue)
            while node >= 0:
                side = sides[tree][node]
                near, far = self.children[tree][node, int(side > 0)], self.children[tree][node, int(side <= 0)]
                heapq.heappush(queue, (max(cost, abs(side)), tree, int(far)))
                node = int(near)
            found.append((tree, node))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _indexed(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaves = forest.leaves(_matrix(batch["vector"]))
            yield pa.RecordBatch.from_arrays(
                [batch["same"], batch["vector"],
                 pa.array(list(leaves), pa.list_(pa.int32()))], ["same", "vector", "leaves"])


def _searched(batches: Iterator[pa.RecordBatch], forest: Forest, n_leaves: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = [forest.search(q, n_leaves) for q in _matrix(batch["vector"]).astype(float)]
            yield pa.RecordBatch.from_arrays(
                [batch["same"], batch["vector"],
                 pa.array([[{"tree": t, "leaf": leaf} for t, leaf in x] for x in found],
                          pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int32())])))],
                ["same", "vector", "leaves"])


def _best(queries: pa.Table, entries: pa.Table, n: int) -> pa.Table:
    """The ``n`` entries with the largest inner products with each query, and those that tie with the last."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(entries):
        a, b = (_matrix(x["vector"].combine_chunks()).astype(float) for x in (queries, entries))
        asked, same = queries["same"].to_numpy(), entries["same"].to_numpy()
        last = max(len(b) - n, 0)
        for low in range(0, len(a), QUERY_SLICE):
            scores = a[low:low + QUERY_SLICE] @ b.T
            least = np.partition(scores, last, axis=1)[:, last].copy()
            q, e = np.nonzero(scores >= least[:, None])
            found.append((asked[low + q], same[e], scores[q, e]))
    return pa.table([np.concatenate(x) for x in zip(*found)], ["query", "same", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = 8, leaves: int = 16,
                       share: float = 0.15) -> DataFrame:
    """The ``k`` vectors with the largest inner products with each query.

    ``queries`` holds rows like those of ``vectors``; a query is not its own
    neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the exact inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero, of another length than most, or that hold null
    or non-finite numbers take no part, nor do rows without an id. Repeated rows
    count once.

    A tree has up to ``leaves`` leaves, and a search looks into ``share`` of the
    leaves of all trees. The default finds over 0.95 of the
    true neighbours even among vectors without any structure; for clustered
    vectors more leaves and a smaller share find as many at less cost.
    """
    kind = vectors.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vector = F.col(vector_col).cast(kind).alias("vector")
    usable = F.expr("""forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
                       AND exists(vector, x -> x <> 0)""")
    clean = lambda df: id_and(df, id_col, vector).withColumnRenamed("doc_id", "vec_id").where(usable).distinct()
    usual = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = usual.n if usual else 0

    # Equal vectors: one entry with the smallest ids, as many as any answer can need.
    order = Window.partitionBy("vector").orderBy("vec_id")
    entries = stored(clean(vectors).where(F.size("vector") == dimensions)
                     .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.min("vec_id").alias("same"), F.collect_list("vec_id").alias("ids")),
                     "vectors")
    asked = stored(clean(queries).join(entries.select("vector", "same"), "vector"), "queries")

    longest = entries.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()[0] or 0.0
    sample = entries.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"]
    forest = Forest.fit(np.array(sample.tolist(), float).reshape(len(sample), dimensions), longest, trees,
                        max(LEAST_LEAF, -(-len(sample) // leaves)))
    n_leaves = int(np.ceil(share * sum(len(cuts) + 1 for cuts in forest.cuts)))
    indexed = (map_arrow(entries.select("same", "vector"), partial(_indexed, forest=forest),
                         f"same long, vector {kind}, leaves array<int>")
               .select("same", "vector", F.posexplode("leaves").alias("tree", "leaf")))
    searched = (stored(map_arrow(asked.select("same", "vector").distinct(),
                                 partial(_searched, forest=forest, n_leaves=n_leaves),
                                 f"same long, vector {kind}, leaves array<struct<tree: int, leaf: int>>"), "searches")
                .select("same", "vector", F.explode("leaves").alias("leaves")).select("same", "vector", "leaves.*"))
    fullest = lambda df: df.groupBy("tree", "leaf").count().agg(F.max("count")).first()[0] or 1
    blocks, query_blocks = -(-fullest(indexed) // BLOCK), -(-fullest(searched) // QUERY_BLOCK)
    own = lambda n: F.pmod(F.xxhash64("same"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    indexed = indexed.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    searched = searched.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))

    def best(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _best(queries, entries, k + 1)

    keys = ["tree", "leaf", "block", "query_block"]
    ranked = (searched.groupBy(*keys).cogroup(indexed.groupBy(*keys))
              .applyInArrow(best, "query long, same long, score double")
              .groupBy("query", "same").agg(F.max("score").alias("score")))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (ranked.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "same")))
              .where(F.col("n") <= k + 1).join(entries.select("same", "ids"), "same")
              .select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1))
    answers = (asked.select(F.col("vec_id").alias("query_id"), F.col("same").alias("query"))
               .join(ranked.select("query", "vec_id", "score"), "query").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
