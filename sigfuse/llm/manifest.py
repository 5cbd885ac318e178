"""A Merkle manifest: digests that prove which rows a dataset holds.

Each row is a leaf. The leaves of one group (such as a language) are hashed in runs
up to the group's root, and the roots of all groups up to the root of the dataset. A
row's proof lists what stands beside it and its ancestors, so that anyone with the
row, the proof and the root can check the row alone.

Leaves are dealt into blocks of equal size, whose subtrees are hashed apart. The
blocks then find the levels above by a butterfly exchange: in each round, those that
differ in one digit of their number swap the digests of their subtrees, and all of
them hash the common parent. After as many rounds as there are digits every block
knows the root and its own way up; nothing is passed down again. Places without a
block take part too, so each block has the same few partners in each round.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.tables import stored
from sigfuse.session import ship_package

#: Leaves of a block at most (one more level would exceed it).
BLOCK_LEAVES = 4096
#: Leaves whose order is settled in one task, about.
ORDERED_LEAVES = 100_000

_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """The SHA-256 of some columns: ``-`` for a null, else the byte count, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _subtree(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels from the leaves up: ``height`` levels above them, or up to a single node."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k:k + fanout]).encode()).hexdigest()
                       for k in range(0, len(below), fanout)])
    return levels


def _levels(leaves: pa.Table, fanout: int, height: int) -> list[list[str]]:
    alone = leaves["total"][0].as_py() <= fanout**height  # the block is the whole tree
    return _subtree(leaves["leaf"].to_pylist(), fanout, None if alone else height)


def _proofs(leaves: pa.Table, blocks: pa.Table, fanout: int, height: int, keep: list[str]) -> pa.Table:
    """The leaves of a block with both roots and their proofs: the way up in the block, then its own."""
    leaves = leaves.sort_by("place")
    levels = _levels(leaves, fanout, height)[:-1]
    above = blocks["path"][0].as_py()
    left = ["".join(level[k - k % fanout:k]) for level in levels for k in range(len(level))]
    right = ["".join(level[k + 1:k - k % fanout + fanout]) for level in levels for k in range(len(level))]
    sides = pa.StructArray.from_arrays([pa.array([*own, *(x[side] for x in above)], pa.string())
                                        for own, side in ((left, "left"), (right, "right"))], ["left", "right"])
    starts = np.cumsum([0, *(len(level) for level in levels)])
    rows = np.arange(len(leaves))[:, None]
    own = starts[:-1] + rows // fanout ** np.arange(len(levels))
    at = np.hstack([own, np.broadcast_to(starts[-1] + np.arange(len(above)), (len(leaves), len(above)))])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * at.shape[1], pa.int32()),
                                     sides.take(pa.array(at.ravel().astype(np.int64))))
    out = leaves.select(keep)
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([blocks[name][0].as_py()] * len(leaves), pa.string()))
    return out.append_column("proof", proof)


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """The butterfly: from the subtree digests of all blocks to the root and the way up of each.

    ``nodes`` has ``tree``, ``block`` (from 0 without gaps), ``blocks`` (of its tree)
    and ``node``. Returns ``tree``, ``block``, ``subroot`` and ``path``.
    """
    most = nodes.agg(F.max("blocks")).first()[0] or 1
    widths = [1]
    while widths[-1] < most:
        widths.append(widths[-1] * fanout)
    width = F.expr(f"element_at(filter(array({', '.join(f'{w}L' for w in widths)}), w -> w >= blocks), 1)")
    # A tree has a power of the fanout of places; each block also plays those it alone can be asked for.
    state = (nodes.withColumn("width", width)
             .withColumn("place", F.expr("explode(sequence(block, width - 1, blocks))"))
             .select("tree", "place", "width", "blocks", F.expr("if(place = block, node, null)").alias("node"),
                     F.array().cast(_PATH).alias("path")))
    for stride in widths[:-1]:
        digit = F.expr(f"if(width > {stride}, place DIV {stride} % {fanout}, 0)")
        group = (state.withColumn("digit", digit)
                 .groupBy("tree", (F.col("place") - F.col("digit") * stride).alias("first"))
                 .agg(F.sort_array(F.collect_list(F.struct("digit", "place", "width", "blocks", "node", "path")))
                      .alias("all")))
        side = "array_join(transform(filter(all, x -> x.digit {} me.digit), x -> x.node), '')"
        state = group.select("tree", "all", F.explode("all").alias("me")).select(
            "tree", "me.place", "me.width", "me.blocks",
            F.expr(f"""CASE WHEN me.width <= {stride} THEN me.node
                            WHEN exists(all, x -> x.node IS NOT NULL) THEN sha2(array_join(all.node, ''), 256)
                       END""").alias("node"),
            F.expr(f"""if(me.width <= {stride}, me.path, concat(me.path, array(named_struct(
                       'left', {side.format('<')}, 'right', {side.format('>')}))))""").alias("path"))
    return state.where("place < blocks").select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"),
                                                "path")


def _numbered(leaves: DataFrame, order: list[str], block: int) -> DataFrame:
    """Add to each leaf its ``place`` in its tree, the ``total`` there and its ``block``."""
    ranges = -(-leaves.count() // ORDERED_LEAVES) or 1
    ranged = stored(leaves.repartitionByRange(ranges, "tree", *order).withColumn("part", F.spark_partition_id()),
                    "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    row = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (ranged.withColumn("row", row).join(parts, ["tree", "part"])
            .withColumn("place", F.col("before") + F.col("row"))
            .withColumn("block", F.floor(F.col("place") / block)))


def _blocks(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """Hash the subtree of each block and exchange the results."""
    def top(block: pa.Table) -> pa.Table:
        node = _levels(block := block.sort_by("place"), fanout, height)[-1][0]
        total = block["total"][0].as_py()
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1],
                         "blocks": pa.array([-(-total // fanout**height)], pa.int64()), "node": [node]})

    nodes = (leaves.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block")
             .applyInArrow(top, "tree string, block long, blocks long, node string"))
    return stored(exchange(stored(nodes, "subtrees"), fanout), "paths")


def merkle_manifest(docs: DataFrame, columns: list[str], tree_col: str = "lang", id_col: str = "doc_id",
                    fanout: int = 2, **carried: Column) -> DataFrame:
    """The digest, the roots and the proof of every row.

    A leaf is the :func:`leaf_digest` of ``columns``. The leaves of each value of
    ``tree_col`` stand in order of ``id_col``; every ``fanout`` neighbours become the
    SHA-256 of their digests, joined as text, until one is left: the ``subroot``. The
    subroots, ordered by the value (null first, then by bytes), become the ``root``
    likewise.

    Returns a row per row: ``id_col``, the ``carried`` columns, ``leaf``, ``subroot``,
    ``root`` and ``proof``: for each level from the leaf up, the digests to the
    ``left`` and the ``right`` within the run. Nulls, empty texts and missing ids are
    digested like other values; rows with equal ids stand in order of their digests,
    so repeated rows all count. An empty table has an empty manifest.
    """
    ship_package(docs.sparkSession)
    height = 1
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_digest(*columns).alias("leaf"),
                                *[c.alias(f"with_{name}") for name, c in carried.items()]), "digests")
    keep = [c for c in leaves.columns if c != "tree"]
    numbered = _numbered(leaves, ["id", "leaf"], fanout**height)
    blocks = _blocks(numbered, fanout, height)

    def with_proofs(leaves: DataFrame, blocks: DataFrame, keep: list[str]) -> DataFrame:
        fields = [f"`{c}` {leaves.schema[c].dataType.simpleString()}" for c in keep]
        finish = partial(_proofs, fanout=fanout, height=height, keep=keep)
        return (leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
                .applyInArrow(lambda a, b: finish(a, b), ", ".join([*fields, "subroot string", "root string",
                                                                    f"proof {_PATH}"])))

    # The subroots are the leaves of one more tree, which is hashed in the same way.
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                F.col("subroot").alias("leaf"))
    top = _numbered(subroots, ["name"], fanout**height)
    top = with_proofs(top, _blocks(top, fanout, height).withColumn("root", F.col("subroot")), ["name"])
    blocks = blocks.join(top.select(F.col("name").alias("tree"), "root", "proof"), "tree").select(
        "tree", "block", "subroot", "root", F.concat("path", "proof").alias("path"))
    found = with_proofs(numbered, blocks, keep)
    return found.select(F.col("id").alias(id_col), *[F.col(f"with_{name}").alias(name) for name in carried],
                        "leaf", "subroot", "root", "proof")
