"""A manifest of the corpus: one hash that stands for all of it, and for each
document the few hashes that prove that it belongs to the corpus unchanged.

Documents are the leaves of a hash tree for each group, such as a language, and
the roots of these trees are the leaves of the last one. Nodes are appended in
order. Each complete subtree that still waits for its neighbour is open and
carries the witnesses of its leaves as far as they go; when the neighbour is
complete, both pass their hashes to each other's leaves. Spark appends blocks
of consecutive leaves in parallel, then the roots of the blocks in the same
way, until one root is left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.operators.ordering import with_position

BLOCK_BITS = 12  # a block has up to 2**12 nodes
_WITNESS = "tree long, at long, size long, siblings array<string>, root string"


def record_hash(*columns: Column) -> Column:
    """The hash of some values: null as ``-``, else the number of bytes, a colon and the value as text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hash(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class OpenSubtrees:
    """A hash tree that grows at its end, with the witnesses of all its leaves.

    ``siblings[i, h]`` is what leaf ``i`` needs at height ``h``: the hash beside
    its own subtree, or nothing where that stands alone.
    """

    def __init__(self, leaves: int, height: int):
        self.height, self.count = height, 0
        self.siblings = np.full((leaves, height), "", object)
        self.open: list[tuple[int, int, str]] = []  # height, first leaf and hash; lower ones last

    def _join(self, first: int, node: str) -> tuple[int, str]:
        """Complete the lowest open subtree by its right neighbour, which starts at leaf ``first``."""
        height, start, left = self.open.pop()
        self.siblings[start:first, height] = node
        self.siblings[first:self.count, height] = left
        return start, _hash(left, node)

    def append(self, node: str) -> None:
        height, first = 0, self.count
        self.count += 1
        while self.open and self.open[-1][0] == height:
            first, node = self._join(first, node)
            height += 1
        self.open.append((height, first, node))

    def close(self) -> str:
        """End the tree at its full height; returns its root."""
        height, first, node = self.open.pop()
        for h in range(height, self.height):
            if self.open and self.open[-1][0] == h:
                first, node = self._join(first, node)
            else:
                node = _hash(node)
        return node


def witnesses(nodes: DataFrame) -> DataFrame:
    """(tree, at, siblings, root) for nodes (tree, at, size, node).

    ``at`` numbers the ``size`` nodes of a tree from 0 on.
    """
    full = 1 << BLOCK_BITS

    def grow(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        size = int(block["size"].iloc[0])
        subtree = OpenSubtrees(len(block), BLOCK_BITS if size > full else (size - 1).bit_length())
        for node in block["node"]:
            subtree.append(node)
        return block[["tree", "at", "size"]].assign(root=subtree.close(), siblings=list(subtree.siblings))

    block = F.shiftright("at", BLOCK_BITS)
    levels = []
    while True:
        levels.append(staged(nodes.groupBy("tree", block.alias("block")).applyInPandas(grow, _WITNESS), "witnesses"))
        if (levels[-1].agg(F.max("size")).first()[0] or 0) <= full:
            break
        firsts = levels[-1].where(F.col("at") % full == 0)  # one for each block
        nodes = firsts.select("tree", block.alias("at"), F.ceil(F.col("size") / full).alias("size"), F.col("root").alias("node"))
    found = levels.pop()
    while levels:
        above = found.select("tree", F.col("at").alias("block"), F.col("siblings").alias("above"), F.col("root").alias("top"))
        found = levels.pop().withColumn("block", block).join(above, ["tree", "block"]).select(
            "tree", "at", F.concat("siblings", "above").alias("siblings"), F.col("top").alias("root")
        )
    return found.select("tree", "at", "siblings", "root")


def manifest(records: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All columns of ``records`` in the struct ``record``, with the proof of each row's membership.

    ``leaf`` names the column of the rows' hashes. A tree holds the rows of one
    ``group``, by ``order`` and then by ``leaf``; trees follow each other by
    ``group``, null first. Added columns: at and siblings (the leaf's place and
    witness in its tree), subroot, tree_at and tree_siblings (the same for the
    tree) and root. Rows that repeat are leaves of their own.
    """
    rows = records.select(F.struct(*records.columns).alias("record"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("leaf"))
    placed = staged(with_position(staged(rows, "leaves"), [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("leaf")]), "placed-leaves")
    trees = placed.groupBy("group").agg(F.min("pos").alias("tree"), F.count("*").alias("size"))
    trees = staged(with_position(trees, [F.asc("tree")], "tree_at"), "trees")
    leaves = staged(
        placed.join(trees, placed["group"].eqNullSafe(trees["group"]))
        .select("record", "leaf", "tree", (F.col("pos") - F.col("tree")).alias("at"), "size", (F.col("tree_at") - 1).alias("tree_at")), "tree-leaves",
    )
    own = witnesses(leaves.select("tree", "at", "size", F.col("leaf").alias("node"))).withColumnRenamed("root", "subroot")
    subroots = leaves.where("at = 0").join(own, ["tree", "at"]).select(F.lit(0).cast("long").alias("tree"), F.col("tree_at").alias("at"), F.col("subroot").alias("node"))
    subroots = subroots.withColumn("size", F.lit(trees.count()).cast("long"))
    top = witnesses(subroots).select(F.col("at").alias("tree_at"), F.col("siblings").alias("tree_siblings"), "root")
    return leaves.join(own, ["tree", "at"]).join(top, "tree_at").select(
        "record", "at", "siblings", "subroot", "tree_at", "tree_siblings", "root"
    )


def fold(leaf: Column, at: Column, siblings: Column) -> Column:
    """The root that follows from a leaf, its place and its witness."""
    start = F.struct(leaf.alias("node"), at.cast("long").alias("at"))
    def up(below: Column, sibling: Column) -> Column:
        pair = F.when(below["at"] % 2 == 1, F.concat(sibling, below["node"])).otherwise(F.concat(below["node"], sibling))
        return F.struct(F.sha2(pair, 256).alias("node"), F.shiftright(below["at"], 1).alias("at"))
    return F.aggregate(siblings, start, up, lambda top: top["node"])
