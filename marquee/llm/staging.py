"""Helpers shared by the corpus operations: staged tables, groups dealt out in
bounded blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.workspace import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner exact sizes, so that it broadcasts small tables only.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_direction(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not all zero, every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_blocks(items: DataFrame, key: str, spread: str, size: int) -> DataFrame:
    """Split the rows of frequent keys so that no task needs a whole group.

    A key with more than ``size`` rows gets blocks of about ``size`` rows, and
    every row is repeated for each pairing of its block with another one. Rows
    that must be compared share (``key``, ``block_a``, ``block_b``); ``block``
    is a row's own block. Rows of one block meet in the pairing with itself.
    ``spread`` names the column whose hash assigns blocks.
    """
    large = staged(
        items.groupBy(key).count().where(F.col("count") > size)
        .select(key, F.ceil(F.col("count") / size).cast("int").alias("blocks")), "large-keys",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        items.join(large, key, "left")
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), spread), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key that has two or more, from batches sorted by the (integer) keys."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(starts, starts[1:], strict=False):
            if end - start > 1:
                yield batch.iloc[start:end]
        held = batch.iloc[starts[-1]:]
    if held is not None and len(held) > 1:
        yield held


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a[i] - b[i]: the smallest node each one is linked to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new[root]


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) for
    each node, the component being its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The table
    never has more rows than there are links, and frequent nodes meet plain
    joins, whose skewed partitions Spark splits.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    edges, seen = staged(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "lowest")
        large = staged(
            both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links",
        )
        lowest = staged(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
