"""Near-duplicate vectors by hashing to cells of the E8 lattice.

Each table projects the vectors to eight random dimensions and decodes them to
the nearest point of the densest lattice there. A vector also visits the cells
next to its own that are nearest to it. Two vectors meet where one visits the
other's cell; the cosine then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from marquee.llm.staging import components, in_blocks, is_direction, roots, runs, staged

TABLES = 6
VISITS = 3
#: Finds over 99 % of the pairs at cosine 0.9, and more of those above.
CELLS_PER_UNIT = 5.0 / 8.0
BLOCK_ROWS = 1024
_VECTORS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1 << 18


def shortest_steps() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array([*whole, *halves], float)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: whole numbers of even sum, or all of them plus a half."""

    def even_sum(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        rest = y - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return point

    a, b = even_sum(x), even_sum(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def directions(vectors: pd.Series) -> np.ndarray:
    """The vectors, all of one length, scaled to length 1 in double precision."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1)[:, None]
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def cells(directions: np.ndarray, seed: int = 5) -> np.ndarray:
    """Numbers of the cells of each unit vector, by table; the first of each table is its own.

    They are 32-bit hashes: cells that share a number are compared as one.
    """
    size = directions.shape[1]
    rng, steps, found = np.random.default_rng([seed, size]), shortest_steps(), []
    weights = np.random.default_rng(seed).integers(1, 1 << 62, 9, dtype=np.int64) | 1
    for table in range(TABLES):
        basis = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
        x = directions @ basis * (CELLS_PER_UNIT * max(size, 8) ** 0.5)
        own = nearest_point(x)
        near = np.argsort(-((x - own) @ steps.T), axis=1, kind="stable")[:, :VISITS]
        points = np.concatenate([own[:, None], own[:, None] + steps[near]], axis=1)
        mixed = (2 * points).astype(np.int64) @ weights[:8] + np.array([table + TABLES * size]) * weights[8:]
        found.append((mixed ^ (mixed >> 29)).astype(np.int32))
    return np.stack(found, axis=1)


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of vectors with these cells, the one cell in which the pair counts."""
    a_in_b = (a[:, :, :1] == b).any(axis=2)
    meets = a_in_b | (b[:, :, :1] == a).any(axis=2)
    row, table = np.arange(len(a)), meets.argmax(axis=1)
    return np.where(a_in_b[row, table], a[row, table, 0], b[row, table, 0])


def _links(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among the vectors that share a cell: each vector's number of
    partners, copies included, and the smallest vector it is linked to."""
    group = group.sort_values("vec_id")
    x = directions(group["embedding"])
    where = np.stack(group["cells"].to_numpy()).reshape(len(x), TABLES, -1)
    key, own, copies, ids = group["key"].iloc[0], group["block"].to_numpy(), group["copies"].to_numpy(), group["vec_id"].to_numpy()
    a, b = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
    if group["block_a"].iloc[0] != group["block_b"].iloc[0]:
        a, b = a[own[a] != own[b]], b[own[a] != own[b]]
    home = (where[:, :, 0] == key).any(axis=1)
    a, b = a[home[a] | home[b]], b[home[a] | home[b]]
    here = [_first_meeting(where[a[k:k + _PAIRS_AT_ONCE]], where[b[k:k + _PAIRS_AT_ONCE]]) == key for k in range(0, len(a), _PAIRS_AT_ONCE)]
    here = np.concatenate([np.zeros(0, bool), *here])
    a, b = a[here], b[here]
    n = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    linked = n > 0
    return pd.DataFrame({"a": ids[linked], "b": ids[roots(len(x), a, b)][linked], "n": n[linked].astype(np.int64)})


def vector_groups(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors of cosine ``min_cosine`` or more are linked, if the tables found
    them. ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks the rows that have it. Equal vectors are compared once and
    counted as often as they occur. Vectors that are null or zero, or hold
    null or non-finite components, are linked to nothing, like vectors of
    different length. Columns other than vec_id and embedding are not read.
    """
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    usable = is_direction(F.col("embedding")) & F.col("vec_id").isNotNull()
    distinct = staged(
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.arange(len(batch)) // _VECTORS_AT_ONCE
            for _, same in batch.groupby([part, batch["embedding"].map(len).to_numpy()]):
                yield same.assign(cells=list(cells(directions(same["embedding"])).reshape(len(same), -1)))

    # Spark copies each vector to its cells after this, and counts the cells without reading the vectors.
    placed = staged(distinct.mapInPandas(visit, StructType([*distinct.schema, StructField("cells", ArrayType(IntegerType()))])), "vector-cells")
    visits = placed.withColumn("size", F.size("embedding")).withColumn("key", F.explode(F.array_distinct("cells")))
    order = ["key", "size", "block_a", "block_b"]
    dealt = in_blocks(visits, "key", "vec_id", BLOCK_ROWS).repartition(*order).sortWithinPartitions(*order)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, order):
            yield _links(group, min_cosine)

    links = staged(dealt.mapInPandas(link, "a long, b long, n long"), "vector-links")
    partners = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("partners"))
    groups = components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    known = staged(
        distinct.join(partners, "vec_id", "left").join(groups, "vec_id", "left").select(
            F.col("embedding").alias("of"), (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
        ), "vector-groups",
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, usable & (F.col("embedding") == F.col("of")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
