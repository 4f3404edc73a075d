"""Nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours and the
graph cut into equal parts with few links between them. A small network learns
to tell from a vector in which parts its neighbours lie. It assigns every
vector to its most probable part and routes each query to several parts, whose
vectors are then compared exactly. How many parts is settled on sample vectors
that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import is_direction, staged

SAMPLE = 8192
TARGET_RECALL = 0.97
BLOCK_ROWS = 16384
QUERY_ROWS = 4096
_NEIGHBOURS = 10
_HIDDEN = 128
_NOTHING = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k rows nearest to each query, in no order."""
    found = []
    for part in np.array_split(queries, max(1, len(queries) // 256)):
        away = (rows * rows).sum(axis=1) - 2 * part @ rows.T
        found.append(np.argpartition(away, min(k, len(rows)) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def cut_graph(neighbours: np.ndarray, parts: int, seed: int = 3) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size.

    Halves each part along the slowest mode of a random walk on its links,
    which differs little between linked nodes.
    """
    n, rng = len(neighbours), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()
    part = np.zeros(n, int)
    for _ in range(parts.bit_length() - 1):
        inside = part[a] == part[b]
        u, v = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree, size = np.bincount(u, minlength=n) + 1.0, np.bincount(part)
        x = rng.normal(size=n)
        for _ in range(60):
            x = x - (np.bincount(part, x * degree) / np.bincount(part, degree))[part]
            x = 0.5 * x + 0.5 * (np.bincount(u, x[v], n) + x) / degree
            x /= np.sqrt(np.bincount(part, x * x) + 1e-300)[part]
        order = np.lexsort((x, part))
        place = np.empty(n, int)
        place[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (place >= (size[part] + 1) // 2)
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]
    probes: int = 1

    def odds(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def parts(self, x: np.ndarray) -> np.ndarray:
        """The parts for each vector, most probable first."""
        return np.argsort(-self.odds(x), axis=1, kind="stable")


def fit(sample: np.ndarray, parts: int, passes: int = 40, seed: int = 3) -> Router:
    """Learn the parts on three quarters of the sample; settle the number of probes on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    seen, unseen = sample[order[len(sample) // 4:]], sample[order[: len(sample) // 4]]
    k = min(_NEIGHBOURS, len(seen))
    near = nearest(seen, seen, k)
    part = cut_graph(near, parts)
    goal = np.stack([(part[near] == p).mean(axis=1) for p in range(parts)], axis=1)
    centre, scale = seen.mean(axis=0), float(seen.std()) or 1.0
    shape = ((sample.shape[1], _HIDDEN), (_HIDDEN,), (_HIDDEN, parts), (parts,))
    layers = [rng.normal(size=s) * (2 / s[0]) ** 0.5 if len(s) == 2 else np.zeros(s) for s in shape]
    router, x = Router(centre, scale, layers), (seen - centre) / scale
    mean, square, step = [np.zeros(s) for s in shape], [np.zeros(s) for s in shape], 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            odds = hidden @ layers[2] + layers[3]
            share = np.exp(odds - odds.max(axis=1, keepdims=True))
            off = (share / share.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
            back = off @ layers[2].T * (hidden > 0)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(axis=0), hidden.T @ off, off.sum(axis=0))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope**2 - square[i])
                layers[i] -= 0.003 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    if len(unseen):
        rank = np.argsort(router.parts(unseen), axis=1)  # of each part, for each query
        lies = router.parts(seen)[:, 0][nearest(unseen, seen, k)]
        needed = np.sort(np.take_along_axis(rank, lies, axis=1).ravel())
        router.probes = int(needed[min(len(needed) - 1, int(np.ceil(TARGET_RECALL * len(needed))))]) + 1
    return router


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of these rows other than itself, by exact distance."""
    x, ids, found = np.stack(rows["embedding"].to_numpy()), rows["vec_id"].to_numpy(), []
    squares = (x * x).sum(axis=1)
    for query_id, q in zip(queries["vec_id"].tolist(), queries["embedding"], strict=True):
        away = squares - 2 * (x @ q) + q @ q
        own = ids == query_id
        away[own] = np.inf
        some = min(k, len(x) - int(own.sum()))
        if some > 0:
            # Rounding may swap near ties: everything about as near as the k-th is measured again.
            bound = np.partition(away, some - 1)[some - 1]
            near = np.flatnonzero((away <= bound + 1e-9 * (squares.max() + q @ q)) & ~own)
            score = np.sqrt(((x[near] - q) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else _NOTHING


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query.

    ``is_query`` is a condition on the rows. ``score`` is the Euclidean
    distance; ties go to the smaller vec_id, and a query never finds its own
    id. Rows take no part whose vector is null or zero or holds null or
    non-finite components, nor those with a null vec_id or a vector length
    other than the sample's most frequent one. The network is fitted on the
    ``SAMPLE`` vectors whose ids have the smallest hashes; every row is indexed.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(is_direction(F.col("embedding")) & F.col("vec_id").isNotNull())
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE).toPandas()["embedding"]
    size = int(sample.map(len).mode().max()) if len(sample) else 0
    result = "query_id long, vec_id long, score double"
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    if not size:
        return ranked(vectors.sparkSession.createDataFrame([], result))
    rows = rows.where(F.size("embedding") == size)
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts = 1 << int(np.clip(np.log2(max(1, count / 4096)), 3, 7))
    router = fit(np.stack(sample[sample.map(len) == size].to_numpy()), parts if len(sample) >= 16 * parts else 1)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = router.parts(np.stack(batch["embedding"].to_numpy()))
                batch["parts"] = [own if asks else own[:1] for own, asks in zip(order, batch["asks"], strict=True)]
                yield batch

    routed = staged(rows.mapInPandas(route, "vec_id long, embedding array<double>, asks boolean, parts array<int>"), "routed-vectors")
    # Large parts are searched in blocks, and so are many queries.
    held = {r["part"]: r["count"] for r in routed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    blocks = {part: -(-n // BLOCK_ROWS) for part, n in held.items()}

    def enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries go to the settled number of parts, and on until these hold k rows beside the query's own."""
        for batch in batches:
            for i, order in enumerate(parts := batch["parts"].tolist()):
                rows = np.cumsum([held.get(part, 0) for part in order])
                parts[i] = order[: max(router.probes, int(np.searchsorted(rows, k + 1)) + 1)]
            yield batch.assign(parts=parts)

    turns = max(1, -(-asking // QUERY_ROWS))
    of = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    spread = lambda label, n: F.pmod(F.xxhash64(F.lit(label), "vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    stored = routed.withColumn("part", F.col("parts")[0]).withColumn("block", spread("row", of[F.col("part")])).withColumn("turn", every(F.lit(turns)))
    asked = (
        routed.where("asks").mapInPandas(enough, routed.schema).withColumn("part", F.explode("parts")).where(of[F.col("part")].isNotNull())
        .withColumn("block", every(of[F.col("part")])).withColumn("turn", spread("query", F.lit(turns)))
    )
    key, columns = ["part", "block", "turn"], ["part", "block", "turn", "vec_id", "embedding"]

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _closest(queries, rows, k) if len(rows) and len(queries) else _NOTHING

    found = stored.select(*columns).groupBy(*key).cogroup(asked.select(*columns).groupBy(*key)).applyInPandas(search, result)
    return ranked(found)
