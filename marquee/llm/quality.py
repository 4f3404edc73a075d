"""Quality scores by logistic regression on hashed word n-grams.

The model is a vector of ``2**BITS`` weights, fitted with follow-the-
regularised-leader updates on a bounded sample of labelled documents. A
document's score is the sparse dot product of the weights with its n-gram
counts, scaled by its length, so it only takes one pass over the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
KEEP_SCORE = 0.7
_REPEATED = 0
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_KNOWN_TOKENS = 300_000  # per worker process; then the memory is emptied


class _Hashes(dict):
    """Token hashes, remembered."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _KNOWN_TOKENS:
            self.clear()
        self[token] = value = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def features(text: str | None) -> np.ndarray:
    """Weight positions of all words, punctuation runs and pairs of neighbours in ``text``.

    Each pair that the text already held counts at ``_REPEATED`` as well, so
    that repetition shows whatever the words are.
    """
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) >> np.uint64(64 - BITS)
    repeats = np.full(len(pairs) - len(np.unique(pairs)), _REPEATED, np.uint64)
    return np.concatenate([single & np.uint64((1 << BITS) - 1), pairs, repeats]).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, places: np.ndarray) -> float:
        margin = self.bias + float(self.weights[places].sum(dtype=np.float64)) / max(1.0, len(places)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(examples: list[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.2, beta: float = 0.5,
        l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> QualityModel:
    """Fit with per-coordinate follow-the-regularised-leader updates.

    Without examples nothing speaks against any document, and all score 1.
    """
    size = (1 << BITS) + 1  # the last place is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = []
    for places, label in examples:
        at, counts = np.unique(places, return_counts=True)
        rows.append((np.append(at, size - 1), np.append(counts / max(1.0, len(places)) ** 0.5, 1.0), label))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -50, 50))) - label) * values
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    w = weights(slice(None))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]) if rows else 50.0)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 8000) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents outside the held-out fold.

    The examples are the labelled rows with the smallest hashes of their
    doc_id, each with its whole text; only their hashed n-grams reach the
    driver. Rows without a label or doc_id are not used.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "places": [features(t) for t in batch["text"]]})

    examples = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples rows
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInPandas(hashed, "quality int, places array<int>")
    )
    rows = [(np.asarray(r["places"], np.int32), r["quality"]) for r in examples.toLocalIterator()]
    rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[1]))  # whatever the order of partitions
    return fit(rows)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1 (higher: better).

    Only the text is scored. Null and empty texts get the score of the bias
    alone. A column of the same name is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(features(t)) for t in texts], dtype="float64")

    return docs.withColumn("quality_score", scored(F.col("text").cast("string")))
