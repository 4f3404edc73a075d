"""Line de-duplication that can take documents back out again.

The index of a growing corpus holds, by shard of the line keys:

- an exact table with one reference for each line and document, from which
  the number of documents with a line follows;
- a cuckoo filter of the lines that occur in too many documents. It costs two
  bytes a line, and lines can be deleted from it.

Inserting or deleting documents appends to the references, and puts into the
filters, or takes out, the lines that have crossed the threshold. Cleaning a
text asks the filter first, so only lines that may be frequent are looked up
in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged

SHARDS = 256
SLOTS = 4
_KICKS = 200
_BLANKS = " \t\n\x0b\f\r"
_FILTER_BYTES = 64 << 20  # beyond this size, lines go to the exact table directly


class CuckooFilter:
    """A set of 64-bit keys in ``table``, by 16-bit marks in one of two buckets each."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((1, SLOTS), np.uint16) if table is None else table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room for ``keys`` and as many again."""
        size = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) * 2 / SLOTS))))
        while True:
            new = cls(np.zeros((size, SLOTS), np.uint16))
            if all(new.insert(k) for k in keys.tolist()):
                return new
            size *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        mark = (keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = keys & np.uint64(len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mark * np.uint64(0x5BD1E995) & np.uint64(len(self.table) - 1))

    def insert(self, key: int) -> bool:
        """Add a key; False if no room was found, when the filter must be made anew."""
        mark, first, second = (x[0] for x in self._places(np.array([key])))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for kick in range(_KICKS):
            slot = kick % SLOTS
            mark, self.table[bucket, slot] = np.uint64(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> None:
        """Take out a key that was inserted."""
        mark, first, second = (x[0] for x in self._places(np.array([key])))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key whether it may be in the set; never False for one that is."""
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)


def lines_of(text: Column) -> Column:
    """The lines of a text; an empty or null text is one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(_BLANKS)), capitals, capitals.lower())


def _hashes(key: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("check"))


class LineIndex:
    """Lines of at least ``min_chars`` code points, over documents with a doc_id."""

    def __init__(self, folder: str, min_docs: int = 5, min_chars: int = 40):
        self.folder, self.min_docs, self.min_chars = folder, min_docs, min_chars
        self.changes, self.frequent, self.filters = 0, None, None

    def _keys(self, docs: DataFrame) -> DataFrame:
        keys = F.filter(F.transform(lines_of(F.col("text")), line_key), lambda k: F.char_length(k) >= self.min_chars)
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_distinct(F.transform(keys, _hashes)).alias("keys"))

    def _references(self, spark) -> DataFrame:
        return spark.read.parquet(*[f"{self.folder}/references/{k}" for k in range(self.changes)])

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``. A document's doc_id must not be in the index yet."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out that were inserted with these texts."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        docs = docs.where("doc_id is not null")
        lines = self._keys(docs).select("doc_id", F.explode("keys").alias("k"))
        if docs.groupBy(F.col("doc_id").cast("long")).count().where("count > 1").take(1):  # else no reference occurs twice
            lines = lines.distinct()
        lines.select("k.key", "k.check", "doc_id", F.lit(sign).cast("byte").alias("change")).write.parquet(
            f"{self.folder}/references/{self.changes}"
        )
        self.changes += 1
        live = self._references(docs.sparkSession)
        if self.changes > 1:
            live = live.groupBy("key", "check", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
        before = self.frequent
        self.frequent = staged(
            live.groupBy("key", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
            .where(F.col("docs") >= self.min_docs), "frequent-lines",
        )
        self._update_filters(before)

    def _update_filters(self, before: DataFrame | None) -> None:
        """Bring each shard's filter up to date; a full one is made anew from the exact table."""
        shard = F.pmod("check", F.lit(SHARDS)).cast("int").alias("shard")
        now = self.frequent.select(shard, "key", "check", F.lit(1).alias("now"))
        was = self.frequent.limit(0) if before is None else before
        lines = now.join(was.select("key", "check", F.lit(1).alias("was")), ["key", "check"], "full").select(
            shard, "key", F.coalesce("now", F.lit(0)).alias("now"), F.coalesce("was", F.lit(0)).alias("was")
        )

        def update(lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            if lines.empty:
                return old
            keys, now, was = (lines[c].to_numpy() for c in ("key", "now", "was"))
            table = CuckooFilter(np.frombuffer(old["filter"][0], np.uint16).reshape(-1, SLOTS).copy()) if len(old) else None
            if table:
                for key in keys[(was > now)].tolist():
                    table.delete(key)
            if not table or not all(table.insert(k) for k in keys[now > was].tolist()):
                table = CuckooFilter.of(keys[now == 1])
            return pd.DataFrame({"shard": [int(lines["shard"][0])], "filter": [table.table.tobytes()]})

        schema = "shard int, filter binary"
        old = self.filters if self.filters is not None else lines.sparkSession.createDataFrame([], schema)
        self.filters = staged(lines.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(update, schema), "line-filters")

    def _maybe_frequent(self, lines: DataFrame) -> DataFrame:
        """Of each document's line keys, those that its shard's filter holds."""
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        if size > _FILTER_BYTES:
            return lines
        tables = {r["shard"]: CuckooFilter(np.frombuffer(r["filter"], np.uint16).reshape(-1, SLOTS)) for r in self.filters.collect()}

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                key, shard, held = batch["key"].to_numpy(), batch["check"].to_numpy() % SHARDS, np.zeros(len(batch), bool)
                order = np.argsort(shard, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(part) and (table := tables.get(int(shard[part[0]]))):
                        held[part] = table.contains(key[part])
                yield batch[held]

        return lines.mapInPandas(ask, lines.schema)

    def clean(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs``, frequent lines removed from the text except in
        the largest doc_id that holds them, with ``n_lines`` and ``n_dropped``.

        Other lines stay as they are. Rows with a null doc_id keep all lines,
        rows that share a doc_id lose the same ones, and a null text turns
        into an empty one. Added columns replace columns of the same names.
        """
        lines = self._keys(docs.where("doc_id is not null")).select("doc_id", F.explode("keys").alias("k")).select("doc_id", "k.*")
        drop = (
            self._maybe_frequent(lines).join(self.frequent, ["key", "check"]).where("doc_id < last")
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("key", "check")).alias("_drop"))
        )
        columns = docs.drop("n_lines", "n_dropped").columns
        rows = docs.select(F.struct(*columns).alias("row"))  # no name can clash with those used here
        lines = lines_of(F.col("row.text"))
        stay = F.when(F.col("_drop").isNull(), lines).otherwise(
            F.filter(lines, lambda line: (F.char_length(line) < self.min_chars) | ~F.array_contains("_drop", _hashes(line_key(line))))
        )
        return (
            rows.join(drop, F.col("row.doc_id").cast("long") == F.col("_id"), "left").withColumn("_stay", stay)
            .select(
                *[F.array_join("_stay", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
                F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size("_stay")).cast("long").alias("n_dropped"),
            )
        )
