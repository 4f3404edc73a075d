"""Passages that a corpus holds more than once, down to the byte.

A byte is removed if a string of ``width`` bytes that also starts somewhere
else covers it. To find these strings without sorting every suffix of the
corpus in one place, each string is filed under its anchor, the short piece in
it with the smallest hash: equal strings have equal anchors at equal places.
Consecutive strings with one anchor form a segment. Then, anchor by anchor:

- an anchor that occurs once has no repeated strings;
- if all its segments are equal, all their strings are repeated;
- otherwise the segments' suffixes are sorted. In suffix order, the nearest
  neighbours with a smaller position hold a suffix's longest previous factor,
  so a string occurs earlier if and only if it equals one of theirs. The same
  in reverse finds later occurrences.

Anchors with very many different segments are filed anew under whole strings,
which Spark counts without bringing them together.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged

_PIECE = 32
_SUFFIX_BYTES = 1 << 18  # sorted at once
_MANY = 4096  # segments of an anchor that one task compares
_ALL = 1 << 30
_DOC = "doc_id long, mark long"
_TEXT_BYTES = 1 << 15  # of short texts, segmented at once

Segments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each string of ``width`` bytes."""
    h, span = data.astype(np.uint64) + np.uint64(1), 1
    while span < width:
        step = min(span, width - span)
        longer = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * span)
        longer += h[step:]
        longer ^= longer >> np.uint64(29)
        h = longer
        span += step
    return h * np.uint64(0xBF58476D1CE4E5B9)


def segments(texts: Iterable[bytes], width: int) -> Iterator[Segments]:
    """The segments of each text: anchor hash, segment hash, and the first and
    last start of their strings. Short texts are worked on together."""
    held, size = [], 0
    for data in texts:
        held.append(data)
        size += len(data)
        if size >= _TEXT_BYTES:
            yield from _segments(held, width)
            held, size = [], 0
    yield from _segments(held, width)


def _segments(texts: list[bytes], width: int) -> Iterator[Segments]:
    data = b"".join(texts)
    if len(data) < width:
        yield from [(np.zeros(0, np.int64),) * 4] * len(texts)
        return
    piece = min(_PIECE, 1 << (width.bit_length() - 1))
    h = _hashes(np.frombuffer(data, np.uint8), piece)
    # The smallest hash of each string; of equal ones the last.
    low = np.uint64(0xFFFFFFFF)
    least = (h & ~low) | (low - np.arange(len(h), dtype=np.uint64))
    span, pieces = 1, width - piece + 1
    while span < pieces:
        step = min(span, pieces - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # Strings that run over the end of a text don't count; no two texts share an anchor.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    start = np.flatnonzero(np.arange(len(least)) + width <= np.repeat(ends, sizes)[: len(least)])
    anchor = (low - (least[start] & low)).astype(np.int64)
    new = np.append(True, np.diff(anchor) != 0)[: len(anchor)]
    first, last, at = start[new], start[np.append(new[1:], True)[: len(anchor)]], anchor[new]
    whole = np.array(
        [xxhash.xxh64_intdigest(data[a:b + width], c - a) for a, b, c in zip(first.tolist(), last.tolist(), at.tolist(), strict=True)], np.uint64
    ).view(np.int64)
    gram, begins = h[at].view(np.int64), ends - sizes
    for begin, a, b in zip(begins.tolist(), np.searchsorted(first, begins).tolist(), np.searchsorted(first, ends).tolist(), strict=True):
        yield gram[a:b], whole[a:b], first[a:b] - begin, last[a:b] - begin


def repeated_ranks(data: bytes, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings at ``starts`` may be repeated, and the place of
    these in sorted order; equal strings rank alike."""
    hashes = _hashes(np.frombuffer(data, np.uint8), width)[starts]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    held = np.sort(order[np.append(same, False) | np.append(False, same)])
    strings = [data[i:i + width] for i in starts[held].tolist()]
    places = {string: k for k, string in enumerate(sorted(set(strings)))}
    return held, np.fromiter(map(places.__getitem__, strings), np.int64, len(strings))


def has_previous(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each string whether an equal one has a smaller position.

    Looks at the longest previous factors: in suffix order, the nearest entry
    on either side whose position is smaller.
    """
    order = np.lexsort((position, rank))
    found = np.zeros(len(rank), bool)
    for suffixes in (order, order[::-1]):
        place = np.append(position[suffixes], np.iinfo(np.int64).min)  # the last entry ends every search
        near = np.arange(len(suffixes)) - 1
        while (far := place[near] >= place[:-1]).any():
            near[far] = near[near[far]]
        held = near >= 0
        found[suffixes[held]] |= rank[suffixes[held]] == rank[suffixes[near[held]]]
    return found


def _compare(group: pd.DataFrame, width: int, keep_first: bool) -> pd.DataFrame:
    """Which strings of these segments are repeated, as ranges of string numbers."""
    group = group.sort_values(["doc_id", "mark", "start"], na_position="last")
    sizes = group["bytes"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    counts = sizes - width + 1
    row = np.repeat(np.arange(len(group)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    held, rank = repeated_ranks(b"".join(group["bytes"]), (ends - sizes)[row] + number, width)
    repeated = has_previous(rank, held)
    if not keep_first:
        repeated |= has_previous(rank, -held)
    row, number = row[held[repeated]], number[held[repeated]]
    begins = np.append(True, (np.diff(row) != 0) | (np.diff(number) != 1))[: len(row)]
    ends = np.append(begins[1:], True)[: len(row)]
    return group[["doc_id", "mark", "gram", "segment"]].iloc[row[begins]].assign(first=number[begins], last=number[ends])


def _filed(docs: DataFrame, width: int) -> DataFrame:
    """The different segments of each document, and where they first start."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 4, *segments(batch["data"], width)]
            row = np.repeat(np.arange(len(batch)), [len(p[0]) for p in parts[1:]])
            gram, segment, start, _ = map(np.concatenate, zip(*parts, strict=True))
            marks = np.array([zlib.crc32(data) for data in batch["data"]], np.int64)
            found = pd.DataFrame({"row": row, "doc_id": batch["doc_id"].astype("Int64").array[row], "mark": marks[row], "gram": gram, "segment": segment, "start": start})
            key = ["row", "gram", "segment"]
            found["n"] = found.duplicated(key, keep=False) + 1
            yield found.drop_duplicates(key).drop(columns="row")

    return docs.select("doc_id", "data").mapInPandas(file, f"{_DOC}, gram long, segment long, start long, n int")


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with what was found for them."""
    found = found.withColumnsRenamed({"doc_id": "of", "mark": "of_mark"})
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left")


def repeated_strings(docs: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """(doc_id, mark, gram, segment, first, last): the strings to remove, by their
    numbers, at the first place where a document has the segment. Documents without
    rows here have nothing to remove.

    ``docs`` always joins in the same form, so that Spark shuffles the texts once.
    """
    filed = _filed(docs, width)
    place = F.struct("doc_id", "mark", "start")
    grams = staged(
        filed.groupBy("gram").agg(F.sum("n").alias("total"), F.min("segment").alias("a"), F.max("segment").alias("b"), F.min(place).alias("first"))
        .where("total > 1").select("gram", (F.col("a") == F.col("b")).alias("alike"), (F.col("total") > _MANY).alias("many"), "first"), "anchors",
    )
    found = staged(filed.join(grams, "gram"), "repeated-anchors")
    key = ["doc_id", "mark", "gram", "segment"]
    whole = found.where("alike").where(~place.eqNullSafe(F.col("first")) if keep_first else F.lit(True)).select(*key, F.lit(0).alias("first"), F.lit(_ALL).alias("last"))
    schema = f"{_DOC}, gram long, segment long, start long, bytes binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, batch = [], batch[batch["gram"].notna()]
            for (doc_id, mark, data, grams, parts), places in zip(batch.itertuples(index=False), segments(batch["data"], width), strict=True):
                wanted = set(zip(grams.tolist(), parts.tolist(), strict=True))
                for gram, segment, first, last in zip(*(x.tolist() for x in places), strict=True):
                    if (gram, segment) in wanted:
                        wanted.remove((gram, segment))  # only the first place in the text
                        rows.append((doc_id, mark, gram, segment, first, data[first:last + width]))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    def cuts(found: DataFrame) -> DataFrame:
        wanted = found.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("gram", "segment")).alias("open"))
        return _with(docs, wanted).select("doc_id", "mark", "data", "open.gram", "open.segment").mapInPandas(cut, schema)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held):
                last = held["gram"] == held["gram"].iloc[-1]
                yield from compared(held[~last])
                held = held[last]
        if held is not None:
            yield from compared(held)

    def compared(whole: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Small parts are sorted faster; an anchor's segments stay together."""
        part = whole["bytes"].map(len).cumsum().groupby(whole["gram"]).transform("first") // _SUFFIX_BYTES
        for _, group in whole.groupby(part):
            yield _compare(group, width, keep_first)

    few = cuts(found.where("not alike and not many")).repartition("gram").sortWithinPartitions("gram").mapInPandas(
        compare, f"{_DOC}, gram long, segment long, first int, last int"
    )
    strings = cuts(found.where("not alike and many")).select(*key, "start", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - width)).alias("number"))
    strings = strings.withColumn("string", F.substring("bytes", F.col("number") + 1, F.lit(width))).select(
        *key, "number", F.struct("doc_id", "mark", F.col("start") + F.col("number")).alias("place"),
        F.xxhash64("string").alias("x"), F.xxhash64(F.lit(1), "string").alias("y"),
    )
    again = strings.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1").drop("n")
    many = strings.join(again, ["x", "y"]).where(~F.col("place").eqNullSafe(F.col("first")) if keep_first else F.lit(True))
    # No strings, but texts that repeat a segment of their own must be among the results.
    own = found.where("n > 1").select(*key, F.lit(0).alias("first"), F.lit(-1).alias("last"))
    return whole.union(own).union(few).union(many.select(*key, F.col("number").alias("first"), F.col("number").alias("last")))


def without_repeats(docs: DataFrame, width: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``docs``.

    Texts are taken as UTF-8 bytes, a null one as empty. ``spans`` lists the
    removed runs as (start, end), and ``kept`` is what remains, as bytes. With
    ``keep_first``, the first occurrence of a string stays, by doc_id and then
    place; without it, all go. Matches never cross documents, and strings are
    judged on the original text. Equal rows are copies of each other. Columns
    other than doc_id and text are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("data"))
    docs = docs.withColumn("mark", F.crc32("data"))
    remove = repeated_strings(docs, width, keep_first).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("gram", "segment", "first", "last")).alias("remove")
    )
    found = _with(docs, remove).select("doc_id", "data", "remove.gram", "remove.segment", "remove.first", "remove.last")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = segments(batch["data"][batch["gram"].notna()], width)
            yield pd.DataFrame(
                [
                    (doc_id, len(data), *(([], data) if remove[0] is None else _remaining(data, next(places), remove, width, keep_first)))
                    for doc_id, data, *remove in batch.itertuples(index=False)
                ],
                columns=["doc_id", "n_bytes", "spans", "kept"],
            ).astype({"doc_id": "Int64"})

    return found.mapInPandas(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _remaining(data: bytes, places: Segments, remove: list[np.ndarray], width: int, keep_first: bool) -> tuple[list[dict], bytes]:
    """The removed runs of a text, and the bytes that remain."""
    strings = defaultdict(list)
    for gram, segment, *numbers in zip(*(x.tolist() for x in remove), strict=True):
        strings[gram, segment].append(numbers)
    starts, seen = np.zeros(len(data), np.int32), {}
    gram, segment, first, last = (x.tolist() for x in places)
    for key, a, b in zip(zip(gram, segment, strict=True), first, last, strict=True):
        again = key in seen  # a second place in the same text repeats the first
        if again and not keep_first:
            starts[seen[key][0]:seen[key][1] + 1] = 1
        seen.setdefault(key, (a, b))
        for x, y in [(0, _ALL)] if again else strings.get(key, ()):
            starts[a + x:min(a + y, b) + 1] = 1
    begun = np.cumsum(starts)
    begun[width:] -= begun[:-width].copy()  # of the strings over each byte
    edges = np.flatnonzero(np.diff(begun > 0, prepend=False, append=False))
    spans = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
    return spans, np.frombuffer(data, np.uint8)[begun == 0].tobytes()
