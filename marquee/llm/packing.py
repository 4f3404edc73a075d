"""Packing documents into as few fixed-length training sequences as possible.

The packing is planned on the counts of piece lengths, of which there are no
more than the sequence has tokens, however large the corpus is:

1. Long pieces are sorted and cut into groups of equal cardinality, and count
   as long as the longest of their group.
2. For these few sizes, column generation finds how often to use which
   combination in one sequence.
3. Actual pieces take the places: each place the longest piece that leaves room
   for the others. A combination is used as long as such pieces fill sequences.
4. The remaining pieces go, longest first, where they fit best.

The plan says for each length which of its pieces go where. Spark numbers the
pieces of each length by prefix sums over partitions and looks the places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.encoding import encoder
from marquee.llm.staging import staged

GROUPS = 32
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (one a column) and how often to use each, to cover
    ``demand`` with the fewest sequences, fractions allowed.

    Simplex steps with one column at a time: the next one is the combination
    that is worth most at the current prices, found as a knapsack.
    """
    columns = np.diag(capacity // sizes).astype(float)
    uses = demand / np.diag(columns)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fit = np.flatnonzero(sizes <= room)
            worth = best[room - sizes[fit]] + prices[fit]
            k = int(worth.argmax())
            best[room], pick[room] = (worth[k], fit[k]) if worth[k] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-9:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if pick[room] < 0:
                room -= 1
            else:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        change = np.linalg.solve(columns, column)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses = np.maximum(uses - step * change, 0)
        columns[:, leaves], uses[leaves] = column, step
    return columns.astype(int), uses


class _Plan:
    """Places for runs of equally long pieces.

    Each row of ``places`` sends pieces number ``first`` up to the next row's
    ``first`` of one length to consecutive sequences from ``sequence`` on,
    ``each`` to a sequence, from position ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.next = capacity, dict(counts), dict.fromkeys(counts, 0)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def put(self, length: int, sequence: int, count: int, each: int, offset: int) -> None:
        self.places.append((length, self.next[length], sequence, each, offset))
        self.next[length] += count * each
        self.left[length] -= count * each

    def choose(self, sizes: list[int], waiting: np.ndarray) -> list[int]:
        """For each size the longest piece that leaves room for the sizes after it."""
        chosen, room = [], self.capacity - sum(sizes)
        for size in sizes:
            room += size
            fits = waiting[room::-1].copy()
            for k in set(chosen):
                if k <= room and chosen.count(k) == self.left[k]:
                    fits[room - k] = False
            if not fits.any():
                break
            chosen.append(room - int(fits.argmax()))
            room -= chosen[-1]
        return chosen

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> pd.DataFrame:
    """Plan places for ``counts[length]`` pieces of each length."""
    todo = _Plan({k: v for k, v in counts.items() if v}, capacity)
    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    long = sorted((k for k in todo.left if k > capacity // 8), reverse=True)
    total = sum(todo.left[k] for k in long)
    if long:
        members, size, seen, last = defaultdict(list), 0, 0, -1
        for k in long:  # a length belongs to the group in which its first piece falls
            group = seen * groups // total
            size = size if group == last else k
            members[size].append(k)
            last, seen = group, seen + todo.left[k]
        sizes = np.array(list(members))
        demand = np.array([sum(todo.left[k] for k in members[s]) for s in sizes], float)
        columns, uses = combinations(sizes, demand, capacity)
        waiting = np.zeros(capacity + 1, bool)
        waiting[long] = True
        for column, count in zip(columns.T, (uses + 1e-6).astype(int).tolist(), strict=True):
            while count:
                chosen = todo.choose(np.repeat(sizes, column).tolist(), waiting)
                if sum(chosen) < capacity:
                    break
                some = min(count, *(todo.left[k] // chosen.count(k) for k in chosen))
                first, at = todo.new(some), 0
                for k in dict.fromkeys(chosen):
                    todo.put(k, first, some, chosen.count(k), at)
                    at += k * chosen.count(k)
                    waiting[k] = todo.left[k] > 0
                count -= some
    open_ = np.zeros(capacity + 1, bool)
    open_[[k for k in spaces]] = True
    for length in sorted(todo.left, reverse=True):
        while todo.left[length]:
            room = length + int(open_[length:].argmax())
            if open_[room]:
                first, count = spaces[room].pop()
                open_[room] = bool(spaces[room])
            else:
                room, each = capacity, capacity // length
                count = -(-todo.left[length] // each)
                first = todo.new(count)
            each = min(room // length, todo.left[length])
            full = min(count, todo.left[length] // each)
            todo.put(length, first, full, each, capacity - room)
            for rest, some, at in ((room - each * length, full, first), (room, count - full, first + full)):
                if some:
                    spaces[rest].append((at, some))
                    open_[rest] = True
    return pd.DataFrame(todo.places, columns=["length", "first", "sequence", "each", "offset"]).sort_values(["length", "first"])


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut what exceeds ``capacity``.

    The first piece takes what full pieces leave over. ``part`` and ``nth``
    number the pieces of each length within their partition.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, part = encoder(tokenizer).encode, defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end
                start, stop = 0, len(ids) // 4 % capacity or capacity
                for piece in range(-(-len(ids) // 4 // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part, seen[stop - start]))
                    seen[stop - start] += 1
                    start, stop = stop, stop + capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        cut, _PIECE + ", part int, nth long"
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document, with its sequence and place there.

    Columns: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, sequence_id and offset. Null texts count as empty, and give a
    piece of ``end_id`` alone. Rows that repeat are packed as often as they
    occur, and null doc_ids stay null. Other columns are not read.
    """
    cut = staged(pieces(docs, tokenizer, capacity, end_id), "pieces")
    sums = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = staged(sums.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-bases")
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most capacity rows
    places = plan(counts, capacity)
    keys = places["length"].to_numpy() * (1 << 44) + places["first"].to_numpy()
    sequence, each, offset, first = (places[c].to_numpy() for c in ("sequence", "each", "offset", "first"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, length = batch.pop("number").to_numpy(), batch["length"].to_numpy()
            row = np.searchsorted(keys, length * (1 << 44) + number, side="right") - 1
            turn = number - first[row]
            batch["sequence_id"] = sequence[row] + turn // each[row]
            batch["offset"] = offset[row] + turn % each[row] * length
            yield batch.astype({"doc_id": "Int64"})

    names = [c.split()[0] for c in _PIECE.split(", ")]
    return (
        cut.join(bases.drop("n"), ["part", "length"]).select(*names, (F.col("base") + F.col("nth")).alias("number"))
        .mapInPandas(place, _PIECE + ", sequence_id long, offset long")
    )
