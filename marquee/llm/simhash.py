"""Near-duplicate documents by 64-bit word-shingle fingerprints.

Two documents are linked when their fingerprints differ in at most
``max_bits`` bits. Candidates come from the pigeonring principle: cut the
fingerprints into ``SEGMENTS`` consecutive segments on a ring. If the total
difference is at most ``max_bits``, then from some segment on, every chain of
consecutive segments differs in no more than its proportional share of the
budget. The longest chain whose share rounds down to zero must match exactly
and serves as join key; longer chains then prune candidates segment by
segment, until the whole ring has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import components, in_blocks, roots, staged

SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
BLOCK_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle
    hashes (XXH64, seed 42) have it. A text without words has fingerprint 0."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    starts, ends = starts[: len(parts) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), _HASHES_AT_ONCE):
        hashes = np.array(
            [digest(joined[s:e], 42) for s, e in zip(starts[k:k + _HASHES_AT_ONCE], ends[k:k + _HASHES_AT_ONCE], strict=True)],
            dtype=">u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for each document."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        digest, "doc_id long, fingerprint long"
    )


def close_pairs(fingerprints: np.ndarray, start: np.ndarray, same: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (i, j) of one key that differ in at most ``max_bits`` bits.

    Rows are sorted by ``same``, the number of their key; ``start`` is the
    segment at which the key's chain begins. Each step of the chain keeps the
    candidates that are within the chain's share of the budget.
    """
    found_i, found_j, left, gap = [], [], np.arange(len(same)), 1
    while True:
        left = left[left + gap < len(same)]
        left = left[same[left] == same[left + gap]]
        if not len(left):
            break
        i, used = left, np.zeros(len(left), np.int64)
        differ = fingerprints[i] ^ fingerprints[i + gap]
        for length in range(1, SEGMENTS + 1):
            shift = ((start[i] + length - 1) % SEGMENTS * SEGMENT_BITS).astype(np.uint64)
            used = used + np.bitwise_count((differ >> shift) & np.uint64((1 << SEGMENT_BITS) - 1))
            keep = used <= length * max_bits // SEGMENTS
            i, used, differ = i[keep], used[keep], differ[keep]
        found_i.append(i)
        found_j.append(i + gap)
        gap += 1
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *found_i]), np.concatenate([empty, *found_j])


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` which
    differ in at most ``max_bits`` bits.

    They are a spanning forest of the links found in each block, not all of them.
    """
    exact = -(-SEGMENTS // max_bits) - 1 if max_bits else SEGMENTS
    width = exact * SEGMENT_BITS
    # Bits start*4 .. start*4+width-1, counted on the ring.
    chain = lambda s: F.shiftrightunsigned("fingerprint", s * SEGMENT_BITS).bitwiseOR(
        F.shiftleft("fingerprint", 64 - s * SEGMENT_BITS) if s else F.lit(0).cast("long")
    ).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1).cast("long"))
    keys = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(s).alias("start"), chain(s).alias("chain")) for s in range(SEGMENTS)])).alias("k"),
    ).select("fingerprint", F.col("k.start").alias("start"), F.xxhash64("k.start", "k.chain").alias("key"))
    dealt = in_blocks(keys, "key", "fingerprint", BLOCK_ROWS)
    order = ["key", "block_a", "block_b"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            same = (batch[order].diff() != 0).any(axis=1).to_numpy().cumsum()
            last = same == same[-1]
            held = batch[last]
            yield _linked(batch[~last], same[~last])
        if held is not None:
            yield _linked(held, np.zeros(len(held), np.int64))

    def _linked(batch: pd.DataFrame, same: np.ndarray) -> pd.DataFrame:
        prints, own = batch["fingerprint"].to_numpy(), batch["block"].to_numpy()
        i, j = close_pairs(prints.view(np.uint64), batch["start"].to_numpy(), same, max_bits)
        keep = (batch["block_a"].to_numpy() == batch["block_b"].to_numpy())[i] | (own[i] != own[j])
        i, j = i[keep], j[keep]
        values, places = np.unique(np.concatenate([prints[i], prints[j]]), return_inverse=True)
        root = roots(len(values), places[: len(i)], places[len(i):])
        linked = root != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    return dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest doc_id reachable over links, the document itself included. Equal
    fingerprints always link, so copies cost one comparison, not one for each
    pair. Null texts count as empty; rows with a null doc_id are linked but
    never name a component unless all its doc_ids are null. Columns other
    than doc_id and text are not read.
    """
    prints = staged(with_fingerprint(docs, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(fingerprint_links(prints, max_bits))
    classes = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = staged(classes, "classes")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(named.join(names, "component").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
