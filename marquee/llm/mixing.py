"""Mixing the sources of a corpus to target weights.

Weights are source shares of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is the largest one that
reaches a target entropy, or the smallest one that repeats no source more
often than a limit. Each source's documents run through in a keyed random
order, again and again, until its share of the budget is spent, and are dealt
out to blocks that each hold all sources at their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

SLICES = 1024  # of each source, in its random order; the budget is met to within one slice
_TRIALS = 32  # exponents tried at once
_ROUNDS = 4


def token_count(text: Column) -> Column:
    """Words of a text and one for its end, so that no document is free."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def slice_of(seed: int, doc_id: str = "doc_id", text: str = "text") -> Column:
    """The slice of its source that a document falls into."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(SLICES)).cast("int")


def exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """Find the exponent by narrowing an interval down, many trials in one pass.

    ``shares`` has one row for each source and its positive ``share``. With
    ``max_repeats``, the most that any source repeats while the largest one is
    read once; with ``entropy``, in nats, at most the logarithm of the number
    of sources, which an exponent of 0 reaches.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        step = (high - low) / _TRIALS
        trials = shares.select("share", F.explode(F.array(*[F.lit(low + k * step) for k in range(_TRIALS + 1)])).alias("a"))
        weight, repeats = F.pow("share", "a"), F.pow("share", F.col("a") - 1)
        rows = trials.groupBy("a").agg(
            (F.log(F.sum(weight)) - F.sum(weight * F.col("a") * F.log("share")) / F.sum(weight)).alias("entropy"),
            (F.max(repeats) / F.min(repeats)).alias("repeats"),
        ).orderBy("a").collect()  # one row for each trial
        if entropy is not None:
            fits = [r["a"] for r in rows if r["entropy"] >= entropy]
            low, high = (max(fits), min(1.0, max(fits) + step)) if fits else (0.0, 0.0)
        else:
            fits = [r["a"] for r in rows if r["repeats"] <= max_repeats]
            low, high = (max(0.0, min(fits) - step), min(fits)) if fits else (1.0, 1.0)
        if low == high:
            break
    return low if entropy is not None else high


def mix(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None, blocks: int = 64,
        seed: int = 11) -> DataFrame:
    """All columns of ``docs``, once for each time a document is read.

    Added are ``pass_no`` (from 0), ``block`` (from 0) and ``place``, a random
    key: reading by (block, place) gives the mixed order. The budget is what
    lets the source of lowest repetition through exactly once, so no document
    is lost. Documents of null source form a source of their own; null texts
    have no words. An empty table gives an empty result. Added columns replace
    columns of the same names.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    slices = staged(
        docs.groupBy("source", slice_of(seed).alias("slice")).agg(F.sum(token_count(F.col("text"))).alias("tokens")), "slices"
    )
    shares = slices.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = shares.agg(F.sum("total")).first()[0] or 1
    shares = staged(shares.withColumn("share", F.col("total") / everything), "shares")
    power = exponent(shares, max_repeats, entropy)
    least = shares.agg(F.min(F.pow("share", F.lit(power - 1)))).first()[0] or 1.0
    # How often each source is read: its weight over its share, 1 for the least repeated.
    plan = shares.select(F.col("source").alias("of"), "total", (F.pow("share", F.lit(power - 1)) / least).alias("passes"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # A slice is read in a pass if the budget isn't spent when its turn comes.
    turns = (
        starts.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("done", (F.col("pass_no") + F.col("before") / F.col("total")) / F.col("passes"))
        .where("done < 1 - 1e-9")
    )
    turns = staged(
        turns.groupBy("source", "slice").agg(
            F.sort_array(F.collect_list(F.struct("pass_no", F.floor(F.col("done") * blocks).cast("int").alias("block")))).alias("turns")
        ).select(F.col("source").alias("of"), "slice", "turns"), "turns",
    )
    columns = docs.drop("pass_no", "block", "place").columns
    rows = docs.select(F.struct(*columns).alias("row"))  # no name can clash with those used here
    return (
        rows.join(turns, F.col("row.source").eqNullSafe(F.col("of")) & (slice_of(seed, "row.doc_id", "row.text") == F.col("slice")))
        .withColumn("turn", F.explode("turns"))
        .select(*[F.col("row")[c].alias(c) for c in columns], "turn.pass_no", "turn.block",
                F.xxhash64(F.lit(seed), "turn.pass_no", "row.doc_id", "row.text").alias("place"))
    )
