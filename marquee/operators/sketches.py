"""Estimates in bounded memory for data too large to count exactly.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps
a fixed-size register array and the arrays merge, so memory does not grow
with the data. Heavy hitters use Spark's frequent-items summary, which keeps
at most ``1/support`` counters per task and merges them; it may report false
candidates but never misses an item above the support. The candidates (a set
bounded by ``1/support``) are then counted exactly in one more pass, which
removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.credits import acting_credits, acting_credits_rated

# Relative standard deviation of the distinct-count sketches: 0.5% gives a
# 2% error bound about four standard deviations of room.
DISTINCT_RSD = 0.005


def approx_actor_counts(credits: DataFrame, ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row (actors, rated_actors) of estimated distinct people."""
    rows = acting_credits_rated(credits, ratings)
    return rows.agg(
        F.approx_count_distinct("nconst", rsd).cast("double").alias("actors"),
        F.approx_count_distinct(F.when(F.col("rated"), F.col("nconst")), rsd).cast("double").alias("rated_actors"),
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """(col, share): values holding at least ``min_share`` of all rows.

    Candidates come from a frequent-items summary with support
    ``min_share - slack``; their shares are then counted exactly. Values
    between ``min_share - slack / 2`` and ``min_share`` are reported too, as
    the tolerance allows; everything at or above ``min_share`` is.
    """
    support = min_share - slack
    summary = df.stat.freqItems([col], support)
    candidates = summary.select(F.explode(F.col(f"{col}_freqItems")).alias(col)).distinct()
    # At most 1/support candidates: a bounded set, safe to broadcast.
    flagged = df.select(col).join(
        F.broadcast(candidates.withColumn("_cand", F.lit(True))), col, "left"
    )
    # One exact count per candidate plus one row for all other values.
    groups = flagged.groupBy(F.when(F.col("_cand"), F.col(col)).alias(col)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    everything = Window.partitionBy()  # over at most 1/support + 1 rows
    shares = groups.select(col, (F.col("_n") / F.sum("_n").over(everything)).alias("share"))
    return shares.where(F.col(col).isNotNull() & (F.col("share") >= min_share - slack / 2))


def yearly_actors(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """(start_year, people): for each year, a sketch of the different people who acted in it.

    Sketches of the same or other years can be merged without their credits.
    With 2**16 registers an estimate is off by 0.4 % (one standard deviation).
    """
    years = titles.where("start_year is not null").select("tconst", "start_year")
    return acting_credits(credits).join(years, "tconst").groupBy("start_year").agg(F.hll_sketch_agg("nconst", 16).alias("people"))


def active_actors(yearly: DataFrame, span: int = 10) -> DataFrame:
    """(start_year, actors, actors_10y): estimated people active in each year, and in the ``span`` years up to it."""
    reach = yearly.select("start_year", "people", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("later"))
    own = F.hll_union_agg(F.when(F.col("later") == 0, F.col("people")))
    merged = reach.groupBy((F.col("start_year") + F.col("later")).alias("start_year")).agg(
        F.count_if(F.col("later") == 0).alias("own"), F.hll_sketch_estimate(own).cast("double").alias("actors"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias(f"actors_{span}y"),
    )
    return merged.where("own > 0").drop("own")
