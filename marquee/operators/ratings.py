"""Rating upkeep: fold logged votes into stored ratings as a weighted mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vote_totals(votes: DataFrame) -> DataFrame:
    """(tconst, m, s): number and score sum of votes per title."""
    return votes.groupBy("tconst").agg(F.count(F.lit(1)).alias("m"), F.sum("score").alias("s"))


def update_ratings(ratings: DataFrame, votes: DataFrame, keep_unvoted: bool = False, decimals: int | None = None) -> DataFrame:
    """(tconst, average_rating, num_votes) after folding ``votes`` in.

    new rating = (a*n + s) / (n + m), new count = n + m, for stored rating a
    from n votes and m new votes summing to s. Votes are reduced per title
    before the join. By default only titles with both a rating and new votes
    are returned; with ``keep_unvoted`` every stored rating is kept, unchanged
    when it has no new votes. Votes for unrated ids are ignored either way.
    New ratings are rounded half up to ``decimals``, if given.
    """
    totals = vote_totals(votes)
    how = "left" if keep_unvoted else "inner"
    joined = ratings.select("tconst", "average_rating", "num_votes").join(totals, "tconst", how)
    a, n, m, s = F.col("average_rating"), F.col("num_votes"), F.col("m"), F.col("s")
    voted, mean = m.isNotNull(), (a * n + s) / (n + m)
    mean = mean if decimals is None else F.round(mean, decimals)
    return joined.select(
        "tconst",
        F.when(voted, mean).otherwise(a).alias("average_rating"),
        F.when(voted, n + m).otherwise(n).cast("bigint").alias("num_votes"),
    )


def rating_history(ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """(tconst, hour_end, average_rating, num_votes, hour_votes) after each hour in which a rated title got votes.

    Votes are added up by hour before anything is put in order, so a busy
    title has as many rows to sort as there are hours.
    """
    hour_end = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600 + 3600)
    hours = votes.groupBy("tconst", hour_end.alias("hour_end")).agg(F.count("*").alias("hour_votes"), F.sum("score").alias("s"))
    so_far = Window.partitionBy("tconst").orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    summed = hours.withColumns({"m": F.sum("hour_votes").over(so_far), "total": F.sum("s").over(so_far)})
    a, n, m = F.col("average_rating"), F.col("num_votes"), F.col("m")
    return ratings.join(summed, "tconst").select(
        "tconst", "hour_end", ((a * n + F.col("total")) / (n + m)).alias("average_rating"), (n + m).alias("num_votes"), "hour_votes"
    )
