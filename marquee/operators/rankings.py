"""Per-person rankings of titles by rating.

Candidates are credit rows joined to their title's rating; every credit row
is its own candidate, so a repeated credit can fill two places. Places are
ordered by rating descending, then title id ascending. ``row_number`` with a
``<= k`` filter plans as a WindowGroupLimit: each task keeps only its best
``k`` rows per person before the shuffle, so a person with a third of all
credits sends at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.credits import acting_credits


def _by_rating(nulls_last: bool = False):
    rating = F.desc_nulls_last("average_rating") if nulls_last else F.desc("average_rating")
    return Window.partitionBy("nconst").orderBy(rating, F.asc("tconst"))


def actor_title_ratings(credits: DataFrame, ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """(nconst, tconst, primary_title, average_rating) for acting credits whose
    title has both a rating and a title row. Both joins share the tconst key."""
    rated = acting_credits(credits).join(ratings.select("tconst", "average_rating"), "tconst")
    return rated.join(titles.select("tconst", "primary_title"), "tconst").select(
        "nconst", "tconst", "primary_title", "average_rating"
    )


def credit_ratings(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(nconst, tconst, average_rating?) for every credit of any category."""
    return credits.select("nconst", "tconst").join(
        ratings.select("tconst", "average_rating"), "tconst", "left"
    )


def top_titles_by_actor(credits: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """(nconst, rank, tconst, average_rating): each actor's ``k`` best-rated titles."""
    rated = acting_credits(credits).join(ratings.select("tconst", "average_rating"), "tconst")
    ranked = rated.withColumn("rank", F.row_number().over(_by_rating()))
    return ranked.where(F.col("rank") <= k).select(
        "nconst", F.col("rank").cast("bigint").alias("rank"), "tconst", "average_rating"
    )


def _ranked_list(ranked: DataFrame, value: str, out: str, keep=None) -> DataFrame:
    """Collect ranked rows into one array per person, best first."""
    entry = F.struct(F.col("rank"), F.col(value).alias("v"))
    if keep is not None:
        entry = F.when(keep, entry)
    return ranked.groupBy("nconst").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["v"]).alias(out)
    )


def top_title_names_by_actor(
    credits: DataFrame, ratings: DataFrame, titles: DataFrame, k: int = 3
) -> DataFrame:
    """(nconst, names[]): names of each actor's ``k`` best-rated titles, best first.

    Titles without a title row are out before ranking.
    """
    cand = actor_title_ratings(credits, ratings, titles)
    ranked = cand.withColumn("rank", F.row_number().over(_by_rating())).where(F.col("rank") <= k)
    return _ranked_list(ranked, "primary_title", "names")


def top_titles_by_person(credits: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """(nconst, titles[]): each person's ``k`` best-rated title ids, all categories.

    Every credited person gets a row; one without a rated credit gets an
    empty list. Unrated credits sort last and are left out of the list.
    """
    cand = credit_ratings(credits, ratings)
    ranked = cand.withColumn("rank", F.row_number().over(_by_rating(nulls_last=True))).where(
        F.col("rank") <= k
    )
    return _ranked_list(ranked, "tconst", "titles", keep=F.col("average_rating").isNotNull())
