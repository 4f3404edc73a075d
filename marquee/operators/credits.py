"""Operators over credits (title_principals): roles, counts and filmographies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.predicates import is_acting_credit
from marquee.operators.ordering import top_k, with_position


def acting_credits(credits: DataFrame) -> DataFrame:
    """(tconst, nconst) of every acting credit row; repeats are kept."""
    return credits.where(is_acting_credit("category")).select("tconst", "nconst")


def actor_credit_counts(credits: DataFrame, distinct_titles: bool = False) -> DataFrame:
    """(nconst, total_movies): acting credit rows per person.

    With ``distinct_titles`` the count is of different titles instead. The
    per-title de-duplication is a partial aggregate on (nconst, tconst), so a
    person with a third of all credits still spreads over many tasks.
    """
    acting = acting_credits(credits)
    if distinct_titles:
        acting = acting.distinct()
    return acting.groupBy("nconst").agg(F.count(F.lit(1)).alias("total_movies"))


def credit_count_by_person(credits: DataFrame) -> DataFrame:
    """(nconst, total_movies): credit rows of every category per person."""
    return credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("total_movies"))


def actors_ranked(credits: DataFrame) -> DataFrame:
    """(pos, nconst, total_movies) for every actor, most credits first."""
    counts = actor_credit_counts(credits)
    return with_position(counts, [F.desc("total_movies"), F.asc("nconst")])


def top_actors(credits: DataFrame, k: int = 10) -> DataFrame:
    """(rank, nconst, total_movies): the ``k`` people with most acting credits."""
    counts = actor_credit_counts(credits)
    return top_k(counts, [F.desc("total_movies"), F.asc("nconst")], k).select(
        "rank", "nconst", "total_movies"
    )


def acting_credits_rated(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Acting credits (tconst, nconst) with ``rated``: does the title have a rating."""
    rated_titles = ratings.select("tconst", F.lit(True).alias("rated"))
    return acting_credits(credits).join(rated_titles, "tconst", "left").select(
        "tconst", "nconst", F.coalesce("rated", F.lit(False)).alias("rated")
    )


def actor_counts(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: people with an acting credit, and with a rated acting credit."""
    per_person = acting_credits_rated(credits, ratings).groupBy("nconst").agg(
        F.max("rated").alias("rated")
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("actors"),
        F.count_if("rated").cast("bigint").alias("rated_actors"),
    )


def titles_by_person(credits: DataFrame) -> DataFrame:
    """(nconst, titles[]): every credited title id, sorted, repeats kept."""
    return credits.groupBy("nconst").agg(F.sort_array(F.collect_list("tconst")).alias("titles"))


def filmographies_sorted(credits: DataFrame) -> DataFrame:
    """(pos, nconst, titles[]) in descending order of person id."""
    return with_position(titles_by_person(credits), [F.desc("nconst")])


def cast_by_title(credits: DataFrame) -> DataFrame:
    """(tconst, people[]): everyone credited on each title, sorted, repeats kept."""
    return credits.groupBy("tconst").agg(F.sort_array(F.collect_list("nconst")).alias("people"))


def credit_cast_lists(credits: DataFrame) -> DataFrame:
    """(nconst, tconst, people[]): each credit with the full cast list of its title.

    The list itself holds one entry for each credit, so it only has to be
    unfolded; a title's cast is bounded by its credit positions.
    """
    return cast_by_title(credits).select(F.explode("people").alias("nconst"), "tconst", "people")
