"""Ranking jobs: each actor's best titles, and best titles per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import rankings
from marquee.sources import catalog


def top3_titles_by_actor(spark: SparkSession, root: str) -> DataFrame:
    """For each person with acting credits, their three best-rated titles.

    One row per place: (nconst, rank, tconst, average_rating). Needs only the
    credits and the ratings; a title row is not required.
    """
    return rankings.top_titles_by_actor(catalog.credits(spark, root), catalog.ratings(spark, root), k=3)


TOP3_TITLES_BY_ACTOR_SQL = """
WITH cand AS (
  SELECT p.nconst, p.tconst, r.average_rating
  FROM title_principals p JOIN title_ratings r ON p.tconst = r.tconst
  WHERE p.category LIKE '%actor%' OR p.category LIKE '%actress%' OR p.category LIKE '%self%'
), ranked AS (
  SELECT nconst, tconst, average_rating,
         row_number() OVER (PARTITION BY nconst ORDER BY average_rating DESC, tconst ASC) AS rank
  FROM cand
)
SELECT nconst, CAST(rank AS BIGINT) AS rank, tconst, average_rating FROM ranked WHERE rank <= 3
"""


def top_title_names_by_actor(spark: SparkSession, root: str) -> DataFrame:
    """(nconst, names[]): names of each actor's three best-rated titles, best first."""
    return rankings.top_title_names_by_actor(
        catalog.credits(spark, root), catalog.ratings(spark, root), catalog.titles(spark, root), k=3
    )


TOP_TITLE_NAMES_BY_ACTOR_SQL = """
WITH cand AS (
  SELECT p.nconst, p.tconst, b.primary_title, r.average_rating
  FROM title_principals p
  JOIN title_ratings r ON p.tconst = r.tconst
  JOIN title_basics b ON p.tconst = b.tconst
  WHERE p.category LIKE '%actor%' OR p.category LIKE '%actress%' OR p.category LIKE '%self%'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY average_rating DESC, tconst ASC) AS rank
  FROM cand
)
SELECT nconst, list(primary_title ORDER BY rank) AS names FROM ranked WHERE rank <= 3 GROUP BY nconst
"""


def top_titles_by_person(spark: SparkSession, root: str) -> DataFrame:
    """(nconst, titles[]): each person's three best-rated title ids over all credits."""
    return rankings.top_titles_by_person(catalog.credits(spark, root), catalog.ratings(spark, root), k=3)


TOP_TITLES_BY_PERSON_SQL = """
WITH cand AS (
  SELECT p.nconst, p.tconst, r.average_rating
  FROM title_principals p LEFT JOIN title_ratings r ON p.tconst = r.tconst
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst
                               ORDER BY average_rating DESC NULLS LAST, tconst ASC) AS rank
  FROM cand
)
SELECT nconst,
       coalesce(list(tconst ORDER BY rank) FILTER (WHERE average_rating IS NOT NULL AND rank <= 3),
                []::VARCHAR[]) AS titles
FROM ranked GROUP BY nconst
"""


def actor_title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Acting credits with their title's name and rating, where both exist."""
    return rankings.actor_title_ratings(
        catalog.credits(spark, root), catalog.ratings(spark, root), catalog.titles(spark, root)
    )


ACTOR_TITLE_RATINGS_SQL = """
SELECT p.nconst, p.tconst, b.primary_title, r.average_rating
FROM title_principals p
JOIN title_ratings r ON p.tconst = r.tconst
JOIN title_basics b ON p.tconst = b.tconst
WHERE p.category LIKE '%actor%' OR p.category LIKE '%actress%' OR p.category LIKE '%self%'
"""


def credit_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every credit of any category with its title's rating, if any."""
    return rankings.credit_ratings(catalog.credits(spark, root), catalog.ratings(spark, root)).select(
        "nconst", "tconst", "average_rating"
    )


CREDIT_RATINGS_SQL = """
SELECT p.nconst, p.tconst, r.average_rating
FROM title_principals p LEFT JOIN title_ratings r ON p.tconst = r.tconst
"""
