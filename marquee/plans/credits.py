"""Credit and people reports over a catalogue root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators import credits as ops
from marquee.operators import people as people_ops
from marquee.operators import sketches, votes as vote_ops
from marquee.operators.ordering import top_k
from marquee.plans.tables import store_title_table
from marquee.plans.votes import VALID_VOTES_SQL
from marquee.sources import catalog
from marquee.workspace import new_run_dir

ACTING = "(category LIKE '%actor%' OR category LIKE '%actress%' OR category LIKE '%self%')"


def person_details(spark: SparkSession, root: str) -> DataFrame:
    """Biography columns for every person."""
    return people_ops.person_details(catalog.people(spark, root))


PERSON_DETAILS_SQL = "SELECT nconst, primary_name, birth_year, death_year FROM name_basics"


def actor_details(spark: SparkSession, root: str) -> DataFrame:
    """Biography columns for people whose profession is acting."""
    return people_ops.actor_details(catalog.people(spark, root))


ACTOR_DETAILS_SQL = """
SELECT nconst, primary_name, birth_year, death_year FROM name_basics
WHERE primary_profession LIKE '%actor%' OR primary_profession LIKE '%actress%'
"""


def acting_credits(spark: SparkSession, root: str) -> DataFrame:
    """The (title, person) pairs of all acting credits, repeats kept."""
    return ops.acting_credits(catalog.credits(spark, root))


ACTING_CREDITS_SQL = f"SELECT tconst, nconst FROM title_principals WHERE {ACTING}"


def actor_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of acting credit rows per person."""
    return ops.actor_credit_counts(catalog.credits(spark, root))


ACTOR_CREDIT_COUNTS_SQL = f"""
SELECT nconst, count(*) AS total_movies FROM title_principals WHERE {ACTING} GROUP BY nconst
"""


def actor_distinct_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of different titles each person acted in."""
    return ops.actor_credit_counts(catalog.credits(spark, root), distinct_titles=True)


ACTOR_DISTINCT_TITLE_COUNTS_SQL = f"""
SELECT nconst, count(DISTINCT tconst) AS total_movies FROM title_principals WHERE {ACTING} GROUP BY nconst
"""


def actors_ranked(spark: SparkSession, root: str) -> DataFrame:
    """All people with acting credits by number of acting credits, with positions."""
    return ops.actors_ranked(catalog.credits(spark, root))


ACTORS_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_movies DESC, nconst ASC) AS BIGINT) AS pos,
       nconst, total_movies
FROM (SELECT nconst, count(*) AS total_movies FROM title_principals WHERE {ACTING} GROUP BY nconst)
"""


def top_actors(spark: SparkSession, root: str, k: int = 10, report=print) -> DataFrame:
    """The ``k`` people with the most acting credits; reports how many act at all."""
    actors = Observation()
    counts = ops.actor_credit_counts(catalog.credits(spark, root)).observe(actors, F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.desc("total_movies"), F.asc("nconst")], k)
    rows = top.collect()  # k rows; the same pass counts everyone
    report(f"people with an acting credit: {actors.get['n']}")
    return spark.createDataFrame(rows, top.schema).select("rank", "nconst", "total_movies")


TOP_ACTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_movies DESC, nconst ASC) AS BIGINT) AS rank,
       nconst, total_movies
FROM (SELECT nconst, count(*) AS total_movies FROM title_principals WHERE {ACTING} GROUP BY nconst)
ORDER BY total_movies DESC, nconst ASC LIMIT 10
"""


def actor_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many people have an acting credit, and how many a rated one."""
    return ops.actor_counts(catalog.credits(spark, root), catalog.ratings(spark, root))


ACTOR_COUNTS_SQL = f"""
SELECT count(DISTINCT p.nconst) AS actors,
       count(DISTINCT CASE WHEN r.tconst IS NOT NULL THEN p.nconst END) AS rated_actors
FROM title_principals p LEFT JOIN title_ratings r ON p.tconst = r.tconst
WHERE {ACTING.replace('category', 'p.category')}
"""


def credit_count_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Number of credits of any category per person."""
    return ops.credit_count_by_person(catalog.credits(spark, root))


CREDIT_COUNT_BY_PERSON_SQL = "SELECT nconst, count(*) AS total_movies FROM title_principals GROUP BY nconst"


def titles_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Each person's filmography: sorted title ids with repeats."""
    return ops.titles_by_person(catalog.credits(spark, root))


TITLES_BY_PERSON_SQL = "SELECT nconst, list(tconst ORDER BY tconst) AS titles FROM title_principals GROUP BY nconst"


def filmographies_sorted(spark: SparkSession, root: str) -> DataFrame:
    """All filmographies in descending order of person id, with positions."""
    return ops.filmographies_sorted(catalog.credits(spark, root))


FILMOGRAPHIES_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nconst DESC) AS BIGINT) AS pos, nconst, titles
FROM (SELECT nconst, list(tconst ORDER BY tconst) AS titles FROM title_principals GROUP BY nconst)
"""


def cast_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Everyone credited on each title, sorted, repeats kept."""
    return ops.cast_by_title(catalog.credits(spark, root))


CAST_BY_TITLE_SQL = "SELECT tconst, list(nconst ORDER BY nconst) AS people FROM title_principals GROUP BY tconst"


def credit_cast_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each credit with the full list of people credited on its title."""
    return ops.credit_cast_lists(catalog.credits(spark, root))


CREDIT_CAST_LISTS_SQL = """
SELECT p.nconst, p.tconst, c.people
FROM title_principals p
JOIN (SELECT tconst, list(nconst ORDER BY nconst) AS people FROM title_principals GROUP BY tconst) c
  ON p.tconst = c.tconst
"""


def known_for_titles_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each person's known-for ids looked up in the stored title table: name, year and rating."""
    return people_ops.known_for_titles(catalog.people(spark, root), store_title_table(spark, root))


KNOWN_FOR_TITLES_LOOKUP_SQL = """
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM (
    SELECT nconst, unnest(string_split(known_for_titles, ',')) AS tconst
    FROM name_basics WHERE known_for_titles IS NOT NULL)
  WHERE tconst <> ''
), tt AS (
  SELECT coalesce(b.tconst, r.tconst) AS tconst, b.primary_title, b.start_year, r.average_rating
  FROM title_basics b FULL OUTER JOIN title_ratings r ON b.tconst = r.tconst
)
SELECT p.nconst, p.tconst, tt.primary_title, tt.start_year, tt.average_rating
FROM pairs p JOIN tt ON p.tconst = tt.tconst
"""


def add_actor_years(credits: DataFrame, titles: DataFrame, path: str) -> None:
    """Add a summary of who acted in each year of these credits to the ones stored at ``path``, which aren't read."""
    sketches.yearly_actors(credits, titles).write.mode("append").partitionBy("start_year").parquet(path)


def active_actors_by_year(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How many different people act in each year and in the ten years up to it, estimated from stored yearly summaries."""
    path = path or new_run_dir(spark, "actor-years")
    add_actor_years(catalog.credits(spark, root), catalog.titles(spark, root), path)
    return sketches.active_actors(spark.read.parquet(path))


# The exact numbers.
ACTIVE_ACTORS_BY_YEAR_SQL = """
WITH a AS (
  SELECT DISTINCT nconst, start_year FROM title_principals JOIN title_basics USING (tconst)
  WHERE start_year IS NOT NULL AND (category LIKE '%actor%' OR category LIKE '%actress%' OR category LIKE '%self%')
), y AS (SELECT start_year, count(*)::DOUBLE AS actors FROM a GROUP BY start_year)
SELECT y.start_year, y.actors, count(DISTINCT a.nconst)::DOUBLE AS actors_10y
FROM y JOIN a ON a.start_year BETWEEN y.start_year - 9 AND y.start_year GROUP BY y.start_year, y.actors
"""


def missing_catalogue_ids(spark: SparkSession, root: str) -> DataFrame:
    """(source, id, mentions): title and person ids that are named somewhere but lack their own row in the catalogue."""
    credits = catalog.credits(spark, root).dropDuplicates(["tconst", "ordering"])
    known = F.explode(F.array_distinct(F.split("known_for_titles", ",")))
    votes = vote_ops.valid_votes(catalog.vote_feed(spark, root))
    named = lambda source, ids: ids.toDF("id").where("id <> ''").groupBy("id").agg(F.count("*").alias("mentions")).select(F.lit(source).alias("source"), "id", "mentions")
    titles = [named("ratings", catalog.ratings(spark, root).select("tconst")), named("credit_titles", credits.select("tconst")),
              named("known_for", catalog.people(spark, root).select(known)), named("votes", votes.select("tconst"))]
    known_titles = catalog.titles(spark, root).select(F.col("tconst").alias("id"))
    known_people = catalog.people(spark, root).select(F.col("nconst").alias("id"))
    missing_titles = reduce(DataFrame.union, titles).join(known_titles, "id", "left_anti")
    missing_people = named("credit_people", credits.select("nconst")).join(known_people, "id", "left_anti")
    return missing_titles.union(missing_people).select("source", "id", "mentions")


MISSING_CATALOGUE_IDS_SQL = f"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals), m AS (
  SELECT 'ratings' AS source, tconst AS id FROM title_ratings UNION ALL SELECT 'credit_titles', tconst FROM c
  UNION ALL SELECT 'known_for', unnest(list_distinct(string_split(known_for_titles, ','))) FROM name_basics
  UNION ALL SELECT 'votes', tconst FROM ({VALID_VOTES_SQL}) UNION ALL SELECT 'credit_people', nconst FROM c
)
SELECT source, id, count(*) AS mentions FROM m
WHERE id <> '' AND CASE source WHEN 'credit_people' THEN id NOT IN (SELECT nconst FROM name_basics)
                               ELSE id NOT IN (SELECT tconst FROM title_basics) END
GROUP BY source, id
"""
