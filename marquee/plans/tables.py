"""Keyed-table jobs: the title table, actor and person profiles, scans, exports.

Each load writes a new keyed table under the shared folder (it refuses an
existing target) and returns the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import keyed, profiles, titles as title_ops
from marquee.plans.votes import fold_log, read_ratings
from marquee.schemas import RATING_SCHEMA, TITLE_SCHEMA
from marquee.sources import catalog, staging, tsv
from marquee.workspace import new_run_dir


def store_title_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed title table from the catalogue's own tables."""
    table = title_ops.title_table(catalog.titles(spark, root), catalog.ratings(spark, root))
    return keyed.table_load(table, "tconst", new_run_dir(spark, "title-table"))


def load_title_table(spark: SparkSession, titles_dump: str, ratings_dump: str, path: str | None = None) -> DataFrame:
    """The keyed title table, from raw dumps: every title's attributes with its average rating."""
    path = path or new_run_dir(spark, "title-table")
    titles, ratings = tsv.scan_tsv(spark, titles_dump, TITLE_SCHEMA), tsv.scan_tsv(spark, ratings_dump, RATING_SCHEMA)
    return keyed.table_load(title_ops.title_table(titles, ratings), "tconst", path)


LOAD_TITLE_TABLE_SQL = """
SELECT coalesce(b.tconst, r.tconst) AS tconst, b.title_type, b.primary_title, b.original_title,
       b.is_adult, b.start_year, b.end_year, b.runtime_minutes, b.genres, r.average_rating
FROM title_basics b FULL OUTER JOIN title_ratings r ON b.tconst = r.tconst
"""


def load_actor_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The keyed actor profile table."""
    path = path or new_run_dir(spark, "actor-profiles")
    table = profiles.actor_profiles(
        catalog.people(spark, root), catalog.credits(spark, root),
        catalog.ratings(spark, root), catalog.titles(spark, root),
    )
    return keyed.table_load(table, "nconst", path)


_ACTING = "(p.category LIKE '%actor%' OR p.category LIKE '%actress%' OR p.category LIKE '%self%')"

LOAD_ACTOR_PROFILES_SQL = f"""
WITH bio AS (
  SELECT nconst, primary_name, birth_year, death_year FROM name_basics
  WHERE primary_profession LIKE '%actor%' OR primary_profession LIKE '%actress%'
), cnt AS (
  SELECT nconst, count(*) AS total_movies FROM title_principals p WHERE {_ACTING} GROUP BY nconst
), cand AS (
  SELECT p.nconst, p.tconst, b.primary_title, r.average_rating,
         row_number() OVER (PARTITION BY p.nconst ORDER BY r.average_rating DESC, p.tconst) AS rank
  FROM title_principals p JOIN title_ratings r ON p.tconst = r.tconst
  JOIN title_basics b ON p.tconst = b.tconst WHERE {_ACTING}
), best AS (
  SELECT nconst, list(primary_title ORDER BY rank) AS top3_movies FROM cand WHERE rank <= 3 GROUP BY nconst
), ids AS (
  SELECT nconst FROM bio UNION SELECT nconst FROM cnt UNION SELECT nconst FROM best
)
SELECT ids.nconst, bio.primary_name, bio.birth_year, bio.death_year, cnt.total_movies, best.top3_movies
FROM ids LEFT JOIN bio USING (nconst) LEFT JOIN cnt USING (nconst) LEFT JOIN best USING (nconst)
"""


def top_actor_best_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Report on the ``k`` busiest actors: name, acting credit count and the
    names of their three best-rated titles."""
    return profiles.top_actor_report(
        catalog.credits(spark, root), catalog.ratings(spark, root),
        catalog.titles(spark, root), catalog.people(spark, root), k=k,
    )


TOP_ACTOR_BEST_TITLES_SQL = f"""
WITH cnt AS (
  SELECT nconst, count(*) AS total_movies FROM title_principals p WHERE {_ACTING} GROUP BY nconst
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_movies DESC, nconst) AS BIGINT) AS rank, nconst, total_movies
  FROM cnt ORDER BY total_movies DESC, nconst LIMIT 10
), cand AS (
  SELECT p.nconst, p.tconst, b.primary_title,
         row_number() OVER (PARTITION BY p.nconst ORDER BY r.average_rating DESC, p.tconst) AS pos
  FROM title_principals p JOIN title_ratings r ON p.tconst = r.tconst
  JOIN title_basics b ON p.tconst = b.tconst WHERE {_ACTING}
), best AS (
  SELECT nconst, list(primary_title ORDER BY pos) AS best_titles FROM cand WHERE pos <= 3 GROUP BY nconst
)
SELECT top.rank, top.nconst, n.primary_name, top.total_movies,
       coalesce(best.best_titles, []::VARCHAR[]) AS best_titles
FROM top LEFT JOIN best USING (nconst) LEFT JOIN name_basics n USING (nconst)
"""


def person_profiles_table(spark: SparkSession, root: str) -> DataFrame:
    return profiles.person_profiles(
        catalog.people(spark, root), catalog.credits(spark, root), catalog.ratings(spark, root)
    )


def load_person_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The keyed profile of every person, over all credit categories."""
    path = path or new_run_dir(spark, "person-profiles")
    return keyed.table_load(person_profiles_table(spark, root), "nconst", path)


LOAD_PERSON_PROFILES_SQL = """
WITH bio AS (
  SELECT nconst, primary_name, birth_year, death_year FROM name_basics
), cnt AS (
  SELECT nconst, count(*) AS total_movies FROM title_principals GROUP BY nconst
), cand AS (
  SELECT p.nconst, p.tconst, r.average_rating,
         row_number() OVER (PARTITION BY p.nconst
                            ORDER BY r.average_rating DESC NULLS LAST, p.tconst) AS rank
  FROM title_principals p LEFT JOIN title_ratings r ON p.tconst = r.tconst
), best AS (
  SELECT nconst, coalesce(list(tconst ORDER BY rank)
                          FILTER (WHERE average_rating IS NOT NULL AND rank <= 3), []::VARCHAR[]) AS top3_movies
  FROM cand GROUP BY nconst
), d AS (SELECT DISTINCT tconst, nconst FROM title_principals
), mates AS (
  SELECT x.nconst, coalesce(list(DISTINCT y.nconst ORDER BY y.nconst) FILTER (WHERE y.nconst <> x.nconst),
                            []::VARCHAR[]) AS collaborators
  FROM d x JOIN d y ON x.tconst = y.tconst GROUP BY x.nconst
), ids AS (
  SELECT nconst FROM bio UNION SELECT nconst FROM cnt
)
SELECT ids.nconst, bio.primary_name, bio.birth_year, bio.death_year, cnt.total_movies,
       best.top3_movies, mates.collaborators
FROM ids LEFT JOIN bio USING (nconst) LEFT JOIN cnt USING (nconst) LEFT JOIN best USING (nconst)
LEFT JOIN mates USING (nconst)
"""


def title_table_scan(
    spark: SparkSession, root: str, columns: tuple[str, ...] = ("average_rating", "genres")
) -> DataFrame:
    """Chosen columns of the keyed title table in key order, with positions;
    rows holding none of them are left out."""
    return keyed.table_scan(store_title_table(spark, root), "tconst", list(columns))


TITLE_TABLE_SCAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tconst) AS BIGINT) AS pos, tconst, average_rating, genres
FROM ({LOAD_TITLE_TABLE_SQL}) WHERE average_rating IS NOT NULL OR genres IS NOT NULL
"""


def person_profile_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every person profile as one JSON record, written as JSON lines below
    ``path`` and returned with its nconst from a staged table."""
    path = path or new_run_dir(spark, "profile-json")
    records = keyed.export_json(person_profiles_table(spark, root), "nconst", profiles.PROFILE_FIELDS)
    staging.stage_table(records, f"{path}/records")
    records = staging.read_staged(spark, f"{path}/records")
    records.select("json").write.mode("errorifexists").text(f"{path}/lines")
    return records


def catalogue_from_dumps(spark: SparkSession, dumps: dict[str, str], root: str) -> DataFrame:
    """Build the typed catalogue below ``root`` from its four raw dumps; returns one complete record per title."""
    catalog.load_dumps(spark, dumps, root)
    return title_ops.title_records(
        catalog.titles(spark, root), catalog.ratings(spark, root), catalog.credits(spark, root), catalog.people(spark, root)
    )


def refresh_title_table(stored: DataFrame, dump: DataFrame, path: str) -> DataFrame:
    """Write a new full dump as the title table at ``path``; returns what changed against the stored one."""
    return keyed.table_changes(stored, keyed.table_load(dump, "tconst", path), "tconst")


def refresh_person_profiles(spark: SparkSession, root: str, stored: DataFrame, log: str, path: str, previous: str | None = None) -> DataFrame:
    """Nightly run: fold the vote log into the ratings and bring ``stored`` person profiles up to date.

    Writes below ``path`` the new ratings and the refreshed profiles, and
    returns (nconst, old_top3, new_top3) for the people whose best titles
    changed. Only people with a credit on a title whose rating moved are ranked
    again. ``previous`` is the path of the last run, whose votes are not
    applied again.
    """
    credits = catalog.credits(spark, root)
    ratings = read_ratings(spark, previous) if previous else catalog.ratings(spark, root)
    new = fold_log(ratings, log, path, keep_unvoted=True, previous=previous, decimals=6)
    staging.stage_table(profiles.top_title_changes(stored, credits, ratings, new), f"{path}/changes")
    changes = staging.read_staged(spark, f"{path}/changes")
    updates = changes.select("nconst", F.col("new_top3").alias("top3_movies"))
    keyed.table_load(keyed.table_upsert(stored, updates, "nconst"), "nconst", f"{path}/profiles")
    return changes
