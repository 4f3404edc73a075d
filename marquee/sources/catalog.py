"""Catalogue tables stored as Parquet under one root folder.

A catalogue root holds ``title_basics``, ``title_ratings``, ``title_principals``,
``name_basics`` and ``vote_stream`` as ``<root>/<name>.parquet``. The readers
are lazy: Catalyst prunes the columns and pushes the filters of each job into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import CREDIT_SCHEMA, PERSON_SCHEMA, RATING_SCHEMA, TITLE_SCHEMA
from marquee.sources.staging import stage_table
from marquee.sources.tsv import scan_tsv

TITLES = "title_basics"
RATINGS = "title_ratings"
CREDITS = "title_principals"
PEOPLE = "name_basics"
VOTE_FEED = "vote_stream"

DATABASE = "database:"

DUMPS = {TITLES: TITLE_SCHEMA, RATINGS: RATING_SCHEMA, CREDITS: CREDIT_SCHEMA, PEOPLE: PERSON_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table below ``root``, or in the metastore's database ``x`` for a root of ``database:x``."""
    if root.startswith(DATABASE):
        return spark.table(f"{root.removeprefix(DATABASE)}.{name}")
    return spark.read.parquet(table_path(root, name))


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TITLES)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATINGS)


def credits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CREDITS)


def people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PEOPLE)


def vote_feed(spark: SparkSession, root: str) -> DataFrame:
    """The received vote lines (seq, ts, line) as a batch table."""
    return read_table(spark, root, VOTE_FEED)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)  # looks the path up and reads nothing
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def load_dumps(spark: SparkSession, dumps: dict[str, str], root: str) -> None:
    """Write the raw dumps as typed catalogue tables below ``root``.

    ``dumps`` gives the path of each table's tab-separated dump, with a header
    line. Nothing is written when one of the tables exists already.
    """
    existing = [path for name in dumps if path_exists(spark, path := table_path(root, name))]
    if existing:
        raise FileExistsError(f"catalogue tables exist already: {existing}")
    for name, path in dumps.items():
        stage_table(scan_tsv(spark, path, DUMPS[name]), table_path(root, name))


def bucket_by_title(spark: SparkSession, root: str, database: str, path: str, buckets: int) -> str:
    """Store titles, ratings and credits below ``path`` as metastore tables bucketed by title; returns their root.

    Joins on the title then need no shuffle. Choose ``buckets`` so that one
    bucket of the credits fits a task. Fails if one of the tables exists.
    """
    for name in (TITLES, RATINGS, CREDITS):
        dealt = read_table(spark, root, name).repartition(buckets, "tconst")
        dealt.write.bucketBy(buckets, "tconst").sortBy("tconst").option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")
    return f"{DATABASE}{database}"
