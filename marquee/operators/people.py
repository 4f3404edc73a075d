"""Operators over people (name_basics)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.predicates import is_actor_by_profession
from marquee.operators.keyed import table_get

BIOGRAPHY_COLUMNS = ("nconst", "primary_name", "birth_year", "death_year")


def person_details(people: DataFrame) -> DataFrame:
    """Biography columns for every person, copied unchanged."""
    return people.select(*BIOGRAPHY_COLUMNS)


def actor_details(people: DataFrame) -> DataFrame:
    """Biography columns for people whose profession is acting."""
    return people.where(is_actor_by_profession("primary_profession")).select(*BIOGRAPHY_COLUMNS)


def known_for_pairs(people: DataFrame) -> DataFrame:
    """(nconst, tconst): each person's known-for title ids, each pair once."""
    ids = people.select("nconst", F.explode(F.split("known_for_titles", ",", -1)).alias("tconst"))
    return ids.where(F.col("tconst") != "").distinct()


def known_for_titles(people: DataFrame, title_table: DataFrame) -> DataFrame:
    """Known-for ids resolved against the keyed title table; unknown ids drop out."""
    return table_get(title_table, known_for_pairs(people), "tconst", ["primary_title", "start_year", "average_rating"])
