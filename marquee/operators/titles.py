"""Operators over titles and ratings: attributes, genres, thresholds, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import top_k, with_position

TITLE_COLUMNS = (
    "tconst", "title_type", "primary_title", "original_title", "is_adult",
    "start_year", "end_year", "runtime_minutes", "genres",
)


def title_details(titles: DataFrame) -> DataFrame:
    """The typed title attributes, every title type kept, values unchanged."""
    return titles.select(*TITLE_COLUMNS)


def title_genres(titles: DataFrame) -> DataFrame:
    """(tconst, genre): one row per listed genre; titles without genres drop out."""
    return titles.select("tconst", F.explode(F.split("genres", ",", -1)).alias("genre"))


def genre_counts(titles: DataFrame, include_unknown: bool = False) -> DataFrame:
    """(genre, n): titles per genre, with a partial count before the shuffle.

    With ``include_unknown`` the titles of null genres are one extra row with
    a null genre.
    """
    if include_unknown:
        genres = titles.select(F.explode_outer(F.split("genres", ",", -1)).alias("genre"))
    else:
        genres = title_genres(titles).select("genre")
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def title_rating_names(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tconst, primary_title, average_rating) for titles with both rows."""
    return ratings.select("tconst", "average_rating").join(
        titles.select("tconst", "primary_title"), "tconst"
    ).select("tconst", "primary_title", "average_rating")


def title_table(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title attributes with the average rating, full outer on tconst.

    Ids that only have a rating keep null attributes; unrated titles keep a
    null rating; the vote count is not kept.
    """
    return title_details(titles).join(ratings.select("tconst", "average_rating"), "tconst", "full")


def high_rated_titles(ratings: DataFrame, min_rating: float = 9.0) -> DataFrame:
    """(tconst, average_rating) rated at or above ``min_rating``."""
    return ratings.where(F.col("average_rating") >= F.lit(min_rating)).select("tconst", "average_rating")


def sorted_high_rated(ratings: DataFrame, min_rating: float = 9.0, descending: bool = True) -> DataFrame:
    """High-rated titles in total order of rating (ties by id) with positions."""
    rating = F.desc("average_rating") if descending else F.asc("average_rating")
    return with_position(high_rated_titles(ratings, min_rating), [rating, F.asc("tconst")])


def rating_sum_by_title(ratings: DataFrame) -> DataFrame:
    """(tconst, rating_sum): sum of the recorded average ratings per id."""
    return ratings.groupBy("tconst").agg(F.sum("average_rating").alias("rating_sum"))


def most_voted_titles(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(rank, tconst, num_votes): the ``k`` titles with the most votes."""
    return top_k(ratings.select("tconst", "num_votes"), [F.desc("num_votes"), F.asc("tconst")], k).select(
        "rank", "tconst", "num_votes"
    )


def genre_rating_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, titles, rated_titles, avg_rating) per listed genre.

    Ratings join titles before the genre split, so each title's rating is
    looked up once; ratings without a title row take no part.
    """
    rated = titles.select("tconst", "genres").join(
        ratings.select("tconst", "average_rating"), "tconst", "left"
    )
    per_genre = rated.select(F.explode(F.split("genres", ",", -1)).alias("genre"), "average_rating")
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("average_rating").alias("rated_titles"),
        F.avg("average_rating").alias("avg_rating"),
    )


def title_records(titles: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One complete record per title: attributes, rating and vote count, and its
    credits with names, in order of their position.

    Repeated credit rows count once. Unrated titles have a null rating, titles
    without credits an empty list, and unknown people a null name.
    """
    named = credits.dropDuplicates(["tconst", "ordering"]).join(people.select("nconst", "primary_name"), "nconst", "left")
    entry = F.struct("ordering", "nconst", "primary_name", "category", "job", "characters")
    lists = named.groupBy("tconst").agg(F.sort_array(F.collect_list(entry)).alias("credits"))
    return title_details(titles).join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left").join(
        lists, "tconst", "left"
    ).withColumn("credits", F.coalesce("credits", F.array().cast(lists.schema["credits"].dataType)))


def genre_charts(titles: DataFrame, ratings: DataFrame, k: int = 10, prior_votes: int = 1000) -> DataFrame:
    """(genre, rank, tconst, primary_title, weighted_rating): each genre's ``k`` best titles.

    A title's rating is drawn towards the mean of all ratings as if it had
    ``prior_votes`` more votes of that mean, so few votes can't lift it far.
    """
    mean = ratings.agg(F.avg("average_rating")).first()[0]
    weighted = (F.col("num_votes") * F.col("average_rating") + prior_votes * F.lit(mean).cast("double")) / (F.col("num_votes") + prior_votes)
    rated = titles.select("tconst", "primary_title", "genres").join(ratings, "tconst").withColumn("weighted_rating", weighted)
    listed = rated.withColumn("genre", F.explode(F.array_distinct(F.split("genres", ",", -1))))
    order = Window.partitionBy("genre").orderBy(F.desc("weighted_rating"), F.asc("tconst"))
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("bigint").alias("rank"), "tconst", "primary_title", "weighted_rating"
    )
