"""Actor and person profiles: biography, credit count, best titles, co-stars.

Each part is an aggregate keyed on nconst. Everyone with best titles or
co-stars has a credit count, so these join the counts, which keeps their
partitioning; one full outer join then adds the biographies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import collaborators, credits as credit_ops, people as people_ops, rankings


def actor_profiles(people: DataFrame, credits: DataFrame, ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """(nconst, primary_name, birth_year, death_year, total_movies, top3_movies[]).

    Biographies are those of actors by profession; counts and best titles come
    from acting credits. The two meanings of "actor" differ, so a row can hold
    a count without a name or the reverse.
    """
    bio = people_ops.actor_details(people)
    counts = credit_ops.actor_credit_counts(credits)
    best = rankings.top_title_names_by_actor(credits, ratings, titles, k=3).withColumnRenamed(
        "names", "top3_movies"
    )
    return counts.join(best, "nconst", "left").join(bio, "nconst", "full").select(
        "nconst", "primary_name", "birth_year", "death_year", "total_movies", "top3_movies"
    )


def person_profiles(people: DataFrame, credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(nconst, primary_name, birth_year, death_year, total_movies, top3_movies[],
    collaborators[]) for everyone in people or credits, over all categories."""
    bio = people_ops.person_details(people)
    counts = credit_ops.credit_count_by_person(credits)
    best = rankings.top_titles_by_person(credits, ratings, k=3).withColumnRenamed("titles", "top3_movies")
    mates = collaborators.collaborator_sets(credits, acting_only=False)
    return counts.join(best, "nconst", "left").join(mates, "nconst", "left").join(bio, "nconst", "full").select(
        "nconst", "primary_name", "birth_year", "death_year", "total_movies", "top3_movies", "collaborators"
    )


def top_title_changes(stored: DataFrame, credits: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(nconst, old_top3[], new_top3[]) for the profiles whose best titles differ after ratings moved from ``old`` to ``new``.

    Only people credited on a title whose rating moved can have a new list, so
    no one else is ranked.
    """
    before, after = old.select("tconst", F.col("average_rating").alias("before")), new.select("tconst", F.col("average_rating").alias("after"))
    moved = before.join(after, "tconst", "full").where(~F.col("before").eqNullSafe(F.col("after"))).select("tconst")
    concerned = credits.join(moved, "tconst", "left_semi").select("nconst").distinct()
    now = rankings.top_titles_by_person(credits.join(concerned, "nconst", "left_semi"), new, k=3)
    both = stored.select("nconst", F.col("top3_movies").alias("old_top3")).join(now.withColumnRenamed("titles", "new_top3"), "nconst")
    return both.where(~F.col("old_top3").eqNullSafe(F.col("new_top3")))


PROFILE_FIELDS = ["primary_name", "birth_year", "death_year", "total_movies", "top3_movies", "collaborators"]


def top_actor_report(
    credits: DataFrame, ratings: DataFrame, titles: DataFrame, people: DataFrame, k: int = 10, best: int = 3
) -> DataFrame:
    """(rank, nconst, primary_name, total_movies, best_titles[]) for the ``k``
    people with the most acting credits.

    The ``k`` people are chosen first; only their credits are ranked, through
    a join with the ``k``-row list (a bounded broadcast).
    """
    top = credit_ops.top_actors(credits, k)
    chosen = F.broadcast(top.select("nconst"))
    their_credits = credits.join(chosen, "nconst", "left_semi")
    names = rankings.top_title_names_by_actor(their_credits, ratings, titles, k=best)
    known = people.select("nconst", "primary_name").join(chosen, "nconst", "left_semi")
    report = top.join(F.broadcast(names), "nconst", "left").join(F.broadcast(known), "nconst", "left")
    return report.select(
        "rank", "nconst", "primary_name", "total_movies",
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("best_titles"),
    )
