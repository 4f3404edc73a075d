"""Co-star relations built from credits.

Every relation pairs people credited on the same title. A title's cast is
bounded by its credit positions, so each title's credits are collected into
one array (one shuffle on tconst, with a partial aggregate per task) and the
pairs are formed inside that array: no self-join, and a fan-out per title
bounded by the square of its cast. Person-level results are skewed instead
(one host can hold a large share of all credits), so pairs are reduced on
the (person, partner) key, which spreads a busy person over many tasks,
before anything is grouped per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.credits import acting_credits
from marquee.operators.ordering import top_k

# How many credits one task handles, about, when each is paired with a person's other titles.
CREDITS_PER_TASK = 25_000


def _casts(credit_rows: DataFrame, distinct: bool) -> DataFrame:
    """(tconst, cast[]): the people of each title, as a set or with repeats."""
    collect = F.collect_set if distinct else F.collect_list
    return credit_rows.groupBy("tconst").agg(collect("nconst").alias("cast"))


def _credit_pairs(credit_rows: DataFrame, distinct: bool = False) -> DataFrame:
    """(tconst, nconst, collaborator) for ordered pairs of cast entries on one
    title, self pairs included; with repeats unless ``distinct``."""
    casts = _casts(credit_rows, distinct)
    one = casts.select("tconst", "cast", F.explode("cast").alias("nconst"))
    return one.select("tconst", "nconst", F.explode("cast").alias("collaborator"))


def collaborator_pairs(credits: DataFrame) -> DataFrame:
    """(nconst, collaborator): ordered pairs of different people acting on one
    title, one row per pair of acting credit rows (a multiset)."""
    pairs = _credit_pairs(acting_credits(credits))
    # Entries of one person never pair with each other, which also removes
    # the pairing of a credit row with itself.
    return pairs.where(F.col("nconst") != F.col("collaborator")).select("nconst", "collaborator")


def collaborator_bags(credits: DataFrame) -> DataFrame:
    """(nconst, collaborators[]): every co-star entry with repeats, sorted.

    People who only act alone have no row. Repeats are counted per pair first,
    so that a busy person's list is gathered from one row per partner.
    """
    partners = collaborator_pairs(credits).groupBy("nconst", "collaborator").agg(F.count("*").cast("int").alias("n"))
    repeated = lambda x: F.array_repeat(x["collaborator"], x["n"])
    return partners.groupBy("nconst").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("collaborator", "n"))), repeated)).alias("collaborators")
    )


def collaborator_sets(credits: DataFrame, acting_only: bool = True) -> DataFrame:
    """(nconst, collaborators[]): distinct co-stars, sorted; empty when alone.

    Casts are collected as sets before pairing, and the pairs reduced to
    distinct (nconst, partner) before collecting.
    """
    rows = acting_credits(credits) if acting_only else credits.select("tconst", "nconst")
    pairs = _credit_pairs(rows, distinct=True).select(
        "nconst",
        F.when(F.col("collaborator") != F.col("nconst"), F.col("collaborator")).alias("other"),
    ).distinct()
    # collect_list skips the null that stands for the self pair, so a person
    # who is always alone keeps a row with an empty list.
    return pairs.groupBy("nconst").agg(F.sort_array(F.collect_list("other")).alias("collaborators"))


def costar_counts(credits: DataFrame) -> DataFrame:
    """(nconst, costars): number of distinct co-stars of each actor (0 when alone)."""
    pairs = _credit_pairs(acting_credits(credits), distinct=True).select(
        "nconst",
        F.when(F.col("collaborator") != F.col("nconst"), F.col("collaborator")).alias("other"),
    ).distinct()
    return pairs.groupBy("nconst").agg(F.count("other").alias("costars"))


def most_connected_actors(credits: DataFrame, k: int = 10) -> DataFrame:
    """(rank, nconst, costars): the ``k`` actors with the most distinct co-stars."""
    return top_k(costar_counts(credits), [F.desc("costars"), F.asc("nconst")], k).select(
        "rank", "nconst", "costars"
    )


def shared_title_counts(credits: DataFrame) -> DataFrame:
    """(nconst_a, nconst_b, shared_titles) for unordered actor pairs, a < b."""
    pairs = _credit_pairs(acting_credits(credits), distinct=True)
    pairs = pairs.where(F.col("nconst") < F.col("collaborator"))
    return pairs.groupBy(F.col("nconst").alias("nconst_a"), F.col("collaborator").alias("nconst_b")).agg(
        F.count(F.lit(1)).alias("shared_titles")
    )


def frequent_costar_pairs(credits: DataFrame, k: int = 10) -> DataFrame:
    """(rank, nconst_a, nconst_b, shared_titles): the ``k`` pairs sharing most titles."""
    order = [F.desc("shared_titles"), F.asc("nconst_a"), F.asc("nconst_b")]
    return top_k(shared_title_counts(credits), order, k).select(
        "rank", "nconst_a", "nconst_b", "shared_titles"
    )


def similar_titles(credits: DataFrame, k: int = 5, max_error: float = 0.01) -> DataFrame:
    """(tconst, rank, similar_tconst, score): the ``k`` titles most closely tied to each one by people who worked on both.

    A person on ``t`` titles adds 1/t to each pair of them, so prolific people
    add next to nothing but would form nearly all pairs. Each title leaves out
    its most prolific people as long as they add up to less than half of
    ``max_error``: no score is lower than the full one by more than that error,
    and with ten people a title nobody with 20 / ``max_error`` titles forms any
    pair. Titles that share nobody else are not returned.
    """
    people = credits.select("tconst", "nconst").distinct()
    shares = people.groupBy("nconst").agg((1 / F.count("*")).alias("share"))
    most_prolific_first = Window.partitionBy("tconst").orderBy("share", "nconst").rowsBetween(Window.unboundedPreceding, 0)
    kept = (
        people.join(shares, "nconst").withColumn("left_out", F.sum("share").over(most_prolific_first))
        .where(F.col("left_out") > max_error * 0.499).select("nconst", "tconst", "share")
    )
    # Whole lists of titles travel to each title, so that its pairs are formed, added up and ranked in one task.
    lists = kept.groupBy("nconst", "share").agg(F.collect_list("tconst").alias("titles"))
    tasks = max(credits.sparkSession.sparkContext.defaultParallelism, credits.count() // CREDITS_PER_TASK)
    ties = lists.select(F.explode("titles").alias("tconst"), "share", "titles").repartition(tasks, "tconst")
    pairs = (
        ties.select("tconst", "share", F.explode("titles").alias("similar_tconst")).where(F.col("tconst") != F.col("similar_tconst"))
        .groupBy("tconst", "similar_tconst").agg(F.round(F.sum("share"), 9).alias("score"))  # rounded, as sums depend on their order
    )
    order = Window.partitionBy("tconst").orderBy(F.desc("score"), F.asc("similar_tconst"))
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("tconst", F.col("rank").cast("bigint").alias("rank"), "similar_tconst", "score")
