"""Degrees of separation over the co-star graph.

The graph is never materialised as person-person edges. Breadth-first search
walks the bipartite person-title graph instead: each round joins the frontier
to its titles and the titles to their actors, then removes everyone already
reached. Each round is a few shuffles over the credits; the number of rounds
is the graph's radius from the source. Rounds are checkpointed to the shared
folder so the lineage stays short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.credits import acting_credits, actor_credit_counts
from marquee.operators.ordering import top_k
from marquee.workspace import ensure_checkpoint_dir


def busiest_actor(credits: DataFrame) -> DataFrame:
    """One row (nconst): most acting credit rows, ties by smallest id."""
    return top_k(actor_credit_counts(credits), [F.desc("total_movies"), F.asc("nconst")], 1).select("nconst")


def costar_distance(credits: DataFrame, source: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """(nconst, distance): fewest co-star links from ``source`` to each reachable actor.

    ``source`` defaults to the busiest actor. ``max_rounds`` bounds the
    search depth when set; by default the search runs until no one new is
    reached.
    """
    spark = credits.sparkSession
    ensure_checkpoint_dir(spark)
    edges = acting_credits(credits).distinct().checkpoint(eager=True)
    if source is None:
        start = busiest_actor(credits)
    else:
        start = spark.createDataFrame([(source,)], "nconst string")
    rounds = [start.join(edges, "nconst", "left_semi").checkpoint(eager=True)]
    while max_rounds is None or len(rounds) <= max_rounds:
        titles = rounds[-1].join(edges, "nconst").select("tconst").distinct()
        fresh = titles.join(edges, "tconst").select("nconst").distinct()
        for known in rounds[-2:]:  # co-stars are at most one link nearer or farther
            fresh = fresh.join(known, "nconst", "left_anti")
        fresh = fresh.checkpoint(eager=True)
        if fresh.isEmpty():
            break
        rounds.append(fresh)
    return reduce(DataFrame.union, [people.withColumn("distance", F.lit(n).cast("bigint")) for n, people in enumerate(rounds)])
