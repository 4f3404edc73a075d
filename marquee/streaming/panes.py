"""Per-minute panes: the sums behind every windowed vote result.

A pane is one title's votes in one whole minute (UTC, epoch-aligned): their
count ``n`` and score sum ``total``. Every window used by the views (ten
minutes sliding by one, the 19-minute weighted mean, fifteen-minute periods)
is a union of whole minutes, so it is a sum of panes. Each batch writes the
panes of its own votes, in as many parts as tasks share a minute, and readers
add them up, so late votes count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANE_SCHEMA = "minute timestamp, tconst string, n bigint, total double, hour bigint, batch bigint"


# How many panes one task handles, about; a view may need twenty rows for each.
PANES_PER_TASK = 200_000


def minute_panes(votes: DataFrame) -> DataFrame:
    """(minute, tconst, n, total) of (ts, tconst, score) votes."""
    return sliced_panes(votes.withColumn("minute", F.date_trunc("minute", "ts")))


def sliced_panes(votes: DataFrame, *slices: str) -> DataFrame:
    """Panes of (minute, tconst, score) votes, apart for each value of ``slices``."""
    panes = votes.groupBy("minute", *slices, "tconst").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    return panes.drop(*slices)


def tasks_for(panes: DataFrame) -> int:
    """How many tasks these panes need so that each is of bounded size."""
    return max(panes.sparkSession.sparkContext.defaultParallelism, panes.count() // PANES_PER_TASK)


def dealt_by(panes: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Panes dealt out by title or minute, to ``tasks`` or as many as they need.

    What is summed or ranked by that key afterwards stays within its task.
    """
    tasks = tasks or tasks_for(panes)
    return panes.select("minute", "tconst", "n", "total").repartition(tasks, key)
