"""Windowed vote results computed from per-minute panes.

All windows are epoch-aligned in UTC and half-open, [end - size, end). A pane
of minute ``m`` belongs to the windows ending at ``m + j`` minutes for
j = 1..size, and the panes are summed per (window end, title). A minute and
title may have several panes. Rankings take the first ``k`` titles per window
by mean score descending, then tconst ascending, and form windows only of
titles that can still get there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.streaming.panes import dealt_by, tasks_for

# How many of a minute's best panes name the titles that set the marks of a ranking, for each place.
PACE_SETTERS = 8
# Up to so many titles are sent to all tasks.
FEW_TITLES = 500_000


def _plus_minutes(ts: Column | str, minutes: Column | int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    step = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_seconds(F.unix_seconds(col) + step * 60)


def _expand(panes: DataFrame, size_minutes: int) -> DataFrame:
    """Each pane once per window end it belongs to, with j = end - minute."""
    return panes.select(
        "minute", "tconst", "n", "total", F.explode(F.sequence(F.lit(1), F.lit(size_minutes))).alias("j")
    ).withColumn("window_end", _plus_minutes("minute", F.col("j")))


def window_ends(minutes: DataFrame, size_minutes: int) -> DataFrame:
    """(window_end): the windows sliding by a minute that hold any of these minutes."""
    ends = F.explode(F.sequence(F.lit(1), F.lit(size_minutes)))
    return minutes.select("minute", ends.alias("j")).select(_plus_minutes("minute", F.col("j")).alias("window_end")).distinct()


def _period_end(minute: str, period_minutes: int) -> Column:
    seconds = period_minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(minute) / seconds) * seconds + seconds)


def period_ends(minutes: DataFrame, period_minutes: int) -> DataFrame:
    """(window_end): the periods of these minutes, and the ones after, which compare with them."""
    end = _period_end("minute", period_minutes)
    return minutes.select(F.explode(F.array(end, _plus_minutes(end, period_minutes))).alias("window_end")).distinct()


def minutes_before(ends: DataFrame, reach: int) -> DataFrame:
    """(minute): all minutes up to ``reach`` before these window ends."""
    back = F.explode(F.sequence(F.lit(1), F.lit(reach)))
    return ends.select("window_end", back.alias("j")).select(_plus_minutes("window_end", -F.col("j")).alias("minute")).distinct()


def sliding_avg(panes: DataFrame, size_minutes: int = 10) -> DataFrame:
    """(window_end, tconst, avg_score): mean score per title over windows of
    ``size_minutes`` ending at every whole minute."""
    return _sliding_avg(dealt_by(panes, "tconst"), size_minutes)


def _sliding_avg(panes: DataFrame, size_minutes: int) -> DataFrame:
    """Time is cut into blocks as long as a window. A pane lies in windows that end in its own block and in
    windows that end in the next one, so it goes to two rows of sums, which have one place for each end."""
    minute = F.floor(F.unix_seconds("minute") / 60)
    ends = range(1, size_minutes + 1)  # minutes from the start of a block
    sides = panes.select(
        "tconst", "n", "total", F.pmod(minute, F.lit(size_minutes)).alias("at"), F.floor(minute / size_minutes).alias("own"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    )
    inside = {end: (F.col("at") < end) == (F.col("later") == 0) for end in ends}
    sums = sides.groupBy((F.col("own") + F.col("later")).alias("block"), "tconst").agg(
        *[F.sum(F.when(inside[end], F.col(c))).alias(f"{c}_{end}") for end in ends for c in ("total", "n")]
    )
    windows = F.array(*[F.struct(F.lit(end).alias("end"), F.col(f"total_{end}").alias("total"), F.col(f"n_{end}").alias("n")) for end in ends])
    filled = sums.select("tconst", "block", F.explode(windows).alias("w")).where("w.n is not null")
    end = F.timestamp_seconds((F.col("block") * size_minutes + F.col("w.end")) * 60)
    return filled.select(end.alias("window_end"), "tconst", (F.col("w.total") / F.col("w.n")).alias("avg_score"))


def weighted_avg(panes: DataFrame, span_minutes: int = 19) -> DataFrame:
    """(window_end, tconst, avg_score): the mean a window of windows gives.

    A ten-minute window sliding by a minute, windowed again over ten minutes,
    counts a vote ``a`` whole minutes old (a = 0..18) min(a+1, 19-a) times; a
    pane with j = end - minute has a = j - 1, so weight min(j, 20 - j).
    """
    expanded = _expand(panes, span_minutes)
    weight = F.least(F.col("j"), F.lit(span_minutes + 1) - F.col("j"))
    return expanded.groupBy("window_end", "tconst").agg(
        (F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))).alias("avg_score")
    )


def rank_per_window(scores: DataFrame, k: int = 3) -> DataFrame:
    """(window_end, rank, tconst, avg_score): the best ``k`` per window."""
    w = Window.partitionBy("window_end").orderBy(F.desc("avg_score"), F.asc("tconst"))
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_end", F.col("rank").cast("bigint").alias("rank"), "tconst", "avg_score")


def _best(
    panes: DataFrame, averages: Callable[[DataFrame, int], DataFrame], minutes: int, k: int, titles: DataFrame | None = None
) -> DataFrame:
    """``rank_per_window`` of the ``averages`` over windows of ``minutes``, among ``titles`` if given.

    A mean is never above the best pane in it. So the k-th place among a few
    titles with good panes is a mark that each ranked title reaches with one of
    its panes, and all other titles are left out before windows are formed.
    """
    def known(ids: DataFrame) -> DataFrame:
        return ids if titles is None else ids.join(titles.select("tconst"), "tconst", "left_semi")

    def panes_of(ids: DataFrame) -> DataFrame:
        ids = ids.localCheckpoint()
        theirs = panes.join(F.broadcast(ids) if ids.count() <= FEW_TITLES else ids, "tconst", "left_semi")
        return dealt_by(theirs, "tconst", tasks)  # a task that reads panes may hold far more than it could form windows of

    tasks = tasks_for(panes)  # enough for some of them too, which are not counted again
    mean = F.col("total") / F.col("n")
    best_first = Window.partitionBy("minute").orderBy(F.desc("mean"), "tconst")
    good = dealt_by(panes, "minute", tasks).select("minute", "tconst", mean.alias("mean")).withColumn("place", F.row_number().over(best_first))
    setters = known(good.where(F.col("place") <= PACE_SETTERS * k).select("tconst").distinct())
    marks = rank_per_window(averages(panes_of(setters), minutes), k).where(F.col("rank") == k)
    # A pane counts in several windows; the lowest of their marks holds. Where one has fewer than k titles, none does.
    inside = F.explode(F.sequence(F.lit(1), F.lit(minutes)))
    lowest = (
        marks.select("avg_score", "tconst", "window_end", inside.alias("j"))
        .groupBy(_plus_minutes("window_end", -F.col("j")).alias("minute"))
        .agg(F.count("*").alias("windows"), F.min("avg_score").alias("mark"), F.max("tconst").alias("last"))
        .where(F.col("windows") == minutes).drop("windows")
    )
    reaches = F.col("mark").isNull() | (mean > F.col("mark")) | ((mean > F.col("mark") - 1e-9) & (F.col("tconst") <= F.col("last")))
    contenders = known(panes.join(F.broadcast(lowest), "minute", "left").where(reaches).select("tconst").distinct())
    return rank_per_window(averages(panes_of(contenders), minutes), k)


def _named(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    """Names for the few titles that were ranked."""
    named = ranked.join(titles.select("tconst", "primary_title"), "tconst")
    return named.select("window_end", "rank", "tconst", "primary_title", "avg_score")


def top_ids(panes: DataFrame, k: int = 3, size_minutes: int = 10) -> DataFrame:
    """The ``k`` best title ids per sliding window, unknown ids included."""
    return _best(panes, _sliding_avg, size_minutes, k)


def top_titles(panes: DataFrame, titles: DataFrame, k: int = 3, size_minutes: int = 10) -> DataFrame:
    """The ``k`` best known titles per sliding window, with names; unknown ids take no place."""
    return _named(_best(panes, _sliding_avg, size_minutes, k, titles), titles)


def top_titles_weighted(panes: DataFrame, titles: DataFrame, k: int = 3, span_minutes: int = 19) -> DataFrame:
    """The ``k`` best known titles per minute by the triangular weighted mean."""
    return _named(_best(panes, weighted_avg, span_minutes, k, titles), titles)


def period_counts(panes: DataFrame, period_minutes: int = 15) -> DataFrame:
    """(window_end, tconst, n): votes per title in tumbling periods."""
    end = _period_end("minute", period_minutes)
    return dealt_by(panes, "tconst").groupBy(end.alias("window_end"), "tconst").agg(F.sum("n").alias("n"))


def trending(panes: DataFrame, titles: DataFrame, period_minutes: int = 15) -> DataFrame:
    """(window_end, tconst, primary_title, n): known titles with strictly more
    votes in a period than in the one before; a silent period counts 0.

    Each pane counts for its own period and, as the previous count, for the
    next one; one aggregation sums both, so the state per title is two counts
    however long the title stays silent.
    """
    end, none = _period_end("minute", period_minutes), F.lit(0).cast("bigint")
    sides = F.explode(F.array(
        F.struct(end.alias("end"), F.col("n").alias("cur"), none.alias("prev")),
        F.struct(_plus_minutes(end, period_minutes).alias("end"), none.alias("cur"), F.col("n").alias("prev")),
    ))
    counts = dealt_by(panes, "tconst").select("tconst", sides.alias("s")).groupBy(F.col("s.end").alias("window_end"), "tconst").agg(
        F.sum("s.cur").alias("n"), F.sum("s.prev").alias("prev")
    )
    rising = counts.where(F.col("n") > F.col("prev"))
    return rising.join(titles.select("tconst", "primary_title"), "tconst").select(
        "window_end", "tconst", "primary_title", "n"
    )
