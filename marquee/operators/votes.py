"""Batch operators over the vote feed: parsing, quarantine, per-title stats
and per-title vote lists.

Redelivered lines repeat their seq (with the same time and text), so every
operator counts each seq once. De-duplication is an aggregate on seq, whose
values are spread evenly; the hot title does not concentrate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.votes import is_valid_vote_line, trimmed_line


def _fields(line: str) -> tuple[Column, Column]:
    """Title id and score of a well-formed line, of which only the ends need to be cut off, and few lines have any to cut."""
    bare = F.startswith(F.col(line), F.lit("tt")) & (F.substring(line, -1, 1) > " ")
    line = F.when(bare, F.col(line)).otherwise(trimmed_line(line))
    return F.substring_index(line, "\t", 1), F.substring_index(line, "\t", -1).try_cast("double")


def parse_votes(feed: DataFrame, *keep: str) -> DataFrame:
    """(seq, ts, tconst, score) and the columns ``keep`` for the well-formed lines of ``feed`` (no de-duplication)."""
    tconst, score = _fields("line")
    return feed.where(is_valid_vote_line("line")).select("seq", "ts", tconst.alias("tconst"), score.alias("score"), *keep)


def told_apart(feed: DataFrame, *keep: str) -> DataFrame:
    """(seq, ts, tconst, score, line) and the columns ``keep`` for all lines of ``feed``, checked once.

    Votes have no ``line``, and malformed lines no ``tconst`` and ``score``.
    """
    tconst, score = _fields("line")
    valid = F.col("valid")
    return feed.withColumn("valid", is_valid_vote_line("line")).select(
        "seq", "ts", F.when(valid, tconst).alias("tconst"), F.when(valid, score).alias("score"), F.when(~valid, F.col("line")).alias("line"), *keep
    )


def votes_among(lines: DataFrame) -> DataFrame:
    """The votes of ``told_apart`` lines, as ``parse_votes`` gives them."""
    return lines.where("tconst is not null").drop("line")


def valid_votes(feed: DataFrame) -> DataFrame:
    """(seq, ts, tconst, score): each seq once, well-formed lines only.

    The line filter runs before the de-duplication shuffle, so rejected lines
    never cross the network. Copies share seq and ts, so the de-duplication
    key is (seq, ts).
    """
    return parse_votes(feed).dropDuplicates(["seq", "ts"])


def valid_votes_by_time(feed: DataFrame) -> DataFrame:
    """``valid_votes`` range-partitioned on (ts, seq): each task holds one
    contiguous stretch of time, so writers of time-bucketed folders touch few
    folders per task. The de-duplication reuses the range partitioning and
    adds no shuffle of its own."""
    return parse_votes(feed).repartitionByRange("ts", "seq").dropDuplicates(["seq", "ts"])


def rejected_lines(feed: DataFrame) -> DataFrame:
    """(seq, ts, line): each seq once whose line is not a well-formed vote,
    with the line exactly as received."""
    return feed.where(~is_valid_vote_line("line")).dropDuplicates(["seq", "ts"]).select("seq", "ts", "line")


def vote_stats(votes: DataFrame) -> DataFrame:
    """(tconst, avg_score, n): mean and count of votes per title, from
    (sum, count) partials combined map-side."""
    return votes.groupBy("tconst").agg(
        (F.sum("score") / F.count(F.lit(1))).alias("avg_score"),
        F.count(F.lit(1)).alias("n"),
    )


def vote_lists(votes: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """(tconst, scores[]): each title's scores in arrival order (ts, then seq).

    The list of a title is one row by definition; partial lists are built
    before the shuffle and the final sort runs on the collected structs.
    """
    entry = F.struct(*[F.col(c) for c in order], F.col("score"))
    return votes.groupBy("tconst").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["score"]).alias("scores")
    )
