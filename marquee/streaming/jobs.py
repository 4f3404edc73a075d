"""Streaming jobs over the vote feed.

Each ``start_*`` function takes a feed of (seq, ts, line) rows, starts one
query and returns its handle. With ``trigger=None`` a query processes what the
feed holds and stops (a replay); with an interval such as ``"60 seconds"`` it
keeps running. Every query has its own checkpoint folder and restarts from it
without losing or repeating output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.votes import parse_votes, told_apart, votes_among
from marquee.sources import vote_log
from marquee.streaming import panes as pane_ops
from marquee.streaming import views
from marquee.streaming.sinks import hour_of, hours_in, read_hours, replace_batch, start_batches

_LANDED = "seq bigint, ts timestamp, tconst string, score double, minute timestamp, batch bigint"
_REJECTED = "seq bigint, ts timestamp, line string, batch bigint"


def start_archive(feed: DataFrame, out: str, checkpoint: str, trigger: str | None = "60 seconds") -> StreamingQuery:
    """Archive each batch's raw lines, once per seq and exactly as received, as text files."""
    return start_batches(
        feed, lambda lines, batch: replace_batch(lines.select("line"), out, batch, "text", lineSep="\n"), checkpoint, trigger
    )


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived lines; only line feeds end a line, carriage returns stay."""
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def _parse(lines: DataFrame) -> DataFrame:
    """(seq, ts, tconst, score, minute, task) votes of a batch."""
    return parse_votes(lines, "minute", "task")


def _land(lines: DataFrame, batch: int, votes_out: str, quarantine_out: str) -> None:
    """Write the votes and the malformed lines of ``told_apart`` lines."""
    replace_batch(votes_among(lines).drop("task"), votes_out, batch)
    replace_batch(lines.where("tconst is null").select("seq", "ts", "line"), quarantine_out, batch)


def start_ingest(feed: DataFrame, votes_out: str, quarantine_out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land the parsed votes (seq, ts, tconst, score, minute) and, in a folder of
    their own, the malformed lines (seq, ts, line), from one pass over the feed."""

    def write(lines: DataFrame, batch: int) -> None:
        lines = told_apart(lines, "minute", "task").persist()
        _land(lines, batch, votes_out, quarantine_out)
        lines.unpersist()

    return start_batches(feed, write, checkpoint, trigger)


def read_landed_votes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_LANDED).parquet(out).drop("batch")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_REJECTED).parquet(out).drop("batch")


def _log(votes: DataFrame, batch: int, out: str, period: str) -> None:
    rows = vote_log.log_rows(votes, period)
    replace_batch(rows, out, batch, "csv", by=("period",), **vote_log.LOG_OPTIONS)


def start_vote_log(feed: DataFrame, out: str, checkpoint: str, trigger: str | None = None, period: str = vote_log.PERIOD) -> StreamingQuery:
    """Write stamped votes into one folder per period, named by its end."""
    return start_batches(feed, lambda lines, batch: _log(_parse(lines), batch, out, period), checkpoint, trigger)


def read_vote_log(spark: SparkSession, out: str) -> DataFrame:
    """(period_end, tconst, score, minute) rows of a vote log; the folder names give the period's end."""
    logged = vote_log.scan_vote_logs(spark, out, keep_period=True)
    end = F.from_utc_timestamp(F.to_timestamp(F.col("period").cast("string"), vote_log.PERIOD_FORMAT), F.current_timezone())
    return logged.select(end.alias("period_end"), "tconst", "score", "minute")


def _add_panes(votes: DataFrame, batch: int, out: str) -> None:
    panes = pane_ops.sliced_panes(votes, "task")
    replace_batch(panes.withColumn("hour", hour_of("minute")), out, batch, by=("hour",))


def start_panes(feed: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write each batch's vote counts and sums per minute and title."""
    return start_batches(feed, lambda lines, batch: _add_panes(_parse(lines), batch, out), checkpoint, trigger)


def read_panes(spark: SparkSession, out: str) -> DataFrame:
    """The (minute, tconst, n, total) panes of all batches; a minute and title may have several, which views add up."""
    return spark.read.schema(pane_ops.PANE_SCHEMA).parquet(out).select("minute", "tconst", "n", "total")


@dataclass
class AppOutputs:
    """Folders of the vote application under one root."""

    root: str

    def __post_init__(self) -> None:
        for name in ("votes", "quarantine", "log", "panes", "top3", "trending", "checkpoint"):
            setattr(self, name, f"{self.root}/{name}")


def _publish(votes: DataFrame, batch: int, out: AppOutputs, titles: DataFrame) -> None:
    """Rank the windows anew that hold votes of this batch.

    A row without a title marks every window that was ranked, so that readers
    know it even if nothing is left in it.
    """
    spark = votes.sparkSession
    minutes = votes.select("minute").distinct().coalesce(1).persist()
    for folder, touched, reach, rank in (
        (out.top3, views.window_ends(minutes, 10), 10, lambda p: views.top_titles(p, titles, 3)),
        (out.trending, views.period_ends(minutes, 15), 30, lambda p: views.trending(p, titles, 15)),
    ):
        needed = views.minutes_before(touched, reach)
        panes = read_hours(spark, out.panes, pane_ops.PANE_SCHEMA, hours_in(needed.select(hour_of("minute").alias("hour"))))
        seconds = needed.select(F.unix_seconds("minute").alias("second"))  # whole numbers are looked up faster
        near = panes.join(F.broadcast(seconds), F.unix_seconds("minute") == F.col("second"), "left_semi")
        ranked = rank(near).join(F.broadcast(touched), "window_end", "left_semi")
        replace_batch(ranked.unionByName(touched, allowMissingColumns=True), folder, batch)
    minutes.unpersist()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ranking of every window."""
    rows = spark.read.parquet(folder)
    newest = rows.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(newest), ["window_end", "batch"]).where("tconst is not null").drop("batch")


def start_vote_app(feed: DataFrame, titles: DataFrame, root: str, trigger: str | None = "60 seconds") -> StreamingQuery:
    """The live application: one query reads the feed once and keeps up the
    landed votes and their quarantine, the period log, the per-minute top
    three and the trending titles."""
    out = AppOutputs(root)

    def write(lines: DataFrame, batch: int) -> None:
        lines = told_apart(lines, "minute", "task").persist()
        votes = votes_among(lines)
        _land(lines, batch, out.votes, out.quarantine)
        _log(votes, batch, out.log, vote_log.PERIOD)
        _add_panes(votes, batch, out.panes)
        _publish(votes, batch, out, titles)
        lines.unpersist()

    return start_batches(feed, write, out.checkpoint, trigger)
