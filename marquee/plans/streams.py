"""Vote-feed jobs run as Structured Streaming queries over a catalogue root.

Each job streams ``vote_stream`` from the root as a replay: the query
processes everything the feed holds, checkpointing as it goes, and stops.
The result is read back from what the query wrote. The same ``start_*``
functions in ``marquee.streaming.jobs`` run the queries live with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.votes import VALID_VOTES_SQL
from marquee.sources import catalog
from marquee.streaming import feed as feeds
from marquee.streaming import jobs, views
from marquee.streaming.sinks import run_to_end
from marquee.workspace import new_run_dir


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_vote_feed(spark, catalog.table_path(root, catalog.VOTE_FEED))


def replay_panes(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the feed into per-minute panes and return the final panes."""
    run = run or new_run_dir(spark, "panes")
    run_to_end(jobs.start_panes(_feed(spark, root), f"{run}/panes", f"{run}/_checkpoint"))
    return jobs.read_panes(spark, f"{run}/panes")


def ingest_vote_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Parse the feed into typed votes stamped with their minute, quarantining
    malformed lines; returns the landed votes."""
    run = run or new_run_dir(spark, "ingest")
    return ingest_feed(_feed(spark, root), run)


def ingest_feed(feed: DataFrame, run: str) -> DataFrame:
    """Land a feed's votes and malformed lines below ``run``; returns the landed votes."""
    spark = feed.sparkSession
    run_to_end(jobs.start_ingest(feed, f"{run}/votes", f"{run}/quarantine", f"{run}/_checkpoint"))
    return jobs.read_landed_votes(spark, f"{run}/votes").select("seq", "tconst", "score", "ts", "minute")


INGEST_VOTE_STREAM_SQL = f"""
SELECT seq, tconst, score, ts, date_trunc('minute', ts) AS minute FROM ({VALID_VOTES_SQL})
"""


def stream_archive(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive the raw feed lines as text, each seq once; returns the archive."""
    run = run or new_run_dir(spark, "archive")
    run_to_end(jobs.start_archive(_feed(spark, root), f"{run}/archive", f"{run}/_checkpoint", trigger=None))
    return jobs.read_archive(spark, f"{run}/archive")


STREAM_ARCHIVE_SQL = "SELECT line FROM (SELECT DISTINCT seq, ts, line FROM vote_stream)"


def stream_vote_log(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Log every valid vote into one folder per ten-minute period; returns
    the logged rows with their period end."""
    run = run or new_run_dir(spark, "vote-log")
    run_to_end(jobs.start_vote_log(_feed(spark, root), f"{run}/log", f"{run}/_checkpoint"))
    return jobs.read_vote_log(spark, f"{run}/log")


STREAM_VOTE_LOG_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 600) * 600 + 600) AS period_end, tconst, score,
       date_trunc('minute', ts) AS minute
FROM ({VALID_VOTES_SQL})
"""


def stream_sliding_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per title over the last ten minutes, at every minute."""
    return views.sliding_avg(replay_panes(spark, root), 10)


_SLIDING = f"""
SELECT date_trunc('minute', ts) + to_minutes(r.j) AS window_end, tconst, score
FROM ({VALID_VOTES_SQL}) v, range(1, 11) r(j)
"""

STREAM_SLIDING_AVG_SQL = f"""
SELECT window_end, tconst, avg(score) AS avg_score FROM ({_SLIDING}) GROUP BY window_end, tconst
"""


def stream_top_ids(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Every minute, the three title ids with the best ten-minute mean score."""
    return views.top_ids(replay_panes(spark, root), k)


STREAM_TOP_IDS_SQL = f"""
SELECT window_end, CAST(rank AS BIGINT) AS rank, tconst, avg_score FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY avg_score DESC, tconst) AS rank
  FROM ({STREAM_SLIDING_AVG_SQL})
) WHERE rank <= 3
"""


def stream_top_titles(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Every minute, the three known titles with the best ten-minute mean."""
    return views.top_titles(replay_panes(spark, root), catalog.titles(spark, root), k)


STREAM_TOP_TITLES_SQL = f"""
WITH s AS (
  SELECT window_end, tconst, avg(score) AS avg_score
  FROM ({_SLIDING}) WHERE tconst IN (SELECT tconst FROM title_basics) GROUP BY window_end, tconst
)
SELECT window_end, CAST(rank AS BIGINT) AS rank, tconst, primary_title, avg_score FROM (
  SELECT s.*, b.primary_title,
         row_number() OVER (PARTITION BY window_end ORDER BY avg_score DESC, s.tconst) AS rank
  FROM s JOIN title_basics b ON s.tconst = b.tconst
) WHERE rank <= 3
"""


def stream_top3_weighted(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Every minute, the top three known titles by the 19-minute mean with
    triangular weights that a window of ten-minute windows gives."""
    return views.top_titles_weighted(replay_panes(spark, root), catalog.titles(spark, root), k)


STREAM_TOP3_WEIGHTED_SQL = f"""
WITH e AS (
  SELECT date_trunc('minute', ts) + to_minutes(r.j) AS window_end, tconst, score, least(r.j, 20 - r.j) AS w
  FROM ({VALID_VOTES_SQL}) v, range(1, 20) r(j)
  WHERE tconst IN (SELECT tconst FROM title_basics)
), s AS (
  SELECT window_end, tconst, sum(w * score) / sum(w) AS avg_score FROM e GROUP BY window_end, tconst
)
SELECT window_end, CAST(rank AS BIGINT) AS rank, tconst, primary_title, avg_score FROM (
  SELECT s.*, b.primary_title,
         row_number() OVER (PARTITION BY window_end ORDER BY avg_score DESC, s.tconst) AS rank
  FROM s JOIN title_basics b ON s.tconst = b.tconst
) WHERE rank <= 3
"""


def stream_vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Votes per title in each fifteen-minute period."""
    return views.period_counts(replay_panes(spark, root), 15)


STREAM_VOTE_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 900) * 900 + 900) AS window_end, tconst, count(*) AS n
FROM ({VALID_VOTES_SQL}) GROUP BY ALL
"""


def stream_trending(spark: SparkSession, root: str) -> DataFrame:
    """Every fifteen minutes, the known titles with strictly more votes than
    in the period before."""
    return views.trending(replay_panes(spark, root), catalog.titles(spark, root), 15)


STREAM_TRENDING_SQL = f"""
WITH c AS ({STREAM_VOTE_COUNTS_SQL})
SELECT c.window_end, c.tconst, b.primary_title, c.n
FROM c LEFT JOIN c p ON p.tconst = c.tconst AND p.window_end = c.window_end - INTERVAL 15 MINUTE
JOIN title_basics b ON b.tconst = c.tconst
WHERE c.n > coalesce(p.n, 0)
"""


def vote_stream_app(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Replay the feed through the live application and return the rankings it
    published: (output, window_end, rank, tconst, primary_title, avg_score, n),
    where output is ``top3`` or ``trending``."""
    run = run or new_run_dir(spark, "vote-app")
    run_to_end(jobs.start_vote_app(_feed(spark, root), catalog.titles(spark, root), run, trigger=None))
    out = jobs.AppOutputs(run)
    top3, trending = (jobs.read_published(spark, folder) for folder in (out.top3, out.trending))
    return top3.select(F.lit("top3").alias("output"), "*", F.lit(None).cast("bigint").alias("n")).unionByName(
        trending.select(F.lit("trending").alias("output"), "*"), allowMissingColumns=True
    )
