"""The vote log: stamped votes in one folder per ten-minute period.

Each folder ``period=<yyyy-MM-ddTHH-mm>`` is named by the end of its period
and holds headerless tab-separated lines ``tconst, score, minute``. The
streaming job writes it; a batch writer with the same layout exists for
back-fills. Readers see all folders as one table, and a filter on
``period`` prunes folders.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import VOTE_LOG_SCHEMA

PERIOD = "10 minutes"
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"
PERIOD_FORMAT = "yyyy-MM-dd'T'HH-mm"

LOG_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escape": "",
    "nullValue": "\\N",
    "timestampFormat": MINUTE_FORMAT,
    "timeZone": "UTC",
}


def period_end(ts: Column | str = "ts", period: str = PERIOD) -> Column:
    """End of the epoch-aligned tumbling period [start, end) holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, period).end


def log_rows(votes: DataFrame, period: str = PERIOD) -> DataFrame:
    """(period, tconst, score, minute) rows of the log for stamped votes."""
    end = period_end("ts", period)
    return votes.select(
        F.date_format(F.to_utc_timestamp(end, F.current_timezone()), PERIOD_FORMAT).alias("period"),
        "tconst",
        "score",
        F.date_trunc("minute", "ts").alias("minute"),
    )


def write_vote_log(votes: DataFrame, root: str, period: str = PERIOD) -> None:
    """Batch back-fill of the log from (ts, tconst, score) votes."""
    log_rows(votes, period).write.options(**LOG_OPTIONS).partitionBy("period").mode("append").csv(root)


def logged_files(spark: SparkSession, root: str) -> DataFrame:
    """(tconst, score, file): the logged votes with the name of their file, which no later write reuses."""
    df = spark.read.options(**LOG_OPTIONS).option("mode", "FAILFAST").schema(VOTE_LOG_SCHEMA).csv(root)
    return df.select("tconst", "score", F.col("_metadata.file_name").alias("file"))


def file_names(logged: DataFrame) -> DataFrame:
    """(file): the names of the files behind ``logged_files`` votes, from the list that Spark made before reading them."""
    names = sorted({path.rsplit("/", 1)[-1] for path in logged.inputFiles()})  # one task's files share a name in all periods
    return logged.sparkSession.createDataFrame(pa.table({"file": pa.array(names, pa.string())}))


def scan_vote_logs(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    """Every period folder under ``root`` as one (tconst, score, minute) table."""
    df = spark.read.options(**LOG_OPTIONS).option("mode", "FAILFAST").schema(VOTE_LOG_SCHEMA).csv(root)
    return df if keep_period else df.select("tconst", "score", "minute")
