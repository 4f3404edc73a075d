"""The vote feed as a stream.

A feed is a folder that receives files of (seq, ts, line) rows. Redelivered
lines repeat their seq and ts. A feed without sequence numbers has a null seq,
and then no line is a copy of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import VOTE_FEED_SCHEMA

# How many feed files one batch takes in at most.
FILES_PER_BATCH = 1000


def read_vote_feed(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the feed files under ``path`` with the declared feed schema.

    ``path`` is a folder of feed files or a single file, in any file system.
    """
    reader = spark.readStream.schema(VOTE_FEED_SCHEMA).format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only this name matches reads a single file as well as a folder.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def stamp_arrival(lines: DataFrame) -> DataFrame:
    """Bare lines as a feed: no sequence number, and the time of arrival."""
    return lines.select(F.lit(None).cast("bigint").alias("seq"), F.current_timestamp().alias("ts"), "line")


def read_socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A live text feed over a socket.

    A socket can't be replayed after a restart; ``jobs.start_vote_app`` reads
    it over a single connection.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return stamp_arrival(lines.withColumnRenamed("value", "line"))
