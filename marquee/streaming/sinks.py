"""Running streaming queries whose batches count every line once, however late.

No state is kept in the stream. Each batch drops the copies within itself and
the lines that earlier batches took in, which a table of sequence numbers by
hour tells; copies share their time, so only the batch's own hours are read.
A row of that table has a bit for each of 64 consecutive numbers, as numbers
that follow each other mostly fall in the same hour.
A batch is dealt out by time once, in tasks of bounded size: its lines are
counted by ten-minute span, which tells where each task begins. Copies meet
there, and each task writes to the folders of few hours and periods.
The folders of other hours are not even listed, so that a batch costs the same
however long the query has been running.
Every output of a batch goes to a folder of its own, which a replay after a
failure replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.catalog import path_exists

_SEEN = "block bigint, bits bigint, hour bigint, batch bigint"

# How a batch writes: up to so many folders are open at once, so that rows need no sorting by folder,
# and times are stored as whole numbers, which are faster to write and read than the default.
_WRITING = {"spark.sql.maxConcurrentOutputFileWriters": "64", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# How many lines of a batch one task handles, about.
LINES_PER_TASK = 500_000
# Lines are counted by spans of so many seconds, of which an hour holds six.
SPAN = 600
# Parts of a span's lines, so that a busy span can be shared by several tasks.
SLICES = 4096


def trigger_options(trigger: str | None) -> dict:
    """``None`` processes what is available and stops; else a processing-time interval."""
    return {"availableNow": True} if trigger is None else {"processingTime": trigger}


def replace_batch(rows: DataFrame, out: str, batch_id: int, fmt: str = "parquet", by: tuple[str, ...] = (), **options) -> None:
    """Write one batch's rows below ``out``, replacing those of an earlier attempt."""
    writer = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").options(**options).partitionBy(*by, "batch").format(fmt).save(out)


def hour_of(ts: str) -> Column:
    """Number of whole hours since 1970 (UTC)."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("bigint")


def hours_in(rows: DataFrame) -> list[int]:
    return [r["hour"] for r in rows.select("hour").distinct().collect()]  # one row for each hour of a batch


def stored_hours(spark: SparkSession, path: str, hours: list[int]) -> list[int]:
    """Those of these hours that a table written by hour has."""
    return [hour for hour in sorted(hours) if path_exists(spark, f"{path}/hour={hour}")]


def read_hours(spark: SparkSession, path: str, schema: str, hours: list[int]) -> DataFrame:
    """The rows of these hours in a table that batches wrote by hour."""
    folders = [f"{path}/hour={hour}" for hour in stored_hours(spark, path, hours)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _dealt_by_time(lines: DataFrame, spans: dict[int | None, int]) -> tuple[DataFrame, int]:
    """The lines with the number of their ``task``, and how many tasks there are.

    ``spans`` has the number of lines in each span. Tasks follow each other in time and take equal shares.
    """
    spark, total = lines.sparkSession, sum(spans.values())
    tasks = max(spark.sparkContext.defaultParallelism, total // LINES_PER_TASK)
    order = sorted(span for span in spans if span is not None)
    shares = [spans[span] * tasks / total for span in order]
    starts = spark.createDataFrame(pa.table({
        "span": pa.array(order, pa.int64()), "start": pa.array([0, *accumulate(shares)][:len(order)], pa.float64()), "share": pa.array(shares, pa.float64()),
    }))
    place = F.col("start") + F.col("share") * F.pmod(F.hash("seq"), F.lit(SLICES)) / SLICES
    placed = lines.withColumn("span", _span_of("ts")).join(F.broadcast(starts), "span", "left")
    return placed.select(*lines.columns, F.coalesce(F.floor(place).cast("int"), F.lit(0)).alias("task")), tasks


def _span_of(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / SPAN).cast("bigint")


def _numbers(batch: DataFrame) -> DataFrame:
    """(span, block, lines, bits): which sequence numbers lie in each time span, and how many lines; bare lines have no block."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _place_in_block())
    return batch.groupBy(_span_of("ts").alias("span"), _block().alias("block")).agg(F.count("*").alias("lines"), F.bit_or(bit).alias("bits"))


def _block() -> Column:
    return F.shiftright("seq", 6)


def _place_in_block() -> Column:
    return F.col("seq").bitwiseAND(63).cast("int")


def _unseen(batch: DataFrame, numbers: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The lines of a batch that no earlier batch had, each once, with their ``minute`` and the ``task`` that has them."""
    counts = numbers.groupBy("span", F.isnull("block").alias("bare")).agg(F.sum("lines").alias("lines")).collect()  # twelve rows an hour at most
    spans = {r["span"]: r["lines"] for r in counts if not r["bare"]}
    numbered = batch.where("seq is not null")
    if known := stored_hours(batch.sparkSession, seen, list({span * SPAN // 3600 for span in spans if span is not None})):
        before = read_hours(batch.sparkSession, seen, _SEEN, known).where(F.col("batch") != batch_id)
        before = before.groupBy("hour", "block").agg(F.bit_or("bits").alias("bits"))
        placed = numbered.withColumn("hour", hour_of("ts")).withColumn("block", _block()).join(before, ["hour", "block"], "left")
        numbered = placed.where(F.isnull("bits") | (F.getbit("bits", _place_in_block()) == 0)).select(*batch.columns)
    dealt, tasks = _dealt_by_time(numbered, spans)
    new = dealt.repartitionById(tasks, "task").dropDuplicates(["seq", "ts", "task"])
    if any(r["bare"] for r in counts):
        new = new.union(batch.where("seq is null").withColumn("task", F.lit(0)))
    return new.withColumn("minute", F.date_trunc("minute", "ts"))


def start_batches(
    feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that hands each batch's new lines to ``write(lines, batch_id)``.

    The lines are not stored in between; a ``write`` that reads them more than once persists what it needs.
    """
    seen = f"{checkpoint}/seen"

    def each(batch: DataFrame, batch_id: int) -> None:
        for key, value in _WRITING.items():
            batch.sparkSession.conf.set(key, value)  # a streaming query has a session of its own
        numbers = _numbers(batch).persist()
        write(_unseen(batch, numbers, seen, batch_id), batch_id)
        hour = F.floor(F.col("span") * SPAN / 3600).cast("bigint")
        replace_batch(numbers.where("block is not null").select("block", "bits", hour.alias("hour")).repartition("hour"), seen, batch_id, by=("hour",))
        numbers.unpersist()

    query = feed.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/query")
    return query.trigger(**trigger_options(trigger)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process its input and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
