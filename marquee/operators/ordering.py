"""Ordered results: global top-k and dense 1-based positions in a total order.

``top_k`` keeps the first ``k`` rows of an ordering without a global sort
(Spark plans it as a partial and a final take-ordered). ``with_position``
numbers every row of a total order without moving all rows to one task: the
rows are range-partitioned and sorted, each partition counts its rows, and a
running sum over the (one row per partition) count table gives each
partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.workspace import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank (bigint).

    ``order`` must be a total order (end with a unique key) so ranks are stable.
    """
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked


def with_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """All rows of ``df`` in ``order`` with a 1-based position column.

    The result keeps the sorted partition order, so collecting or writing it
    delivers rows in position order. The sorted rows are checkpointed to the
    shared checkpoint folder, which cuts the lineage and makes the partition
    ids used for the offsets stable under task retries.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cols = [c for c in df.columns]
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(pos_col), *cols)
    )
