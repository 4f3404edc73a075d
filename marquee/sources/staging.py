"""Typed binary staging tables between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stage_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a typed Parquet table in a new folder (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged table back with the types it was written with."""
    return spark.read.parquet(path)
