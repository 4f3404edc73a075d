"""Text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import text as ops
from marquee.sources import catalog, tsv


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count space-separated words over every line of the ``documents`` table."""
    docs = catalog.read_table(spark, root, "documents").select("text")
    return ops.word_count(ops.lines_of(docs))


def word_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Count space-separated words over every line of the text files at ``path``."""
    return ops.word_count(tsv.scan_text(spark, path))


WORD_COUNT_SQL = r"""
WITH docs AS (
  SELECT regexp_replace(text, '(\r\n|\r|\n)$', '') AS body FROM documents WHERE text <> ''
), lines AS (
  SELECT unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM docs
), toks AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM lines
)
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""
