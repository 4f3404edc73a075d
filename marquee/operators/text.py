"""Word counting over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import space_tokens, text_lines


def lines_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(line): every line of every document."""
    return docs.select(F.explode(text_lines(text_col)).alias("line"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, n): occurrences of each exact token, with a partial count per
    task before the shuffle (frequent words are the hot keys)."""
    words = lines.select(F.explode(space_tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
