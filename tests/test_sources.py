"""Dumps and files: written to a fresh folder, read back, compared."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F
from marquee.plans import text
from marquee.schemas import TITLE_SCHEMA
from marquee.sources import vote_log
from marquee.operators import votes


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="marquee-test-", dir="/tmp")


def _odd_titles(spark):
    # Made-up dirty titles: unclosed quote, padding, non-Latin text, nulls.
    rows = [
        ("tt0000001", "short", '"Unclosed', " padded ", 0, 1894, None, 1, "Documentary,Short"),
        ("tt0000002", "movie", "Ωμέγα 東京", "Ωμέγα", 1, None, None, None, None),
        ("tt0000003", "tvSeries", "trailing  ", "x", 0, 1999, 2001, 1200, "Drama"),
        ("tt10000000", "movie", 'with "inner" quotes', "y", 0, 2020, None, 95, "Comedy,Drama"),
    ]
    return spark.createDataFrame(rows, TITLE_SCHEMA)


def test_vote_log_round_trip(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")
    valid = votes.valid_votes_by_time(feed)
    root = _fresh() + "/log"
    vote_log.write_vote_log(valid, root)
    back = vote_log.scan_vote_logs(spark, root, keep_period=True)
    expected = valid.select("tconst", "score", F.date_trunc("minute", "ts").alias("minute"))
    assert Counter(back.drop("period").collect()) == Counter(expected.collect())
    # Folders are named by the end of their ten-minute period.
    sample = back.first()
    assert sample.period.endswith(("0", "0")) and len(sample.period) == len("2026-03-06T00-10")


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("to be  or\nnot to be\n")
    (tmp_path / "b.txt").write_text("\tto be")
    counts = {r["word"]: r["n"] for r in text.word_count_of_files(spark, f"file://{tmp_path}").collect()}
    assert counts == {"to": 2, "be": 3, "": 1, "or": 1, "not": 1, "\tto": 1}
