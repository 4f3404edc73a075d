"""Vote-line parsing, rating upkeep and heavy hitters."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings, sketches, votes
from marquee.functions.votes import is_valid_vote_line, vote_score, vote_tconst


def test_vote_line_rules(spark):
    # Made-up feed lines, well-formed and malformed.
    cases = [
        ("tt123\t7", ("tt123", 7.0)),
        ("tt123\t8.0", ("tt123", 8.0)),
        ("tt123\t\t9", ("tt123", 9.0)),
        (" tt123\t5 ", ("tt123", 5.0)),
        ("tt123\t5\r", ("tt123", 5.0)),
        ("\ttt123\t5\t", ("tt123", 5.0)),
        ("tt123 7", None),
        ("tt123\t7\textra", None),
        ("tt123\tabc", None),
        ("tt123\t7,5", None),
        ("tt123\t", None),
        ("tt123\t.5", None),
        ("nm123\t7", None),
        ("tt\t7", None),
        ("", None),
        ("   ", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = df.select(
        "line", is_valid_vote_line("line").alias("ok"), vote_tconst("line").alias("t"), vote_score("line").alias("s")
    ).collect()
    for row, (_, want) in zip(got, cases):
        if want is None:
            assert not row.ok, row
        else:
            assert row.ok and (row.t, row.s) == want, row


def test_keep_unvoted_composes_over_disjoint_batches(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{root}/title_ratings.parquet")
    valid = votes.valid_votes(spark.read.parquet(f"{root}/vote_stream.parquet")).cache()
    # Two disjoint sets of seq: before and from the start of the second day.
    cut = F.lit("2026-03-07 00:00:00").cast("timestamp")
    first, second = valid.where(F.col("ts") < cut), valid.where(F.col("ts") >= cut)
    once = ratings.update_ratings(stored, valid, keep_unvoted=True)
    twice = ratings.update_ratings(ratings.update_ratings(stored, first, True), second, True)
    a = {r.tconst: (r.average_rating, r.num_votes) for r in once.collect()}
    b = {r.tconst: (r.average_rating, r.num_votes) for r in twice.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert a[k][0] == pytest.approx(b[k][0], rel=1e-12)


def test_heavy_hitters_against_exact_shares(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/odd/vote_stream.parquet")
    valid = votes.valid_votes(feed)
    total = valid.count()
    exact = {r.tconst: r.n / total for r in valid.groupBy("tconst").agg(F.count("*").alias("n")).collect()}
    got = {r.tconst: r.share for r in sketches.heavy_hitters(valid, "tconst").collect()}
    assert {t for t, s in exact.items() if s >= 0.01} <= set(got)
    for t, s in got.items():
        assert exact[t] >= 0.009 and abs(s - exact[t]) <= 0.001


def test_approx_actor_counts_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    credits = spark.read.parquet(f"{root}/title_principals.parquet")
    rated = spark.read.parquet(f"{root}/title_ratings.parquet")
    from marquee.operators.credits import actor_counts

    exact = actor_counts(credits, rated).first()
    est = sketches.approx_actor_counts(credits, rated).first()
    assert abs(est.actors - exact.actors) <= 0.02 * exact.actors
    assert abs(est.rated_actors - exact.rated_actors) <= 0.02 * exact.rated_actors


def test_busiest_people_report_how_many_act(spark, data_dir):
    from marquee.plans import credits

    said = []
    rows = credits.top_actors(spark, f"{data_dir}/sf0.001", report=said.append).collect()
    assert len(rows) == 10
    assert said == [f"people with an acting credit: {credits.actor_credit_counts(spark, f'{data_dir}/sf0.001').count()}"]
