"""Streaming jobs replayed over a feed that arrives in several files, with a
stop and a restart from the checkpoint in between; results must equal the
batch result over the whole feed."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import votes as batch_votes
from marquee.streaming import feed as feeds
from marquee.streaming import jobs, views
from marquee.streaming.sinks import run_to_end, start_batches

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(data_dir):
    """The small feed cut into files in delivery order, one folder each run."""
    table = pq.read_table(f"{data_dir}/sf0.001/vote_stream.parquet").sort_by("seq")
    step = -(-table.num_rows // PARTS)
    return [table.slice(i * step, step) for i in range(PARTS)]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="marquee-stream-", dir="/tmp")


def _deliver(folder, parts, start, stop):
    for i in range(start, stop):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _replay_in_two_runs(spark, parts, start_query):
    """Deliver half the files, run to the end, stop; deliver the rest and
    restart from the same checkpoint."""
    run = _fresh()
    feed_dir = os.path.join(run, "feed")
    os.makedirs(feed_dir)
    _deliver(feed_dir, parts, 0, PARTS // 2)
    for q in start_query(feeds.read_vote_feed(spark, feed_dir, max_files_per_trigger=1), run):
        run_to_end(q)
    _deliver(feed_dir, parts, PARTS // 2, PARTS)
    for q in start_query(feeds.read_vote_feed(spark, feed_dir, max_files_per_trigger=1), run):
        run_to_end(q)
    return run


def _same(a, b):
    assert Counter(a.collect()) == Counter(b.collect())


def test_panes_restart_equals_batch(spark, data_dir, feed_parts):
    run = _replay_in_two_runs(
        spark, feed_parts,
        lambda f, run: [jobs.start_panes(f, f"{run}/panes", f"{run}/ck")],
    )
    streamed = views.sliding_avg(jobs.read_panes(spark, f"{run}/panes"))
    whole = spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")
    batch = views.sliding_avg(
        batch_votes.valid_votes(whole).groupBy(F.window("ts", "1 minute").start.alias("minute"), "tconst").agg(
            F.count("*").alias("n"), F.sum("score").alias("total"))
    )
    _same(streamed, batch)


def test_ingest_restart_neither_loses_nor_repeats(spark, data_dir, feed_parts):
    run = _replay_in_two_runs(
        spark, feed_parts,
        lambda f, run: [jobs.start_ingest(f, f"{run}/votes", f"{run}/quarantine", f"{run}/ck")],
    )
    whole = spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")
    landed = jobs.read_landed_votes(spark, f"{run}/votes")
    _same(landed.select("seq", "ts", "tconst", "score"), batch_votes.valid_votes(whole).select("seq", "ts", "tconst", "score"))
    _same(jobs.read_quarantine(spark, f"{run}/quarantine"), batch_votes.rejected_lines(whole))


def test_archive_keeps_lines_verbatim_once(spark, data_dir, feed_parts):
    run = _replay_in_two_runs(
        spark, feed_parts,
        lambda f, run: [jobs.start_archive(f, f"{run}/archive", f"{run}/ck", trigger=None)],
    )
    whole = spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")
    expected = whole.dropDuplicates(["seq"]).select("line")
    _same(jobs.read_archive(spark, f"{run}/archive"), expected)


def test_vote_log_feeds_rating_update(spark, data_dir, feed_parts):
    run = _replay_in_two_runs(
        spark, feed_parts,
        lambda f, run: [jobs.start_vote_log(f, f"{run}/log", f"{run}/ck")],
    )
    logged = jobs.read_vote_log(spark, f"{run}/log")
    whole = spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")
    expected = batch_votes.valid_votes(whole).select(
        F.window("ts", "10 minutes").end.alias("period_end"), "tconst", "score",
        F.date_trunc("minute", "ts").alias("minute"),
    )
    _same(logged, expected)
    folders = [d for d in os.listdir(f"{run}/log") if d.startswith("period=")]
    assert folders and all(len(d) == len("period=2026-03-06T00-10") for d in folders)


def test_application_publishes_the_batch_rankings(spark, data_dir, feed_parts):
    """Delivered last to first, so half of all votes are late, and with copies after the restart."""
    titles = spark.read.parquet(f"{data_dir}/sf0.001/title_basics.parquet")
    late = [feed_parts[i] for i in (3, 1)] + [feed_parts[3].slice(0, 500), feed_parts[2], feed_parts[0]]
    run, feed_dir = _fresh(), _fresh()
    for parts in (late[:2], late[2:]):
        for part in parts:
            pq.write_table(part, os.path.join(feed_dir, f"part-{len(os.listdir(feed_dir)):03d}.parquet"))
        feed = feeds.read_vote_feed(spark, f"file://{feed_dir}", max_files_per_trigger=1)
        run_to_end(jobs.start_vote_app(feed, titles, run, trigger=None))
    votes = batch_votes.valid_votes(spark.read.parquet(f"{data_dir}/sf0.001/vote_stream.parquet")).persist()
    panes = votes.groupBy(F.date_trunc("minute", "ts").alias("minute"), "tconst").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    out = jobs.AppOutputs(run)
    rounded = lambda df: df.withColumn("avg_score", F.round("avg_score", 9))
    top3 = jobs.read_published(spark, out.top3)
    expected = views.top_titles(panes, titles, 3)
    _same(rounded(top3).select(*expected.columns), rounded(expected))
    trending = views.trending(panes, titles, 15)
    _same(jobs.read_published(spark, out.trending).select(*trending.columns), trending)
    _same(jobs.read_landed_votes(spark, out.votes).select(*votes.columns), votes)
    assert jobs.read_vote_log(spark, out.log).count() == votes.count()


def test_busy_minutes_are_shared_and_rankings_stay_whole(spark, monkeypatch):
    """Made-up votes: many titles with equal means, fractions, and a title that is only good in some minutes."""
    monkeypatch.setattr("marquee.streaming.sinks.LINES_PER_TASK", 100)
    monkeypatch.setattr("marquee.streaming.panes.PANES_PER_TASK", 50)
    feed_dir, run = _fresh(), _fresh()
    spark.range(6000).selectExpr(
        "id AS seq", "timestamp_seconds(1772755200 + id % 1800) AS ts",
        "concat('tt', (id * 7919) % 211, '\t', CASE WHEN id % 5 = 0 THEN '10' ELSE cast((id * 31) % 8 AS string) || '.5' END) AS line",
    ).repartition(3).write.mode("append").parquet(feed_dir)
    run_to_end(jobs.start_panes(feeds.read_vote_feed(spark, feed_dir), f"{run}/panes", f"{run}/ck"))
    panes = jobs.read_panes(spark, f"{run}/panes")
    assert panes.agg(F.sum("n")).first()[0] == 6000
    assert len([f for f in panes.inputFiles()]) > 8  # 1800 seconds fall in one or two hours, so tasks shared them
    titles = spark.range(0, 211, 2).selectExpr("concat('tt', id) AS tconst", "'T' AS primary_title")
    known = panes.join(titles, "tconst", "left_semi")
    assert Counter(views.top_ids(panes).collect()) == Counter(views.rank_per_window(views.sliding_avg(panes)).collect())
    for got, scores in ((views.top_titles(panes, titles), views.sliding_avg(known)), (views.top_titles_weighted(panes, titles), views.weighted_avg(known))):
        assert Counter(got.drop("primary_title").collect()) == Counter(views.rank_per_window(scores).collect())


def test_windows_are_formed_in_tasks_of_bounded_size(spark, monkeypatch):
    """Made-up panes of a few busy titles, all read by one task."""
    monkeypatch.setattr("marquee.streaming.panes.PANES_PER_TASK", 50)
    panes = spark.range(0, 3000, 1, 1).selectExpr(
        "timestamp_seconds(1772755200 + 60 * (id % 100)) AS minute", "concat('tt', id % 30) AS tconst", "1L AS n", "cast(id % 7 AS double) AS total"
    )
    formed = []

    def averages(some, minutes):
        formed.append((some.count(), some.rdd.getNumPartitions()))
        return views._sliding_avg(some, minutes)

    ranked = views._best(panes, averages, 10, 3)
    assert len(formed) == 2 and all(tasks >= n // 50 > 8 for n, tasks in formed)
    assert Counter(ranked.collect()) == Counter(views.rank_per_window(views.sliding_avg(panes)).collect())


def test_tasks_of_a_batch_take_equal_shares(spark, monkeypatch):
    """Made-up lines, two thirds of them within one minute; the batch is not stored before it is written."""
    monkeypatch.setattr("marquee.streaming.sinks.LINES_PER_TASK", 200)
    feed_dir, run, shares = _fresh(), _fresh(), []
    spark.range(6000).selectExpr(
        "id AS seq", "timestamp_seconds(1772755200 + if(id % 3 = 0, id * 7, id % 60)) AS ts", "'tt1\t5' AS line"
    ).write.mode("append").parquet(feed_dir)

    def write(lines, batch):
        assert not lines.is_cached
        shares.extend(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect())

    run_to_end(start_batches(feeds.read_vote_feed(spark, feed_dir), write, f"{run}/ck"))
    assert sum(shares) == 6000 and len(shares) == 30 and max(shares) < 300


def test_sliding_windows_of_any_length_hold_their_panes(spark):
    """Made-up panes, some before 1970 and some minutes with two panes of a title."""
    panes = spark.range(400).selectExpr(
        "timestamp_seconds(60 * ((id * 37) % 150 - 40)) AS minute", "concat('tt', id % 5) AS tconst", "1 + id % 2 AS n", "cast(id % 11 AS double) AS total"
    )
    for size in (1, 7, 10):
        ends = panes.withColumn("j", F.explode(F.sequence(F.lit(1), F.lit(size))))
        plain = ends.groupBy(F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("j")).alias("window_end"), "tconst")
        _same(views.sliding_avg(panes, size), plain.agg((F.sum("total") / F.sum("n")).alias("avg_score")))


def test_lines_without_number_are_never_copies(spark, data_dir):
    folder, run = _fresh(), _fresh()
    spark.read.parquet(f"{data_dir}/odd/vote_stream.parquet").select("line").limit(5000).write.mode("append").parquet(folder)
    lines = spark.readStream.schema("line string").parquet(folder)
    run_to_end(jobs.start_ingest(feeds.stamp_arrival(lines), f"{run}/votes", f"{run}/bad", f"{run}/ck"))
    landed = jobs.read_landed_votes(spark, f"{run}/votes")
    whole = spark.read.parquet(folder).withColumn("seq", F.lit(0)).withColumn("ts", F.lit(0))
    _same(landed.select("tconst", "score"), batch_votes.parse_votes(whole).select("tconst", "score"))
    assert landed.where("minute is null").count() == 0
    assert jobs.read_quarantine(spark, f"{run}/bad").count() + landed.count() == 5000


def test_numbers_of_earlier_batches_are_known_by_bits(spark):
    """Made-up lines in three batches that share some numbers, also negative ones and both ends of a block."""
    feed_dir, run = _fresh(), _fresh()
    for condition in ("id % 3 = 0", "id % 2 = 0 OR id IN (-1, 63)", "true"):
        spark.range(-700, 3000, 1, 1).where(condition).selectExpr(
            "id AS seq", "timestamp_seconds(1772755200 + id) AS ts", "concat('tt1\t', abs(id)) AS line"
        ).write.mode("append").parquet(feed_dir)
        run_to_end(jobs.start_ingest(feeds.read_vote_feed(spark, feed_dir), f"{run}/votes", f"{run}/bad", f"{run}/ck"))
    landed = jobs.read_landed_votes(spark, f"{run}/votes").select("seq", "score").collect()
    assert sorted((r["seq"], r["score"]) for r in landed) == [(n, float(abs(n))) for n in range(-700, 3000)]
    assert spark.read.parquet(f"{run}/ck/seen").count() < 3 * 3700 / 40


def test_a_ranking_counts_panes_once(spark, monkeypatch):
    """Made-up panes; what is left of them is dealt out without being read for another count."""
    panes = spark.range(0, 3000, 1, 3).selectExpr(
        "timestamp_seconds(1772755200 + 60 * (id % 100)) AS minute", "concat('tt', id % 30) AS tconst", "1L AS n", "cast(id % 7 AS double) AS total"
    )
    counted = []
    monkeypatch.setattr("marquee.streaming.panes.PANES_PER_TASK", 50)
    monkeypatch.setattr(type(panes), "count", lambda df, count=type(panes).count: counted.append(df.columns) or count(df))
    ranked = views.top_ids(panes)
    monkeypatch.undo()
    assert counted.count(["minute", "tconst", "n", "total"]) == 1
    assert Counter(ranked.collect()) == Counter(views.rank_per_window(views.sliding_avg(panes)).collect())


def test_trending_sums_both_periods_at_once(spark):
    """Made-up panes: a title that rises, falls, stays silent for a period and returns, in several panes a minute."""
    votes = {0: 2, 1: 3, 2: 3, 4: 1, 5: 1}
    rows = [(900 * period + 60 * (i % 15), "tt1", 1, 5.0) for period, n in votes.items() for i in range(n)]
    panes = spark.createDataFrame(rows, "at long, tconst string, n long, total double").selectExpr("timestamp_seconds(at) AS minute", "tconst", "n", "total")
    titles = spark.createDataFrame([("tt1", "T")], "tconst string, primary_title string")
    rising = views.trending(panes, titles)
    assert sorted((int(r["window_end"].timestamp()) // 900 - 1, r["n"]) for r in rising.select("window_end", "n").collect()) == [(0, 2), (1, 3), (4, 1)]
    assert rising._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
