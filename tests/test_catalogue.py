"""Raw dumps turned into catalogue tables, and reports on them worked out by hand."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import titles
from marquee.plans import tables
from marquee.workspace import new_run_dir
from tests import fixture


def test_refresh_reports_changes_once(spark):
    dump = fixture.titles(spark)
    stored = dump.where("tconst <> 'tt1'").withColumn("genres", F.when(F.col("tconst") != "tt4", F.col("genres")))
    stored = stored.union(dump.where("tconst = 'tt1'").withColumn("tconst", F.lit("tt0")))
    run = new_run_dir(spark, "refresh")
    changes = tables.refresh_title_table(stored, dump, f"{run}/new")
    assert sorted(tuple(r) for r in changes.collect()) == [("tt0", "removed", []), ("tt1", "added", []), ("tt4", "changed", ["genres"])]
    assert tables.refresh_title_table(spark.read.parquet(f"{run}/new"), dump, f"{run}/again").count() == 0


def test_genre_charts_hold_back_few_votes(spark):
    # The mean of all ratings is 8.88.
    charts = titles.genre_charts(fixture.titles(spark), fixture.ratings(spark), k=1, prior_votes=10)
    got = {r["genre"]: (r["rank"], r["tconst"], round(r["weighted_rating"], 6)) for r in charts.collect()}
    assert got == {"Drama": (1, "tt1", 8.94), "Short": (1, "tt1", 8.94), "Comedy": (1, "tt4", round((160 + 88.8) / 30, 6))}
