"""Title similarity, yearly summaries, the nightly profile refresh and bucketed tables."""

from collections import defaultdict

import pytest

from marquee.operators import collaborators as ops
from marquee.plans import collaborators, credits, rankings, tables
from marquee.sources import catalog
from marquee.streaming import sinks
from marquee.workspace import new_run_dir
from tests import fixture, oracle


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_titles_keep_their_error(spark, data_dir, folder):
    root, true, found = f"{data_dir}/{folder}", defaultdict(dict), defaultdict(list)
    for a, b, score in oracle.rows_of_duck(oracle.duck(root), collaborators.TITLE_TIES_SQL)[1]:
        true[a][b] = score
    for r in collaborators.similar_titles(spark, root).orderBy("tconst", "rank").collect():
        assert r["rank"] == len(found[r["tconst"]]) + 1
        found[r["tconst"]].append((-r["score"], r["similar_tconst"]))
    assert set(found) <= set(true) and len(found) > 50
    for title, ties in true.items():
        rows = found[title]
        assert rows == sorted(rows) and len(dict(map(reversed, rows))) == len(rows) <= 5
        assert all(abs(-score - ties[other]) <= 0.01 for score, other in rows)
        least = -rows[-1][0] if len(rows) == 5 else 0
        assert all(score <= least + 0.01 for other, score in ties.items() if other not in {o for _, o in rows})


def test_prolific_people_form_no_pairs(spark):
    made = [(f"tt{i}", "nm0") for i in range(3000)] + [(f"tt{i}", f"nm{1 + i // 2}") for i in range(20)]
    rows = ops.similar_titles(spark.createDataFrame(made, "tconst string, nconst string")).collect()
    assert {(r["tconst"], r["similar_tconst"], r["score"]) for r in rows} == {(f"tt{i}", f"tt{i ^ 1}", 0.5) for i in range(20)}


def test_active_actors_are_close_and_years_are_added_alone(spark, data_dir):
    root, path = f"{data_dir}/sf0.01", new_run_dir(spark, "years")
    exact = {r[0]: r[1:] for r in oracle.rows_of_duck(oracle.duck(root), credits.ACTIVE_ACTORS_BY_YEAR_SQL)[1]}
    titles = catalog.titles(spark, root)
    credits.add_actor_years(catalog.credits(spark, root), titles.where("start_year < 2010"), path)
    rows = credits.active_actors_by_year(spark, root, path).collect()  # years before 2010 are added again, which changes nothing
    assert {r["start_year"] for r in rows} == set(exact)
    for r in rows:
        assert (r["actors"], r["actors_10y"]) == pytest.approx(exact[r["start_year"]], rel=0.02)


def _catalogue(spark):
    root = new_run_dir(spark, "catalogue")
    for name, table in (("title_basics", fixture.titles), ("title_ratings", fixture.ratings), ("title_principals", fixture.credits), ("name_basics", fixture.people)):
        table(spark).write.parquet(catalog.table_path(root, name))
    return root


def test_bucketed_tables_join_without_shuffling_credits(spark, data_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS films LOCATION '%s'" % new_run_dir(spark, "films"))
    small = f"{data_dir}/sf0.001"
    root = catalog.bucket_by_title(spark, small, "films", new_run_dir(spark, "buckets"), 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        best = rankings.top3_titles_by_actor(spark, root)
        plan = best._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(nconst" in plan and "Exchange hashpartitioning(tconst" not in plan
        assert set(best.collect()) == set(rankings.top3_titles_by_actor(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql("DROP DATABASE films CASCADE")


def test_a_batch_reads_only_its_own_hours(spark):
    path, schema = new_run_dir(spark, "hours"), "seq bigint, hour bigint, batch bigint"
    for batch in range(12):
        sinks.replace_batch(spark.createDataFrame([(batch, batch // 3)], "seq bigint, hour bigint").coalesce(1), path, batch, by=("hour",))
        read = sinks.read_hours(spark, path, schema, [batch // 3])
        assert len(read.inputFiles()) == batch % 3 + 1 and {r["seq"] for r in read.collect()} == set(range(batch // 3 * 3, batch + 1))
    assert sinks.read_hours(spark, path, schema, [77]).count() == 0
