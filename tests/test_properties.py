"""Properties of the co-star relations, the graph search, word counting and
the physical plans."""

from collections import defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.operators import collaborators, graph, rankings, text
from marquee.plans import rankings as ranking_jobs, streams, collaborators as collab_jobs


@pytest.fixture(scope="module")
def credits(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/title_principals.parquet")


def test_pairs_are_symmetric_and_never_self(credits):
    pairs = collaborators.collaborator_pairs(credits)
    swapped = pairs.select(F.col("collaborator").alias("nconst"), F.col("nconst").alias("collaborator"))
    assert pairs.exceptAll(swapped).count() == 0
    assert pairs.where(F.col("nconst") == F.col("collaborator")).count() == 0


def test_sets_are_symmetric(credits):
    sets = collaborators.collaborator_sets(credits)
    edges = sets.select("nconst", F.explode("collaborators").alias("other"))
    back = edges.select(F.col("other").alias("nconst"), F.col("nconst").alias("other"))
    assert edges.exceptAll(back).count() == 0


def test_costar_distance_matches_plain_bfs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT tconst, nconst FROM read_parquet('{root}/title_principals.parquet') "
        "WHERE category LIKE '%actor%' OR category LIKE '%actress%' OR category LIKE '%self%'"
    ).fetchall()
    by_title, by_person = defaultdict(set), defaultdict(set)
    for t, n in rows:
        by_title[t].add(n)
        by_person[n].add(t)
    source = con.execute(
        f"SELECT nconst FROM read_parquet('{root}/title_principals.parquet') "
        "WHERE category LIKE '%actor%' OR category LIKE '%actress%' OR category LIKE '%self%' "
        "GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1"
    ).fetchall()[0][0]
    dist = {source: 0}
    queue = deque([source])
    while queue:
        p = queue.popleft()
        for t in by_person[p]:
            for q in by_title[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = {r.nconst: r.distance for r in collab_jobs.costar_distance(spark, root).collect()}
    assert got == dist


def _java_split_counts(lines):
    counts = defaultdict(int)
    for line in lines:
        tokens = line.split(" ")
        if line != "":
            while tokens and tokens[-1] == "":
                tokens.pop()
        for t in tokens:
            counts[t] += 1
    return dict(counts)


def test_word_count_follows_line_counter_rules(spark):
    # Made-up documents with the awkward cases of line and space splitting.
    docs = [
        "a b  c",
        " lead and trail  ",
        "line one\nline two\r\nline three\rend\n",
        "\n\nafter two empty lines",
        "   ",
        "",
        None,
        "tab\tinside, Punct! ÉCOLE école",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "text string")
    got = {r.word: r.n for r in text.word_count(text.lines_of(df)).collect()}
    lines = []
    for d in docs:
        if not d:
            continue
        body = d[:-2] if d.endswith("\r\n") else d[:-1] if d.endswith(("\n", "\r")) else d
        lines.extend(body.replace("\r\n", "\n").replace("\r", "\n").split("\n"))
    assert got == _java_split_counts(lines)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(ranking_jobs.top3_titles_by_actor(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("job", [
    collab_jobs.collaborator_pairs, collab_jobs.actor_collaborator_sets, collab_jobs.frequent_costar_pairs,
    ranking_jobs.top_titles_by_person,
])
def test_no_python_or_cartesian_work(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert bad not in plan


def test_profile_json_carries_the_profile(spark, data_dir):
    import json

    from marquee.plans import tables

    root = f"{data_dir}/sf0.001"
    exported = {r.nconst: json.loads(r.json) for r in tables.person_profile_json(spark, root).collect()}
    profiles = {r.nconst: r.asDict() for r in tables.person_profiles_table(spark, root).collect()}
    assert exported.keys() == profiles.keys()
    for key, record in exported.items():
        expected = {k: v for k, v in profiles[key].items() if k != "nconst"}
        assert record == expected


def test_similar_titles_tasks_grow_with_the_credits(spark, monkeypatch):
    """Made-up credits: 40 people on five titles each, all titles of a person tied equally."""
    from marquee.operators import collaborators

    monkeypatch.setattr(collaborators, "CREDITS_PER_TASK", 10)
    credits = spark.range(200).selectExpr("concat('tt', id) AS tconst", "concat('nm', id div 5) AS nconst")
    similar = collaborators.similar_titles(credits)
    assert similar.rdd.getNumPartitions() == 20
    got = {(r["tconst"], r["similar_tconst"], r["score"]) for r in similar.collect()}
    assert got == {(f"tt{a}", f"tt{b}", 0.2) for a in range(200) for b in range(a // 5 * 5, a // 5 * 5 + 5) if a != b}
