"""Operators on the hand-made catalogue, where each expected value was
worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators import collaborators, credits as credit_ops, profiles, rankings, ratings, titles
from marquee.operators import people as people_ops, votes
from marquee.streaming import panes as pane_ops, views
from tests import fixture


@pytest.fixture(scope="module")
def cat(spark):
    return {
        "titles": fixture.titles(spark),
        "ratings": fixture.ratings(spark),
        "credits": fixture.credits(spark),
        "people": fixture.people(spark),
        "feed": fixture.vote_feed(spark),
    }


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_genre_counts_drop_unknown(cat):
    assert as_dict(titles.genre_counts(cat["titles"]), "genre", "n") == {"Comedy": 2, "Drama": 2, "Short": 1}
    with_unknown = as_dict(titles.genre_counts(cat["titles"], include_unknown=True), "genre", "n")
    assert with_unknown == {"Comedy": 2, "Drama": 2, "Short": 1, None: 1}


def test_high_rated_is_inclusive(cat):
    got = {r.tconst for r in titles.high_rated_titles(cat["ratings"]).collect()}
    assert got == {"tt1", "tt3", "tt6"}


def test_inner_against_full_outer(cat):
    assert titles.title_rating_names(cat["titles"], cat["ratings"]).count() == 4
    assert titles.title_table(cat["titles"], cat["ratings"]).count() == 6


def test_acting_counts(cat):
    assert as_dict(credit_ops.actor_credit_counts(cat["credits"]), "nconst", "total_movies") == {
        "nm1": 5, "nm2": 2, "nm4": 2}
    distinct = credit_ops.actor_credit_counts(cat["credits"], distinct_titles=True)
    assert as_dict(distinct, "nconst", "total_movies")["nm4"] == 1


def test_top_titles_need_no_title_row(cat):
    rows = rankings.top_titles_by_actor(cat["credits"], cat["ratings"]).orderBy("nconst", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.nconst, []).append(r.tconst)
    assert got == {"nm1": ["tt6", "tt3", "tt1"], "nm2": ["tt1", "tt2"]}
    assert [r.rank for r in rows if r.nconst == "nm1"] == [1, 2, 3]


def test_top_names_break_ties_by_id(cat):
    got = as_dict(rankings.top_title_names_by_actor(cat["credits"], cat["ratings"], cat["titles"]), "nconst", "names")
    assert got == {"nm1": ["Gamma", "Alpha", '"Beta'], "nm2": ["Alpha", '"Beta']}


def test_top_titles_by_person_keeps_empty_lists(cat):
    got = as_dict(rankings.top_titles_by_person(cat["credits"], cat["ratings"]), "nconst", "titles")
    assert got == {"nm1": ["tt6", "tt3", "tt1"], "nm2": ["tt1", "tt2"], "nm3": ["tt1"], "nm4": []}


def test_collaborator_sets_and_bags(cat):
    sets = as_dict(collaborators.collaborator_sets(cat["credits"]), "nconst", "collaborators")
    assert sets == {"nm1": ["nm2"], "nm2": ["nm1"], "nm4": []}
    bags = as_dict(collaborators.collaborator_bags(cat["credits"]), "nconst", "collaborators")
    assert bags == {"nm1": ["nm2", "nm2"], "nm2": ["nm1", "nm1"]}
    every_role = as_dict(collaborators.collaborator_sets(cat["credits"], acting_only=False), "nconst", "collaborators")
    assert every_role["nm3"] == ["nm1", "nm2"]


def test_actor_profiles_keep_both_meanings(cat):
    rows = {r.nconst: r for r in profiles.actor_profiles(
        cat["people"], cat["credits"], cat["ratings"], cat["titles"]).collect()}
    assert set(rows) == {"nm1", "nm2", "nm4", "nm5"}
    assert rows["nm4"].primary_name is None and rows["nm4"].total_movies == 2
    assert rows["nm5"].total_movies is None and rows["nm5"].top3_movies is None
    assert rows["nm1"].top3_movies == ["Gamma", "Alpha", '"Beta']


def test_person_profiles(cat):
    rows = {r.nconst: r for r in profiles.person_profiles(cat["people"], cat["credits"], cat["ratings"]).collect()}
    assert set(rows) == {"nm1", "nm2", "nm3", "nm4", "nm5"}
    assert rows["nm4"].top3_movies == [] and rows["nm4"].collaborators == []
    assert rows["nm5"].total_movies is None and rows["nm5"].collaborators is None
    assert rows["nm3"].collaborators == ["nm1", "nm2"]


def test_known_for_titles(cat):
    table = titles.title_table(cat["titles"], cat["ratings"])
    got = {(r.nconst, r.tconst) for r in people_ops.known_for_titles(cat["people"], table).collect()}
    assert got == {("nm1", "tt1"), ("nm1", "tt2"), ("nm3", "tt1"), ("nm5", "tt1")}


def test_update_ratings_weighted_mean(cat):
    voted = votes.valid_votes(cat["feed"])
    got = {r.tconst: (round(r.average_rating, 6), r.num_votes)
           for r in ratings.update_ratings(cat["ratings"], voted).collect()}
    assert got == {"tt1": (8.571429, 14), "tt2": (7.705882, 34)}
    kept = ratings.update_ratings(cat["ratings"], voted, keep_unvoted=True)
    assert kept.count() == 5


def _panes(feed):
    return pane_ops.minute_panes(votes.valid_votes(feed))


def test_sliding_and_weighted_means(cat):
    panes = _panes(cat["feed"])
    end = datetime(2024, 1, 1, 0, 18)
    plain = views.sliding_avg(panes).where((F.col("window_end") == end) & (F.col("tconst") == "tt1"))
    assert plain.first().avg_score == pytest.approx(6.0)
    weighted = views.weighted_avg(panes).where((F.col("window_end") == end) & (F.col("tconst") == "tt1"))
    assert weighted.first().avg_score == pytest.approx(8.1)


def test_trending_counts_silent_periods_as_zero(cat):
    rows = views.trending(_panes(cat["feed"]), cat["titles"]).collect()
    got = {(r.window_end.strftime("%H:%M"), r.tconst): r.n for r in rows}
    assert got == {("00:15", "tt1"): 2, ("00:15", "tt2"): 1, ("00:30", "tt2"): 2, ("01:00", "tt2"): 1}


def test_top_titles_skip_unknown_ids(cat):
    top = views.top_titles(_panes(cat["feed"]), cat["titles"])
    assert "tt9" not in {r.tconst for r in top.collect()}
    ids = views.top_ids(_panes(cat["feed"]))
    assert "tt9" in {r.tconst for r in ids.collect()}
