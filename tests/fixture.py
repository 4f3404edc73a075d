"""A small hand-made catalogue that separates near-identical operators.

All names, ids and votes are made up for the tests.
"""

from datetime import datetime, timezone

from marquee.schemas import CREDIT_SCHEMA, PERSON_SCHEMA, RATING_SCHEMA, TITLE_SCHEMA, VOTE_FEED_SCHEMA


def titles(spark):
    rows = [
        ("tt1", "movie", "Alpha", "Alpha", 0, 2000, None, 90, "Drama,Short"),
        ("tt2", "movie", '"Beta', '"Beta', 0, 2001, None, None, "Drama"),
        ("tt3", "short", "Gamma", "Gamma", 0, None, None, None, None),
        ("tt4", "movie", "Delta", "Delta", 0, 2003, None, 100, "Comedy"),
        ("tt5", "tvSeries", "Alpha", "Alpha", 0, 2004, 2006, None, "Comedy"),
    ]
    return spark.createDataFrame(rows, TITLE_SCHEMA)


def ratings(spark):
    rows = [("tt1", 9.0, 10), ("tt2", 8.0, 30), ("tt3", 9.5, 5), ("tt4", 8.0, 20), ("tt6", 9.9, 1)]
    return spark.createDataFrame(rows, RATING_SCHEMA)


def credits(spark):
    rows = [
        ("tt1", 1, "nm1", "actor"),
        ("tt1", 2, "nm2", "actress"),
        ("tt1", 3, "nm3", "director"),
        ("tt2", 1, "nm1", "actor"),
        ("tt2", 2, "nm2", "actress"),
        ("tt3", 1, "nm1", "self"),
        ("tt4", 1, "nm1", "actor"),
        ("tt6", 1, "nm1", "actor"),
        ("tt5", 1, "nm4", "self"),
        ("tt5", 2, "nm4", "actor"),
    ]
    return spark.createDataFrame([r + (None, None) for r in rows], CREDIT_SCHEMA)


def people(spark):
    rows = [
        ("nm1", "Al", 1950, None, "actor", "tt1,tt2"),
        ("nm2", "Bo", None, None, "actress,producer", None),
        ("nm3", "Cy", 1940, 2010, "director", "tt1"),
        ("nm4", "Di", 1980, None, "writer", ""),
        ("nm5", "Ed", 1990, None, "actor", "tt9,tt1,,tt1"),
    ]
    return spark.createDataFrame(rows, PERSON_SCHEMA)


def _at(minute: int) -> datetime:
    return datetime(2024, 1, 1, minute // 60, minute % 60, tzinfo=timezone.utc)


# (minute of 2024-01-01, title, score)
VOTES = [
    (1, "tt1", "10"), (2, "tt1", "8"), (3, "tt2", "6"), (16, "tt1", "7"), (17, "tt1", "5"),
    (18, "tt2", "4"), (19, "tt2", "10"), (20, "tt9", "10"), (46, "tt2", "2"),
]


def vote_feed(spark):
    rows = [(i, _at(m), f"{t}\t{s}") for i, (m, t, s) in enumerate(VOTES)]
    return spark.createDataFrame(rows, VOTE_FEED_SCHEMA)
