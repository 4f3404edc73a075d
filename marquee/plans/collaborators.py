"""Co-star reports over a catalogue root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import collaborators as ops
from marquee.operators import graph
from marquee.plans.files import write_collaborator_lines
from marquee.sources import catalog

_ACTING_ROWS = """
  SELECT tconst, nconst FROM title_principals
  WHERE category LIKE '%actor%' OR category LIKE '%actress%' OR category LIKE '%self%'
"""


def collaborator_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of different people acting on one title, per pair of credits."""
    return ops.collaborator_pairs(catalog.credits(spark, root))


COLLABORATOR_PAIRS_SQL = f"""
WITH a AS ({_ACTING_ROWS})
SELECT x.nconst, y.nconst AS collaborator FROM a x JOIN a y ON x.tconst = y.tconst
WHERE x.nconst <> y.nconst
"""


def actor_collaborator_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's sorted set of distinct co-stars; empty when always alone."""
    return ops.collaborator_sets(catalog.credits(spark, root), acting_only=True)


ACTOR_COLLABORATOR_SETS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({_ACTING_ROWS}))
SELECT x.nconst,
       coalesce(list(DISTINCT y.nconst ORDER BY y.nconst) FILTER (WHERE y.nconst <> x.nconst),
                []::VARCHAR[]) AS collaborators
FROM a x JOIN a y ON x.tconst = y.tconst GROUP BY x.nconst
"""


def collaborator_sets_all_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each person's sorted set of distinct collaborators over every category."""
    return ops.collaborator_sets(catalog.credits(spark, root), acting_only=False)


COLLABORATOR_SETS_ALL_ROLES_SQL = """
WITH a AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT x.nconst,
       coalesce(list(DISTINCT y.nconst ORDER BY y.nconst) FILTER (WHERE y.nconst <> x.nconst),
                []::VARCHAR[]) AS collaborators
FROM a x JOIN a y ON x.tconst = y.tconst GROUP BY x.nconst
"""


def most_connected_actors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` actors with the most distinct co-stars."""
    return ops.most_connected_actors(catalog.credits(spark, root), k)


MOST_CONNECTED_ACTORS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({_ACTING_ROWS})),
c AS (
  SELECT x.nconst, count(DISTINCT y.nconst) FILTER (WHERE y.nconst <> x.nconst) AS costars
  FROM a x JOIN a y ON x.tconst = y.tconst GROUP BY x.nconst
)
SELECT CAST(row_number() OVER (ORDER BY costars DESC, nconst ASC) AS BIGINT) AS rank, nconst, costars
FROM c ORDER BY costars DESC, nconst ASC LIMIT 10
"""


def frequent_costar_pairs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs of actors who share the most titles."""
    return ops.frequent_costar_pairs(catalog.credits(spark, root), k)


FREQUENT_COSTAR_PAIRS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({_ACTING_ROWS})),
c AS (
  SELECT x.nconst AS nconst_a, y.nconst AS nconst_b, count(*) AS shared_titles
  FROM a x JOIN a y ON x.tconst = y.tconst AND x.nconst < y.nconst GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY shared_titles DESC, nconst_a, nconst_b) AS BIGINT) AS rank,
       nconst_a, nconst_b, shared_titles
FROM c ORDER BY shared_titles DESC, nconst_a, nconst_b LIMIT 10
"""


def costar_distance(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Fewest co-star links from ``source`` (default: the busiest actor) to
    every actor reachable from them."""
    return graph.costar_distance(catalog.credits(spark, root), source)


COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT * FROM ({_ACTING_ROWS})),
src AS (
  SELECT nconst FROM ({_ACTING_ROWS}) GROUP BY nconst ORDER BY count(*) DESC, nconst ASC LIMIT 1
),
links AS (SELECT DISTINCT x.nconst AS src, y.nconst AS dst FROM a x JOIN a y ON x.tconst = y.tconst
          WHERE x.nconst <> y.nconst),
bfs(nconst, distance) USING KEY (nconst) AS (
  SELECT nconst, 0 FROM src
  UNION
  SELECT l.dst, min(b.distance) + 1 FROM bfs b JOIN links l ON l.src = b.nconst
  LEFT JOIN recurring.bfs seen ON seen.nconst = l.dst
  WHERE seen.nconst IS NULL
  GROUP BY l.dst
)
SELECT nconst, CAST(distance AS BIGINT) AS distance FROM bfs
"""


def actor_collaborator_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's co-stars with repeats, also written as one tab-separated
    line per actor; returns the lists."""
    return write_collaborator_lines(spark, root)


ACTOR_COLLABORATOR_LISTS_SQL = f"""
WITH a AS ({_ACTING_ROWS})
SELECT x.nconst, list(y.nconst ORDER BY y.nconst) AS collaborators
FROM a x JOIN a y ON x.tconst = y.tconst WHERE x.nconst <> y.nconst GROUP BY x.nconst
"""


def similar_titles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each title, the ``k`` most closely tied to it by the people who worked on both."""
    return ops.similar_titles(catalog.credits(spark, root), k)


# The full score of every pair of titles, which similar_titles may miss by its max_error.
TITLE_TIES_SQL = """
WITH d AS (SELECT DISTINCT tconst, nconst FROM title_principals),
     w AS (SELECT nconst, 1.0::DOUBLE / count(*) AS share FROM d GROUP BY nconst)
SELECT x.tconst, y.tconst AS similar_tconst, sum(share) AS score
FROM d x JOIN d y ON x.nconst = y.nconst AND x.tconst <> y.tconst JOIN w ON w.nconst = x.nconst GROUP BY ALL
"""
