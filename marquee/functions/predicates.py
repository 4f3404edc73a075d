"""Role predicates on credits and people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit categories that count as acting (case-sensitive substrings of category).
ACTING_CATEGORY_MARKERS = ("actor", "actress", "self")

# Professions that make a person an actor (case-sensitive substrings).
ACTING_PROFESSION_MARKERS = ("actor", "actress")


def _contains_any(col: Column, markers: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [col.contains(m) for m in markers])


def is_acting_credit(category: Column | str = "category") -> Column:
    """True for credit rows whose category names an acting role."""
    col = F.col(category) if isinstance(category, str) else category
    return _contains_any(col, ACTING_CATEGORY_MARKERS)


def is_actor_by_profession(profession: Column | str = "primary_profession") -> Column:
    """True for people whose listed professions include acting; null never matches."""
    col = F.col(profession) if isinstance(profession, str) else profession
    return F.coalesce(_contains_any(col, ACTING_PROFESSION_MARKERS), F.lit(False))
