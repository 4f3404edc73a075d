"""Parsing of raw vote lines.

A vote line is ``tconst<TAB>score``. Feeds are dirty, so a line is a valid
vote only when, after trimming spaces, tabs and carriage returns from both
ends and splitting on runs of tabs, exactly two fields remain: ``tt`` plus
digits, then digits with an optional decimal part. Everything else is set
aside; nothing here can fail on a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a vote line before it is parsed.
VOTE_LINE_TRIM = " \t\r"

# A trimmed valid line: title id, one or more tabs, a decimal score.
VOTE_LINE_PATTERN = r"^(tt[0-9]+)\t+([0-9]+(?:\.[0-9]+)?)\z"

# The same for a line as received, so that checking it needs no trimmed copy.
_RAW_VOTE_LINE = r"^[ \t\r]*tt[0-9]+\t+[0-9]+(?:\.[0-9]+)?[ \t\r]*\z"


def trimmed_line(line: Column | str = "line") -> Column:
    col = F.col(line) if isinstance(line, str) else line
    return F.btrim(col, F.lit(VOTE_LINE_TRIM))


def is_valid_vote_line(line: Column | str = "line") -> Column:
    """True when the line is a well-formed vote; false for null lines."""
    col = F.col(line) if isinstance(line, str) else line
    return F.coalesce(col.rlike(_RAW_VOTE_LINE), F.lit(False))


def vote_tconst(line: Column | str = "line") -> Column:
    """Title id of a valid line (empty string for invalid ones)."""
    return F.regexp_extract(trimmed_line(line), VOTE_LINE_PATTERN, 1)


def vote_score(line: Column | str = "line") -> Column:
    """Score of a valid line as a double (null for invalid ones)."""
    digits = F.regexp_extract(trimmed_line(line), VOTE_LINE_PATTERN, 2)
    return F.nullif(digits, F.lit("")).try_cast("double")
