"""Line and token splitting with the rules of a line-based word counter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CR LF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def text_lines(text: Column | str) -> Column:
    """Array of the lines of a text. A final terminator starts no extra line;
    empty or null text has no lines."""
    col = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(col, r"(?:\r\n|\r|\n)\z", "")
    return F.when(col != "", F.split(body, LINE_BREAK, -1)).otherwise(F.array().cast("array<string>"))


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split at every single space.

    Empty tokens before and between words are kept and those at the end are
    dropped; an empty line gives one empty token and a line of spaces none.
    """
    col = F.col(line) if isinstance(line, str) else line
    body = F.rtrim(col)  # drops trailing spaces only, which are the trailing empty tokens
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )
