"""Whitespace tokenising with the exact edge rules of the word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six separator characters: space, tab, line feed, vertical tab, form feed
# and carriage return.  No-break spaces and combining marks are not separators.
SEPARATORS = r"[ \t\n\x0B\f\r]"


def tokens(line: Column) -> Column:
    """Split a line at runs of separators.

    A leading separator yields an empty first token; separators at the end
    yield nothing; an empty line yields one empty token; a line of separators
    only yields none.
    """
    trimmed = F.regexp_replace(line, SEPARATORS + r"+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATORS + "+"))
    )
