"""Validation helpers: ordered rules, first failure wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIREMENT = "requirement failed: "


def is_empty(col: Column) -> Column:
    """Null or the empty string.  Nothing is trimmed: blanks are not empty."""
    return col.isNull() | (col == F.lit(""))


def first_failure(rules: Sequence[tuple[Column, Column | str]]) -> Column:
    """The message of the first rule whose condition holds, else null."""
    expr = None
    for failed, message in rules:
        msg = message if isinstance(message, Column) else F.lit(message)
        expr = F.when(failed, msg) if expr is None else expr.when(failed, msg)
    return expr if expr is not None else F.lit(None).cast("string")


def enforce(df: DataFrame, error: Column) -> DataFrame:
    """Fail the job on the first row whose ``error`` is set.

    The check is a filter, so column pruning cannot remove it even when later
    steps read few columns.
    """
    return df.where(F.when(error.isNotNull(), F.raise_error(error)).otherwise(F.lit(True)))
