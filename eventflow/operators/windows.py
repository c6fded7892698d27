"""Tumbling-window aggregation.

Every aggregate here is associative and commutative (count, sum, min, max), so
Spark combines partial aggregates on the map side before the shuffle and the
result does not depend on row order or partitioning.  The same call serves a
batch DataFrame and a watermarked stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import stamp_before, tumbling_window


def sum_by_key_window(
    df: DataFrame,
    time_col: str,
    size: timedelta | int,
    keys: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Combine rows per key and epoch-aligned tumbling window.

    ``measures`` maps output names to aggregate expressions.  Output rows carry
    ``created_at`` = window end minus 1 ms, then the keys, then the measures;
    empty windows give no row.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(tumbling_window(F.col(time_col), size).alias("window"), *key_cols)
    out = grouped.agg(*[expr.alias(name) for name, expr in measures.items()])
    key_names = [k if isinstance(k, str) else k._jc.toString() for k in keys]
    return out.select(stamp_before(F.col("window.end")).alias("created_at"), *key_names, *measures.keys())


def window_counts(
    df: DataFrame, time_col: str, size: timedelta | int, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Sum a ``count`` column per key and window (counts above 1 add)."""
    return sum_by_key_window(df, time_col, size, keys, {count_col: F.sum(count_col).cast("bigint")})
