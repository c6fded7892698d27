"""Gap sessions in batch, without putting a hot key into one task.

Per key, rows in time order form a new session where a row comes a full gap
or more after the previous one; a session spans ``[first, last + gap)``.

The obvious plan, a window partitioned by key and ordered by time, sends all
rows of a key to one task, and one key may hold a third of the data.  Here the
time axis is cut into chunks and every heavy step is partitioned by
``(key, chunk)``.  Only small per-chunk summaries (one row per key and chunk)
are scanned per key, to carry the previous time and the open session start
across chunk borders.  The result is exact for any chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import seconds

DEFAULT_CHUNK = timedelta(hours=6)


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta | int,
    chunk: timedelta | int = DEFAULT_CHUNK,
    start_col: str = "session_start",
) -> DataFrame:
    """Add ``start_col``, the start of the row's session, to every row."""
    keys = list(keys)
    gap_us = seconds(gap) * 1_000_000
    chunk_us = max(seconds(chunk), 1) * 1_000_000

    rows = df.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk_us)).cast("bigint")
    )
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_chunk))
    inner_start = F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") >= gap_us)
    rows = rows.withColumn("_inner_start", F.when(inner_start, F.col("_t")))

    # One row per key and chunk: its first and last time and its last inner start.
    chunks = rows.groupBy(*keys, "_chunk").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_inner_start").alias("_last_inner")
    )
    by_key = Window.partitionBy(*keys).orderBy("_chunk")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry_t", F.lag("_last").over(by_key))
    first_starts = F.col("_carry_t").isNull() | (F.col("_first") - F.col("_carry_t") >= gap_us)
    chunks = chunks.withColumn(
        "_chunk_last_start", F.coalesce(F.col("_last_inner"), F.when(first_starts, F.col("_first")))
    ).withColumn("_carry_start", F.max("_chunk_last_start").over(before))

    rows = rows.join(chunks.select(*keys, "_chunk", "_carry_t", "_carry_start"), [*keys, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_t"))
    is_start = prev.isNull() | (F.col("_t") - prev >= gap_us)
    # A range frame puts rows with equal times in the same session.
    upto = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start_in_chunk", F.max(F.when(is_start, F.col("_t"))).over(upto))
    start_us = F.coalesce(F.col("_start_in_chunk"), F.col("_carry_start"))
    return rows.withColumn(start_col, F.timestamp_micros(start_us)).drop(
        "_t", "_chunk", "_prev", "_inner_start", "_carry_t", "_carry_start", "_start_in_chunk"
    )


def session_bounds(
    sessions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta | int,
    start_col: str = "session_start",
    end_col: str = "session_end",
    extra: dict | None = None,
) -> DataFrame:
    """One row per key and session: start, end (last time + gap) and extra aggregates."""
    gap_expr = F.expr(f"INTERVAL {seconds(gap)} SECONDS")
    aggs = [(F.max(time_col) + gap_expr).alias(end_col)]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return sessions.groupBy(*keys, start_col).agg(*aggs)


def activity_sessions(
    activities: DataFrame,
    gap: timedelta | int,
    user_col: str = "user",
    time_col: str = "event_time",
    value_col: str = "activity",
    chunk: timedelta | int = DEFAULT_CHUNK,
) -> DataFrame:
    """One row per user and session with its values sorted by time, ties by value.

    Repeated rows stay repeated.  A session's list is the output row itself,
    so it must fit in memory; nothing larger is gathered.
    """
    tagged = assign_sessions(activities, [user_col], time_col, gap, chunk)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v"))))
    return session_bounds(
        tagged, [user_col], time_col, gap, extra={"_items": ordered}
    ).select(
        user_col, "session_start", "session_end", F.transform("_items", lambda x: x["v"]).alias("activities")
    )
