"""Event-time joins: a shared-session join and a time-bucket join.

Neither is an interval or as-of join.  The session join pairs every left and
right row of a key that fall in one gap session formed over both sides
together.  The bucket join matches every right row of a key in the
epoch-aligned bucket of the left row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import seconds
from eventflow.operators.sessions import DEFAULT_CHUNK, assign_sessions
from eventflow.session import materialize

LEFT, RIGHT = "left", "right"
CELL = 512  # rows of either side that are paired at once; larger sessions are cut into several cells
TASK = 1_000_000  # rows and pairs of one task, about


def pair_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None) -> DataFrame:
    """Each ``left`` row with each ``right`` row of equal ``keys``, also where a key has many rows on both sides.

    ``sizes`` has one row per key with its numbers of rows, ``_lefts`` and ``_rights``, and columns to add to the
    pairs.  Without it, the rows of both sides already carry the two numbers of their key, and no join is needed for them.
    Both sides have ``_row``, a number for each row.  A key's rows are dealt into cells by it, and each cell
    of one side meets each of the other in a task of its own choice.  The number of tasks follows the number of pairs.
    """
    met = F.expr("_lefts > 0 and _rights > 0")
    if sizes is None:
        left, right = left.where(met), right.where(met)
        # what a left row adds to the sum over the keys
        work = left.agg(F.sum(F.col("_rights") + 1 + F.col("_rights") / F.col("_lefts")))
    else:
        both = sizes.where(met)
        work = both.agg(F.sum(F.col("_lefts") * F.col("_rights") + F.col("_lefts") + F.col("_rights")))
        left, right = left.join(both, keys), right.join(both.select(*keys, "_lefts", "_rights"), keys)
    tasks = max(-(-round(work.first()[0] or 0) // TASK), left.sparkSession.sparkContext.defaultParallelism)
    lefts, rights = (F.ceil(F.col(c) / CELL) for c in ("_lefts", "_rights"))
    cell = [*keys, "_i", "_j"]
    rows = left.withColumn("_i", F.pmod("_row", lefts)).withColumn("_j", F.explode(F.sequence(F.lit(0).cast("bigint"), rights - 1)))
    others = right.withColumn("_j", F.pmod("_row", rights)).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("bigint"), lefts - 1)))
    own = ["_row", "_lefts", "_rights"]
    return rows.drop(*own).repartition(tasks, *cell).join(others.drop(*own).repartition(tasks, *cell), cell).drop("_i", "_j")


def session_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    gap: timedelta | int,
    chunk: timedelta | int = DEFAULT_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Pair left and right rows of a key inside shared gap sessions.

    Sessions form over both sides together.  Returns ``(pairs, unmatched)``:
    ``pairs`` has one row per left and right row of a session (m x n, no order
    required) and ``unmatched`` one row per left row whose session has no
    right row.  Both carry ``session_start`` and ``session_end``; right rows
    without a left row give nothing.  Column names of the two sides must not
    clash outside ``keys``.
    """
    keys = list(keys)
    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    tagged = (
        left.withColumn("_side", F.lit(LEFT)).withColumn("_time", F.col(left_time))
        .unionByName(
            right.withColumn("_side", F.lit(RIGHT)).withColumn("_time", F.col(right_time)),
            allowMissingColumns=True,
        )
    )
    # The sessionized events feed three branches (left rows, right rows and
    # session bounds); writing them once avoids sessionizing three times.
    sessions = materialize(assign_sessions(tagged, keys, "_time", gap, chunk).withColumn("_row", F.monotonically_increasing_id()), "session-join")
    gap_expr = F.expr(f"INTERVAL {seconds(gap)} SECONDS")
    bounds = materialize(
        sessions.groupBy(*keys, "session_start").agg(
            (F.max("_time") + gap_expr).alias("session_end"),
            F.count(F.when(F.col("_side") == LEFT, 1)).alias("_lefts"), F.count(F.when(F.col("_side") == RIGHT, 1)).alias("_rights"),
        ), "session-bounds",
    )
    lefts = sessions.where(F.col("_side") == LEFT).select(*keys, "session_start", *left_cols, "_row")
    rights = sessions.where(F.col("_side") == RIGHT).select(*keys, "session_start", *right_cols, "_row")
    pairs = pair_rows(lefts, rights, [*keys, "session_start"], bounds)
    unmatched = lefts.drop("_row").join(bounds.where(F.col("_rights") == 0).drop("_lefts", "_rights"), [*keys, "session_start"])
    return pairs, unmatched


def right_bucket(ts: Column, right_window: timedelta | int) -> Column:
    """Index of the epoch-aligned right window holding ``ts``."""
    return F.floor(F.unix_millis(ts) / F.lit(seconds(right_window) * 1000)).cast("bigint")


def left_bucket(ts: Column, left_window: timedelta | int, right_window: timedelta | int) -> Column:
    """Right window holding the last millisecond of the left window of ``ts``."""
    left_ms = seconds(left_window) * 1000
    last_ms = F.floor(F.unix_millis(ts) / F.lit(left_ms)) * F.lit(left_ms) + F.lit(left_ms - 1)
    return F.floor(last_ms / F.lit(seconds(right_window) * 1000)).cast("bigint")


def bucket_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    left_window: timedelta | int,
    right_window: timedelta | int,
) -> DataFrame:
    """Left outer join of ``left`` to every ``right`` row of the same key and bucket.

    No predicate orders the two sides: a right row later than the left row
    still matches.  Unmatched left rows keep null right columns.  Adaptive
    execution picks broadcast or shuffle join from the measured size and splits
    a hot key's partition.
    """
    keys = list(keys)
    lb = left.withColumn("_bucket", left_bucket(F.col(left_time), left_window, right_window))
    rb = right.withColumn("_bucket", right_bucket(F.col(right_time), right_window))
    return lb.join(rb, [*keys, "_bucket"], "left").drop("_bucket")
