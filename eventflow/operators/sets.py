"""Bag unions of event rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

WINDOW_COLUMNS = ("window", "window_start", "window_end", "session_window")


def union_all(frames: Sequence[DataFrame], window_columns: Sequence[str] = WINDOW_COLUMNS) -> DataFrame:
    """Union differently windowed inputs by column name, dropping window columns.

    Rows keep their event times; nothing is de-duplicated, and an empty input
    adds nothing.
    """
    if not frames:
        raise ValueError("union_all needs at least one input")
    stripped = [f.drop(*[c for c in window_columns if c in f.columns]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), stripped)


def history_with_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """A snapshot followed by a stream of updates, as one collection.

    There is no de-duplication and no latest-wins: a key with a snapshot row
    and an update keeps both.  Spark refuses to union a batch frame with a
    stream, so on streams the snapshot must be read through ``readStream``.
    """
    columns = updates.columns
    return history.select(*columns).unionByName(updates.select(*columns))
