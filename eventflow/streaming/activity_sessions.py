"""User sessions from a stream of activities: on time, late, corrected, and provisional ones.

A session grows while activities of its user are less than a gap apart.  Rows are handled as they arrive,
each with the watermark at its arrival; the rows of sessions that may still grow are carried on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import seconds
from eventflow.operators.arrival import ARRIVAL_FILE, ARRIVAL_ROW, with_arrival_order
from eventflow.operators.session_state import sessions_in_order
from eventflow.streaming.carry import MicroBatch, arrival_watermark, read_carried, read_clock, start_carried

ORDER = ["arrival_batch", ARRIVAL_FILE, ARRIVAL_ROW]
HELD = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("activity", T.StringType()),
    T.StructField("t_us", T.LongType()), T.StructField("w_us", T.LongType()),
    T.StructField("arrival_batch", T.LongType()), T.StructField(ARRIVAL_FILE, T.StringType()),
    T.StructField(ARRIVAL_ROW, T.LongType()), T.StructField("emitted", T.BooleanType()),
])
SESSIONS = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("timing", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType().add("t_us", "long").add("activity", "string"))),
])


def _grouped(members: DataFrame) -> DataFrame:
    """One row for each session and timing, its activities in event-time order and equal ones by text."""
    return members.groupBy(
        "user", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"), "timing"
    ).agg(F.array_sort(F.collect_list(F.struct("t_us", "activity"))).alias("items"))


def start_sessions(activities: DataFrame, root: str, gap: timedelta, lateness: timedelta, **trigger) -> StreamingQuery:
    """Stream activities (event_time, user, activity), straight from files, into sessions.

    The watermark of a row is the greatest event time that arrived before it.  Under ``root``, ``emissions``
    gets a session's new activities when the watermark passes its end, and later ones as they arrive;
    ``sessions`` gets each session as it stands once the lateness is over.
    """
    late_us = seconds(lateness) * 1_000_000

    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        new = arrival_watermark(batch).select(
            "user", "activity", F.unix_micros("event_time").alias("t_us"), F.unix_micros("watermark").alias("w_us"),
            F.lit(batch.id).cast("bigint").alias("arrival_batch"), ARRIVAL_FILE, ARRIVAL_ROW, F.lit(False).alias("emitted"),
        )
        members = batch.keep(sessions_in_order(batch.held.unionByName(new), ["user"], ORDER, gap, lateness))
        passed = lambda us: F.lit(False) if batch.now is None else F.col("end_us") <= batch.now - us
        return {
            "emissions": _grouped(members.where(passed(0) & ~F.col("emitted"))),
            "sessions": _grouped(members.where(passed(late_us))),
            "held": members.where(~passed(late_us)).withColumn("emitted", passed(0)).select(*HELD.fieldNames()),
        }

    rows = with_arrival_order(activities).withColumns({"source": F.lit("rows"), "clock_us": F.unix_micros("event_time")})
    return start_carried(rows, root, HELD, step, ["rows"], **trigger)


def read_sessions(spark: SparkSession, root: str, gap: timedelta, lateness: timedelta) -> DataFrame:
    """All sessions as they stand now, one row for each timing of their activities: final ones and open ones."""
    found = read_carried(spark, root, {"sessions": SESSIONS}, HELD)
    return found["sessions"].unionByName(_grouped(sessions_in_order(found["held"], ["user"], ORDER, gap, lateness)))


# --- provisional results -------------------------------------------------------------------

EARLY, ON_TIME, LATE, OPEN = "early", "on_time", "late", "open"
RESTATED = 100_000  # activities in the results that a task hands over at once
ARRIVALS = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("arrived_us", T.LongType()), T.StructField("arrival_id", T.LongType()),
    T.StructField("t_us", T.LongType()), T.StructField("activity", T.StringType()),
])
PANES = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("fired_us", T.LongType()), T.StructField("timing", T.StringType()),
    T.StructField("start_us", T.LongType()), T.StructField("end_us", T.LongType()),
    T.StructField("items", T.ArrayType(
        T.StructType().add("t_us", "long").add("activity", "string").add("arrived_us", "long").add("arrival_id", "long")
    )),
])


def session_results(
    rows: list[tuple], before: float, until: float, gap: int, lateness: int, delay: int, behind: int
) -> Iterator[tuple]:
    """Results of one user's activities that fire after ``before`` and up to ``until``.

    Rows are (event time, activity, arrival time, arrival id, whether it is new) in order of arrival.  Each
    result has the time at which it fires, its timing, the session's start and end, and all activities so far.
    A provisional one comes ``delay`` after the first activity that none has shown yet; the one on time when the watermark,
    the arrival clock less ``behind``, reaches the session's end; a late one with each later activity.
    At last come the sessions that may still grow after ``until``.
    """
    sessions: list[dict] = []

    def fire(now: float) -> Iterator[tuple]:
        for s in list(sessions):
            ends = s["end"] + behind
            # an activity that arrives at the very moment still belongs to the provisional result
            if s["early"] < min(ends, now):
                if s["early"] >= before:
                    yield s["early"], EARLY, s["start"], s["end"], sorted(s["items"])
                s["early"] = math.inf
            if not s["ended"] and ends <= now:
                if ends > before:
                    yield ends, ON_TIME, s["start"], s["end"], sorted(s["items"])
                s["ended"], s["early"] = True, math.inf
            if ends + lateness <= now:
                sessions.remove(s)

    for t, activity, arrived, number, new in rows:
        yield from fire(arrived)
        if arrived - behind >= t + gap + lateness:
            continue
        near = [s for s in sessions if s["start"] < t + gap and t < s["end"]]
        merged = {
            "start": min([t, *(s["start"] for s in near)]), "end": max([t + gap, *(s["end"] for s in near)]),
            "items": [(t, activity, arrived, number), *(item for s in near for item in s["items"])],
            "early": min([arrived + delay, *(s["early"] for s in near)]), "ended": False,
        }
        sessions[:] = [s for s in sessions if s not in near] + [merged]
        if merged["end"] + behind <= arrived:
            if new:
                yield arrived, LATE, merged["start"], merged["end"], sorted(merged["items"])
            merged["early"], merged["ended"] = math.inf, True
    yield from fire(until)
    yield from ((None, OPEN, s["start"], s["end"], s["items"]) for s in sessions)


def _result_rows(start: float, end: float, limits: tuple[int, int, int, int]):
    """Results of partitions that are sorted by user and arrival; what is held are one user's rows and ``RESTATED`` items."""

    def users(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, list[tuple]]]:
        user, rows = None, []
        for batch in batches:
            for owner, *row in zip(*(batch.column(c).to_pylist() for c in ("user", "t_us", "activity", "arrived_us", "arrival_id", "new"))):
                if rows and owner != user:
                    yield user, rows
                    rows = []
                user = owner
                rows.append(tuple(row))
        if rows:
            yield user, rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, items = [], 0
        for user, rows in users(batches):
            for result in session_results(rows, start, end, *limits):
                found.append((user, *result))
                items += 1 + len(result[-1])
                if items >= RESTATED:
                    yield _result_batch(found)
                    found, items = [], 0
        if found:
            yield _result_batch(found)

    return run


def _result_batch(found: list[tuple]) -> pa.RecordBatch:
    *columns, lists = zip(*found)
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    fields = list(zip(*(item for items in lists for item in items)))
    kinds = {"t_us": pa.int64(), "activity": pa.string(), "arrived_us": pa.int64(), "arrival_id": pa.int64()}
    items = pa.StructArray.from_arrays([pa.array(f, kind) for f, kind in zip(fields, kinds.values())], names=list(kinds))
    types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    arrays = [pa.array(c, kind) for c, kind in zip(columns, types)]
    return pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(offsets, items)], names=PANES.fieldNames())


def _results(rows: DataFrame, before: int | None, until: int | None, limits: tuple[int, int, int, int]) -> DataFrame:
    start, end = -math.inf if before is None else before, math.inf if until is None else until
    ready = rows.repartition("user").sortWithinPartitions("user", "arrived_us", "arrival_id")
    return ready.mapInArrow(_result_rows(start, end, limits), PANES)


def start_early_results(
    arrivals: DataFrame, root: str, gap: timedelta, lateness: timedelta, delay: timedelta, behind: timedelta, **trigger
) -> StreamingQuery:
    """Stream arrivals (arrival_id, arrival_time, event_time, user, activity) into ``results`` of their sessions.

    See :func:`session_results`.  Timers run on the arrival times, so batches and restarts change nothing.
    """
    limits = tuple(seconds(d) * 1_000_000 for d in (gap, lateness, delay, behind))

    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        new = batch.new.select(*ARRIVALS.fieldNames()).withColumn("new", F.lit(True))
        rows = batch.held.withColumn("new", F.lit(False)).unionByName(new)
        # a stream without a row yet has no time: nothing fires
        until = batch.now if batch.now is not None else -(1 << 62)
        found = batch.keep(_results(rows, batch.before, until, limits))
        still = found.where(F.col("timing") == OPEN).select("user", F.explode("items").alias("item")).select("user", "item.*")
        return {"results": found.where(F.col("timing") != OPEN), "held": still.select(*ARRIVALS.fieldNames())}

    timed = {"arrived_us": F.unix_micros("arrival_time"), "t_us": F.unix_micros("event_time")}
    rows = arrivals.withColumns(timed | {"source": F.lit("rows"), "clock_us": F.unix_micros("arrival_time")})
    return start_carried(rows, root, ARRIVALS, step, ["rows"], **trigger)


def read_early_results(
    spark: SparkSession, root: str, gap: timedelta, lateness: timedelta, delay: timedelta, behind: timedelta
) -> DataFrame:
    """All results so far, and those that the end of the input gives."""
    found = read_carried(spark, root, {"results": PANES}, ARRIVALS)
    limits = tuple(seconds(d) * 1_000_000 for d in (gap, lateness, delay, behind))
    last = _results(found["held"].withColumn("new", F.lit(False)), read_clock(spark, root, ["rows"]), None, limits)
    return found["results"].unionByName(last).select(
        "user", F.timestamp_micros("fired_us").alias("fired_at"), "timing", F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"), F.transform("items", lambda i: i["activity"]).alias("activities"),
    )
