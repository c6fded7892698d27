"""Operators on small hand-built inputs, including edge rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from eventflow.functions.text import tokens
from eventflow.functions.time import parse_instant, parse_instant_or_millis
from eventflow.operators import joins
from eventflow.operators.sessions import activity_sessions, assign_sessions
from eventflow.operators.sets import union_all
from eventflow.operators.split import split_valid_rejected
from eventflow.schemas import ENTRY_RECORD
from eventflow.toll import records

D = dt.datetime(2014, 9, 10)


def at(h, m, s=0):
    return D.replace(hour=h, minute=m, second=s)


def test_tokens_edge_rules(spark):
    lines = ["", "   ", " a b", "a  b\t", "Road road, road", "x y", "a\rb\x0bc\x0cd"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(tokens(F.col("line"))).collect()]
    assert got == [[""], [], ["", "a", "b"], ["a", "b"], ["Road", "road,", "road"], ["x y"], ["a", "b", "c", "d"]]


def test_instant_parsing(spark):
    texts = ["2026-03-02T00:00:23.379Z", "2026-03-02", "2026-03-02T12", "2026-03-02T12:30:15+01:00",
             "2026-03-02 12:00:00Z", "2026-02-30", "yesterday", "2026-3-2", "1772409600000",
             "2026-03-02T12:30:15.123456Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 2, 0, 0, 23, 379000), dt.datetime(2026, 3, 2),
                       dt.datetime(2026, 3, 2, 12), dt.datetime(2026, 3, 2, 11, 30, 15)]
    assert got[4:9] == [None] * 5
    assert got[9] == dt.datetime(2026, 3, 2, 12, 30, 15, 123000)
    millis = df.select(parse_instant_or_millis(F.col("t"))).collect()
    assert millis[8][0] == dt.datetime(2026, 3, 2)


def _entries(spark, rows):
    return spark.createDataFrame(rows, "id string, license_plate string, entry_time timestamp").select(
        F.col("entry_time").alias("event_time"), "id", "entry_time", "license_plate"
    )


def _exits(spark, rows):
    return spark.createDataFrame(rows, "id string, license_plate string, exit_time timestamp").select(
        F.col("exit_time").alias("event_time"), "id", "exit_time", "license_plate"
    )


def _regs(spark, rows):
    return spark.createDataFrame(rows, "id string, license_plate string, event_time timestamp, expired boolean")


def test_entry_record_with_empty_id_fails_the_job(spark):
    row = ("", at(12, 1), "JNB 7001", "NY", "Honda", "CRV", "1", "0", None, "String")
    df = spark.createDataFrame([row], ENTRY_RECORD)
    with pytest.raises(Exception, match="Toll booth id is empty"):
        records.entry_records(df).select("license_plate").collect()


def test_split_sends_each_row_to_one_output(spark):
    df = spark.createDataFrame([("r1", None), ("l1", "e"), ("r2", None), ("l2", "e"), ("r3", None)], "v string, error string")
    valid, rejected = split_valid_rejected(df)
    assert sorted(r[0] for r in valid.collect()) == ["r1", "r2", "r3"]
    assert sorted(r[0] for r in rejected.collect()) == ["l1", "l2"]


def test_union_all_drops_windows_keeps_rows(spark):
    a = spark.createDataFrame([("one", at(12, 0))], "v string, event_time timestamp").withColumn("window", F.window("event_time", "1 hour"))
    b = spark.createDataFrame([("two", at(12, 0)), ("three", at(12, 1))], "v string, event_time timestamp").withColumn("window", F.window("event_time", "1 day"))
    c = spark.createDataFrame([], "v string, event_time timestamp").withColumn("window", F.window("event_time", "1 minute"))
    out = union_all([a, b, c])
    assert out.columns == ["v", "event_time"] and sorted(r[0] for r in out.collect()) == ["one", "three", "two"]


def test_user_sessions_split_at_exact_gap(spark):
    rows = [(at(0, 0), "joe", "open"), (at(0, 1, 30), "joe", "show"), (at(0, 3), "joe", "cart"),
            (at(0, 13), "joe", "checkout"), (at(0, 13, 10), "joe", "close"),
            (at(0, 0), "ben", "open"), (at(0, 1, 30), "ben", "close")]
    df = spark.createDataFrame(rows, "event_time timestamp, user string, activity string")
    got = sorted((r["user"], r["session_start"], r["session_end"], r["activities"]) for r in activity_sessions(df, 600).collect())
    assert got == [
        ("ben", at(0, 0), at(0, 11, 30), ["open", "close"]),
        ("joe", at(0, 0), at(0, 13), ["open", "show", "cart"]),
        ("joe", at(0, 13), at(0, 23, 10), ["checkout", "close"]),
    ]


def _naive_sessions(times, gap):
    starts, prev, current = {}, None, None
    for t in sorted(times):
        if prev is None or t - prev >= gap:
            current = t
        starts.setdefault(t, current)
        prev = t
    return starts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_sessions_equal_a_single_ordered_pass(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in ("hot", "a", "b"):
        n = 400 if key == "hot" else 30
        rows += [(key, D + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))) for _ in range(n)]
        rows += [(key, rows[-1][1])]  # a repeated time
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = assign_sessions(df, ["k"], "t", 600, chunk=90).select("k", "t", "session_start").distinct().collect()
    for key in ("hot", "a", "b"):
        want = _naive_sessions([t for k, t in rows if k == key], dt.timedelta(seconds=600))
        assert {r["t"]: r["session_start"] for r in got if r["k"] == key} == want


def test_pairs_of_one_long_session_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "CELL", 8)
    monkeypatch.setattr(joins, "TASK", 100)
    entries = spark.createDataFrame([("k", D + dt.timedelta(minutes=i), i) for i in range(40)], "key string, entered timestamp, a int")
    exits = spark.createDataFrame([("k", D + dt.timedelta(minutes=i), i) for i in range(50)], "key string, left timestamp, b int")
    pairs, unmatched = joins.session_join(entries, exits, ["key"], "entered", "left", 3600)
    found = pairs.select("a", "b", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["a"], r["b"]) for r in found) == [(a, b) for a in range(40) for b in range(50)]
    tasks = [r["task"] for r in found]
    assert max(map(tasks.count, set(tasks))) <= len(found) / 4
    assert unmatched.isEmpty()
