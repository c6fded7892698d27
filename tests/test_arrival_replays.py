"""Order-dependent streaming results against record-at-a-time brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventflow.plans import activity, words
from tests import brute
from tests.pieces import deal


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _naive(t):
    return t.replace(tzinfo=None) if t.tzinfo else t


def _window_stamp(t):
    micros = (t - brute.EPOCH) // dt.timedelta(microseconds=1)
    size = 60_000_000
    return brute.EPOCH + dt.timedelta(microseconds=(micros // size + 1) * size - 1000)


def _word_counts(rows, lateness):
    on, late, wm = Counter(), Counter(), None
    for r in rows:
        t = _naive(r["event_time"])
        end = _window_stamp(t) + dt.timedelta(milliseconds=1)
        timing = "on_time" if wm is None or wm < end else ("late" if wm < end + lateness else None)
        if timing:
            for w in brute.tokens(r["line"]):
                (on if timing == "on_time" else late)[(_window_stamp(t), w)] += 1
        wm = t if wm is None else max(wm, t)
    return on, late


def test_tumbling_windows_match_record_at_a_time(spark, folder):
    rows = pq.read_table(f"{folder}/text_lines.parquet").to_pylist()
    on, _ = _word_counts(rows, dt.timedelta(0))
    got = {(r["created_at"], r["word"]): r["count"] for r in words.tumbling_on_time(spark, folder).collect()}
    assert got == dict(on)
    on, late = _word_counts(rows, dt.timedelta(seconds=30))
    got = {(r["created_at"], r["word"], r["timing"]): r["count"] for r in words.tumbling_late_deltas(spark, folder).collect()}
    want = {(k[0], k[1], "on_time"): v for k, v in on.items()} | {(k[0], k[1], "late"): v for k, v in late.items()}
    assert got == want
    got = {(r["created_at"], r["word"]): (r["count"], r["on_time_count"]) for r in words.tumbling_late_totals(spark, folder).collect()}
    assert got == {k: (on[k] + late[k], on[k]) for k in set(on) | set(late)}


def _activity_rows(folder):
    return [(_naive(r["event_time"]), r["user"], r["activity"]) for r in pq.read_table(f"{folder}/activities.parquet").to_pylist()]


def _names(items):
    return tuple(a for _, a in sorted(items))


def test_sessions_on_time_match_record_at_a_time(spark, folder):
    sessions = brute.streamed_sessions(_activity_rows(folder), dt.timedelta(minutes=10), dt.timedelta(0))
    want = {(u, s, e, _names(items)) for u, s, e, _, items in sessions}
    got = {(r["user"], r["session_start"], r["session_end"], tuple(r["activities"]))
           for r in activity.sessions_on_time(spark, folder).collect()}
    assert got == want


def test_sessions_late_deltas_and_totals_match_record_at_a_time(spark, folder):
    sessions = brute.streamed_sessions(_activity_rows(folder), dt.timedelta(minutes=10), dt.timedelta(minutes=5))
    want = {
        (u, s, e, timing, _names(items))
        for u, s, e, emitted, _ in sessions for timing, items in emitted.items() if items
    }
    got = {(r["user"], r["session_start"], r["session_end"], r["timing"], tuple(r["activities"]))
           for r in activity.sessions_late_deltas(spark, folder).collect()}
    assert got == want
    want = {(u, s, e, _names(items)) for u, s, e, _, items in sessions}
    got = {(r["user"], r["session_start"], r["session_end"], tuple(r["activities"]))
           for r in activity.sessions_late_totals(spark, folder).collect()}
    assert got == want


def test_streams_cut_into_batches_and_restarted_match_record_at_a_time(spark, small, tmp_path):
    lateness = dt.timedelta(seconds=30)
    lines, log = (str(tmp_path / f"{name}.parquet") for name in ("text_lines", "activities"))
    for numbers in ([0, 1], [2, 3]):  # the second run goes on where the first one stopped
        deal(f"{small}/text_lines.parquet", lines, 4, numbers)
        deal(f"{small}/activities.parquet", log, 4, numbers)
        counts = words.stream_word_counts(spark, lines, f"{tmp_path}/words", lateness, max_files_per_trigger=1)
        sessions = activity.streamed_sessions(spark, log, f"{tmp_path}/sessions", dt.timedelta(minutes=5), max_files_per_trigger=1)
    on, late = _word_counts(pq.read_table(f"{small}/text_lines.parquet").to_pylist(), lateness)
    got = {(r["created_at"], r["word"], r["timing"]): r["count"] for r in counts["results"].collect()}
    assert got == {(*k, "on_time"): v for k, v in on.items()} | {(*k, "late"): v for k, v in late.items()}
    got = {(r["created_at"], r["word"]): (r["count"], r["on_time_count"]) for r in counts["totals"].collect()}
    assert got == {k: (on[k] + late[k], on[k]) for k in set(on) | set(late)}
    want = {
        (u, s, e, timing, _names(items))
        for u, s, e, emitted, _ in brute.streamed_sessions(_activity_rows(small), dt.timedelta(minutes=10), dt.timedelta(minutes=5))
        for timing, items in emitted.items() if items
    }
    assert want == {
        (r["user"], r["session_start"], r["session_end"], r["timing"], tuple(i["activity"] for i in r["items"])) for r in sessions.collect()
    }
