"""The session state machines on scripted streams with explicit watermarks."""

from __future__ import annotations

import math
from datetime import timedelta

import pyarrow as pa
from eventflow.plans import activity
from eventflow.streaming import activity_sessions
from eventflow.streaming.activity_sessions import session_results
from tests.pieces import deal

MIN = 60_000_000


def m(minutes: float) -> int:
    return int(minutes * MIN)


def test_provisional_on_time_and_late_results_accumulate():
    # an activity a minute, then two that arrive after the session's end
    arrived = [m(i) for i in range(6)] + [m(20), m(20)]
    rows = [(m(i), str(i), a, i, True) for i, a in enumerate(arrived)]
    found = [
        (timing, fired, start, end, [item[1] for item in items])
        for fired, timing, start, end, items in session_results(rows, -math.inf, math.inf, m(10), m(10), m(1), 0)
    ]
    upto = lambda n: [str(i) for i in range(n)]
    assert found == [
        ("early", m(1), 0, m(11), upto(2)), ("early", m(3), 0, m(13), upto(4)), ("early", m(5), 0, m(15), upto(6)),
        ("on_time", m(15), 0, m(15), upto(6)), ("late", m(20), 0, m(16), upto(7)), ("late", m(20), 0, m(17), upto(8)),
    ]


def test_provisional_results_do_not_depend_on_batches(spark, small, tmp_path):
    whole = activity.sessions_early_results(spark, small)
    pieces = str(tmp_path / "activity_arrivals.parquet")
    for numbers in ([0, 1], [2, 3]):  # the second run goes on where the first one stopped
        deal(f"{small}/activity_arrivals.parquet", pieces, 4, numbers)
        cut = activity.early_results(spark, pieces, f"{tmp_path}/out", max_files_per_trigger=1)
    assert {r["timing"] for r in whole.select("timing").distinct().collect()} == {"early", "on_time", "late"}
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))


def test_restated_sessions_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(activity_sessions, "RESTATED", 500)
    arrivals = [(m(i), "x", m(i), i, True) for i in range(200)]
    rows = pa.RecordBatch.from_pylist([dict(zip(["user", "t_us", "activity", "arrived_us", "arrival_id", "new"], ("u", *a))) for a in arrivals])
    limits = (m(10), m(10), m(1), m(1))
    found = list(activity_sessions._result_rows(-math.inf, math.inf, limits)(iter([rows.slice(0, 90), rows.slice(90)])))
    want = [len(r[-1]) for r in session_results(arrivals, -math.inf, math.inf, *limits)]
    assert [len(items) for batch in found for items in batch.column("items").to_pylist()] == want
    assert max(len(batch.column("items").flatten()) for batch in found) < 500 + 200
