"""Message parsing and validation against a row-at-a-time reading of the rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import messages as plans
from tests import brute


def _messages(folder, table):
    seen = {}
    for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        seen.setdefault(row["message_id"], row)
    return list(seen.values())


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_entry_messages_route_exactly(spark, folder):
    expected = {}
    for row in _messages(folder, "entry_messages"):
        expected[row["message_id"]] = brute.entry_error(row["payload"], dict(row["attributes"] or []))
    ingest = {r["message_id"]: r["error"] for r in plans.json_ingest(spark, folder).select("message_id", "error").collect()}
    assert set(ingest) == set(expected)
    for mid, err in expected.items():
        parse_failure = err in ("invalid json", "invalid entry_time attribute")
        assert ingest[mid] == (err if parse_failure else None), mid
    decoded = {r["message_id"]: r["error"] for r in plans.entry_decode(spark, folder).select("message_id", "error").collect()}
    assert decoded == {m: e for m, e in expected.items() if e not in ("invalid json", "invalid entry_time attribute")}


def test_exit_and_registration_messages_route_exactly(spark, folder):
    exits = {r["message_id"]: brute.exit_error(r["payload"], dict(r["attributes"] or [])) for r in _messages(folder, "exit_messages")}
    got = {r["message_id"]: r["error"] for r in plans.exit_decode(spark, folder).collect()}
    assert got == exits
    regs = {r["message_id"]: brute.registration_error(r["payload"], dict(r["attributes"] or []))
            for r in _messages(folder, "registration_messages")}
    got = {r["message_id"]: r["error"] for r in plans.registration_decode(spark, folder).collect()}
    assert got == regs


def test_split_covers_every_message_once(spark, small):
    split = plans.split_valid_rejected(spark, small)
    rows = split.collect()
    assert len(rows) == len({r["message_id"] for r in rows})
    assert all((r["branch"] == "valid") == (r["error"] is None) for r in rows)


def test_reject_counts_always_name_three_entities(spark, small):
    counts = {r["entity"]: r["count"] for r in plans.reject_counts(spark, small).collect()}
    assert set(counts) == {"entry", "exit", "registration"}
    decoded = plans.entry_decode(spark, small).where(F.col("error").isNotNull()).count()
    assert counts["entry"] == decoded


def test_io_counts_add_up_to_diagnostics(spark, small):
    diagnostics = plans.dead_letter_diagnostics(spark, small)
    total = plans.io_diagnostic_counts(spark, small).agg(F.sum("count")).first()[0]
    assert total == diagnostics.count()


def test_dedup_keeps_first_arrival_per_publisher_id(spark, small):
    rows = pq.read_table(f"{small}/entry_messages.parquet").to_pylist()
    kept, seen = [], set()
    for row in rows:
        attrs = dict(row["attributes"] or [])
        key = ("a", attrs["id"]) if "id" in attrs else ("m", row["message_id"])
        if key not in seen:
            seen.add(key)
            kept.append(row["message_id"])
    got = sorted(r["message_id"] for r in plans.dedup_by_message_id(spark, small).collect())
    assert got == sorted(kept)


def test_delay_quantiles_lie_within_rank_tolerance(spark, small):
    delays = plans.message_delays(spark, small).where(F.col("delay_ms").isNotNull()).withColumn(
        "day", F.to_date("publish_time")
    )
    groups = {}
    for r in delays.collect():
        groups.setdefault((r["stream"], r["day"]), []).append(r["delay_ms"])
    for r in plans.message_delay_quantiles_approx(spark, small).collect():
        values = sorted(groups[(r["stream"], r["day"])])
        n = len(values)
        for q, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi
