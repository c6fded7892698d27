"""Texts that look almost right, and messages that arrive out of order; all of them made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.text import tokens
from eventflow.functions.time import parse_instant_or_millis
from eventflow.schemas import MESSAGE
from eventflow.streaming.sources import message_stream
from eventflow.toll.messages import entry_decode

DAY = dt.datetime(2026, 3, 2)
GOOD = '{"id":"a","entry_time":"2026-03-02","license_plate":"p","state":"s","make":"m","model":"m","vehicle_type":"1","weight_type":"1","toll":%s,"tag":"t"%s}'


def messages(spark, payloads, start=0):
    rows = [(start + i, DAY + dt.timedelta(hours=start + i), {"entry_time": "2026-03-02T00:00:00Z"}, bytearray(p.encode())) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE)


def test_payloads_must_be_one_json_object_with_top_level_values(spark):
    payloads = [
        GOOD % ("7.50", ""),
        GOOD % ("7.50", "") + " xyz",
        GOOD % ("7.50", "") + "] xyz",
        GOOD % ("7.50", "") + "} xyz",
        GOOD % ("7.50", "") + "," + GOOD % ("7.50", ""),
        '{"meta":{"toll":1},' + (GOOD % ("7.50", ""))[1:],
        GOOD % ('"2.5\\n"', ""),
        GOOD % ('"2.5"', ""),
    ]
    rows = {r["message_id"]: r for r in entry_decode(messages(spark, payloads)).collect()}
    assert sorted(rows) == [0, 5, 6, 7]
    assert [rows[i]["error"] for i in (0, 5, 6, 7)] == [None, None, "invalid toll", None]
    assert [float(rows[i]["toll"]) for i in (0, 5, 7)] == [7.5, 7.5, 2.5]
    assert rows[0]["entry_time"] == DAY and rows[0]["license_plate"] == "p"


def test_times_end_where_the_text_ends(spark):
    texts = ["2026-03-02", "2026-03-02\n", "1000", "1000\n", "99999999999999999", "253402300799999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_instant_or_millis(F.col("t")).cast("string")).collect()]
    assert got == ["2026-03-02 00:00:00", None, "1970-01-01 00:00:01", None, None, "9999-12-31 23:59:59.999"]


def test_only_the_six_separators_end_a_line(spark):
    df = spark.createDataFrame([("foo  ",), ("foo \n",)], "line string")
    assert [r[0] for r in df.select(tokens(F.col("line"))).collect()] == [["foo", " "], ["foo"]]


def test_late_files_lose_no_message_and_redeliveries_come_once(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    for start in (40, 20, 0):  # newest first, and one message of each file again in the next
        batch = messages(spark, ["{}"] * 21, start)
        batch.coalesce(1).write.mode("append").parquet(source)
        query = (
            message_stream(spark, source, 1).writeStream.format("parquet")
            .option("checkpointLocation", state).trigger(availableNow=True).start(out)
        )
        query.awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(out).select("message_id").collect()) == list(range(61))
