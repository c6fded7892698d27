"""Partition replacement, write dispositions, named JSON shards and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import messages as message_plans
from eventflow.schemas import TYPED_SAMPLE
from eventflow.sinks.files import write_json_files
from eventflow.sources.tables import scan
from eventflow.streaming import ingest


def _stats(spark, rows):
    return spark.createDataFrame(rows, "id string, count bigint, partition_date date")


def test_json_shards_are_named_after_commit(spark, small):
    folder = tempfile.mkdtemp(prefix="json-files-")
    exits = spark.read.parquet(f"{small}/booth_exits.parquet")
    names = write_json_files(exits, folder, prefix="exits", shards=4)
    assert names == [f"exits-0000{i}-of-00004.json" for i in range(4)]
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == names
    back = spark.read.schema(exits.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").json(folder)
    assert back.count() == exits.count()
    assert back.exceptAll(exits).count() == 0


def _split_messages(source: str, parts: int) -> str:
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="message-files-")
    step = (table.num_rows + parts - 1) // parts
    start = time.time() - 3600
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (start + i, start + i))
    return folder


def test_ingest_restart_adds_no_duplicates(spark, small):
    source = _split_messages(f"{small}/entry_messages.parquet", 3)
    locations = ingest.IngestLocations(tempfile.mkdtemp(prefix="ingest-"))
    first = ingest.start_ingest(spark, "entry", source, locations, max_files_per_trigger=1)
    first.awaitTermination()
    again = ingest.start_ingest(spark, "entry", source, locations, max_files_per_trigger=1)
    again.awaitTermination()
    staged = ingest.read_staged(spark, locations, "entry")
    expected = message_plans.entry_decode(spark, small).where(F.col("error").isNull())
    assert staged.count() == staged.select("message_id").distinct().count() == expected.count()
    assert staged.select("message_id").exceptAll(expected.select("message_id")).count() == 0


def test_replayed_batch_overwrites_its_output(spark):
    from eventflow.streaming.batches import read_batches, write_batch

    root = tempfile.mkdtemp(prefix="batches-")
    rows = spark.createDataFrame([(1,), (2,)], "message_id long")
    write_batch(rows, root, 7)
    write_batch(rows, root, 7)
    assert read_batches(spark, root, rows.schema).count() == 2


def test_sample_schema_round_trips_through_messages(spark, small):
    from eventflow.plans import samples

    back = samples.json_roundtrip(spark, small)
    assert back.schema == TYPED_SAMPLE
    assert back.exceptAll(samples.table_scan(spark, small)).count() == 0


def test_streaming_booth_stats_do_not_depend_on_batching(spark, small):
    from eventflow.streaming.booth_stats import read_booth_stats, start_booth_stats

    source = _split_messages(f"{small}/entry_messages.parquet", 4)
    root = tempfile.mkdtemp(prefix="booth-stats-")
    start_booth_stats(spark, source, root, max_files_per_trigger=1).awaitTermination()
    streamed = read_booth_stats(spark, root)
    batch = message_plans.booth_stats_at_arrival(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_day_scan_checks_only_the_rows_it_reads(spark):
    from eventflow.plans import samples
    from eventflow.schemas import ENTRY_RECORD

    folder = tempfile.mkdtemp(prefix="tables-")
    good = ("P1", dt.datetime(2026, 3, 4, 10), "ABC 1", None, None, None, "1", "0", None, None)
    bad = (None, dt.datetime(2026, 3, 5, 10), "ABC 2", None, None, None, "1", "0", None, None)
    # Made-up rows: the second day holds a row whose required booth id is missing.
    frame = spark.createDataFrame([good, bad], ENTRY_RECORD).withColumn("toll", F.lit(2).cast("decimal(38,9)"))
    frame.coalesce(1).write.parquet(f"{folder}/booth_entries.parquet")
    assert samples.table_scan_day(spark, folder, "2026-03-04").count() == 1
    with pytest.raises(Exception, match="required field 'id' is null"):
        samples.table_scan_day(spark, folder, "2026-03-05").collect()


def test_every_shard_exists_even_with_fewer_rows(spark):
    folder = tempfile.mkdtemp(prefix="json-few-")
    rows = spark.createDataFrame([("P1", "A 1"), ("P2", "A 2")], "id string, license_plate string")
    names = write_json_files(rows, folder, prefix="exits", suffix=".jsonl", shards=4)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == names
    assert names[-1] == "exits-00003-of-00004.jsonl"
    assert spark.read.schema(rows.schema).json(folder).count() == 2


def _sample_folder(spark, small, null_column=None):
    from eventflow.plans import samples

    folder = tempfile.mkdtemp(prefix="samples-")
    rows = samples.table_scan(spark, small).limit(5)
    if null_column:
        # Made-up damage: one required value removed to check that the scan refuses it.
        rows = rows.withColumn(null_column, F.when(F.col("id") == rows.first()["id"], F.lit(None)).otherwise(F.col(null_column)))
    rows.coalesce(1).write.parquet(f"{folder}/typed_samples.parquet")
    return folder


def test_scan_rules_for_required_fields_and_declared_schemas(spark, small):
    from eventflow.plans import samples
    from eventflow.schemas import TYPED_SAMPLE
    from eventflow.sources.tables import scan_table, sql_source

    broken = _sample_folder(spark, small, null_column="int_field")
    with pytest.raises(Exception, match="required field 'int_field' is null"):
        samples.table_scan(spark, broken).collect()
    with pytest.raises(ValueError, match="required fields must be read"):
        scan_table(spark, small, "typed_samples", fields=["id", "string_field"])
    samples.table_scan(spark, small).createOrReplaceTempView("typed_samples")
    with pytest.raises(ValueError, match="do not match the declared schema"):
        sql_source(spark, "SELECT id, string_field FROM typed_samples", TYPED_SAMPLE)
    assert samples.table_scan_filtered(spark, small, predicate=None).count() == samples.table_scan(spark, small).count()


def test_tables_must_have_the_declared_columns(spark, tmp_path):
    declared = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    spark.createDataFrame([("a", 1)], "id string, n long").write.parquet(f"{tmp_path}/right")
    assert scan(spark, f"{tmp_path}/right", declared).count() == 1
    for name, schema, row in [("short", "id string", ("a",)), ("typed", "id string, n int", ("a", 1)), ("wide", "id string, n long, m int", ("a", 1, 2))]:
        spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(ValueError, match="differ from the declared schema"):
            scan(spark, f"{tmp_path}/{name}", declared)
