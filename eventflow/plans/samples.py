"""Typed reads and writes of the round-trip sample table, and table restrictions.

These jobs show the IO layer on a table holding every column type: typed
scans, SQL sources, catalog write dispositions, JSON messages and files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.checks import enforce
from eventflow.schemas import TABLES, TYPED_SAMPLE, TYPED_SAMPLE_OPTIONAL
from eventflow.session import work_dir
from eventflow.sinks import tables as table_sinks
from eventflow.sinks.files import write_json_files
from eventflow.sinks.messages import to_messages
from eventflow.sources import messages as message_sources
from eventflow.sources.tables import (
    day_range,
    read_table,
    scan_table,
    sql_source as typed_sql_source,
)
from eventflow.streaming.publish import publish, read_published

SAMPLE_COLUMNS = ", ".join(TYPED_SAMPLE.fieldNames())
REQUIRED = TABLES["typed_samples"][1]

TABLE_SCAN_SQL = f"SELECT {SAMPLE_COLUMNS} FROM typed_samples"
TABLE_SCAN_FILTERED_SQL = f"SELECT {SAMPLE_COLUMNS} FROM typed_samples WHERE int_field = 1"
SQL_SOURCE_SQL = TABLE_SCAN_FILTERED_SQL
TABLE_SCAN_FIELDS_SQL = TABLE_SCAN_SQL.replace(
    "optional_string_field", "NULL::VARCHAR AS optional_string_field"
)
TABLE_APPEND_SQL = f"SELECT {SAMPLE_COLUMNS} FROM typed_samples UNION ALL SELECT {SAMPLE_COLUMNS} FROM typed_samples"
TABLE_TRUNCATE_SQL = TABLE_SCAN_FILTERED_SQL
TABLE_WRITE_IF_EMPTY_SQL = TABLE_SCAN_SQL
TABLE_SCAN_DAY_SQL = """
SELECT * FROM booth_entries
WHERE entry_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND entry_time < TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""
TABLE_SCAN_PARTITION_SQL = "SELECT * FROM vehicle_registrations WHERE partition_date = DATE '2026-03-05'"


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample table as typed rows; a null required field fails the scan."""
    return scan_table(spark, tables_dir, "typed_samples")


def table_scan_filtered(spark: SparkSession, tables_dir: str, predicate: str | None = "int_field = 1") -> DataFrame:
    """The sample table under a SQL predicate applied while reading."""
    return scan_table(spark, tables_dir, "typed_samples", where=predicate)


def table_scan_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column but the optional string read; that one comes back null."""
    fields = [f for f in TYPED_SAMPLE.fieldNames() if f not in TYPED_SAMPLE_OPTIONAL]
    return scan_table(spark, tables_dir, "typed_samples", fields=fields)


def sql_source(spark: SparkSession, tables_dir: str, query: str = SQL_SOURCE_SQL) -> DataFrame:
    """A SQL query over the sample table as a source checked against its schema."""
    read_table(spark, tables_dir, "typed_samples").createOrReplaceTempView("typed_samples")
    return typed_sql_source(spark, query, TYPED_SAMPLE, REQUIRED)


def table_scan_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-04") -> DataFrame:
    """Entry rows of one UTC day; the range is pushed into the Parquet scan."""
    return scan_table(spark, tables_dir, "booth_entries", where=day_range("entry_time", day))


def table_scan_partition(spark: SparkSession, tables_dir: str, day: str = "2026-03-05") -> DataFrame:
    """One load-date partition of the registry snapshot."""
    return scan_table(spark, tables_dir, "vehicle_registrations", where=F.col("partition_date") == F.lit(date.fromisoformat(day)))


# --- catalog write dispositions -------------------------------------------------------


def _new_sample_table(spark: SparkSession, purpose: str) -> str:
    name = f"eventflow_{purpose}_{work_dir(spark, purpose).rsplit('-', 1)[-1]}"
    table_sinks.create_table(spark, name, TYPED_SAMPLE, work_dir(spark, name))
    return name


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the samples twice to an existing empty table and read it back."""
    name = _new_sample_table(spark, "append")
    rows = table_scan(spark, tables_dir)
    table_sinks.append_to_table(rows, name)
    table_sinks.append_to_table(rows, name)
    return spark.table(name)


def table_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all samples with truncation, then only those with int_field = 1."""
    name = _new_sample_table(spark, "truncate")
    rows = table_scan(spark, tables_dir)
    table_sinks.truncate_table(rows, name)
    table_sinks.truncate_table(rows.where(F.col("int_field") == 1), name)
    return spark.table(name)


def table_write_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the samples to an empty table; a second write-if-empty must fail."""
    name = _new_sample_table(spark, "if_empty")
    rows = table_scan(spark, tables_dir)
    table_sinks.write_if_empty(rows, name)
    try:
        table_sinks.write_if_empty(rows, name)
    except ValueError:
        pass
    else:
        raise AssertionError("a write-if-empty into a table holding rows must fail")
    return spark.table(name)


# --- JSON messages and files --------------------------------------------------------------


def sample_messages(samples: DataFrame) -> DataFrame:
    """Each sample as a JSON message with id and ts (epoch milliseconds) attributes."""
    return to_messages(samples, id_attribute="id", id_col="id", timestamp_attribute="ts", timestamp_col="instant_field")


def published_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples published to a destination of their own, and read back."""
    destination = work_dir(spark, "samples-topic")
    publish(table_scan(spark, tables_dir), sample_messages, destination)
    return read_published(spark, destination)


def json_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published messages: attribute id, attribute ts and the payload text."""
    return message_texts(published_samples(spark, tables_dir))


def message_texts(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.try_element_at("attributes", F.lit("id")).alias("attribute_id"),
        F.try_element_at("attributes", F.lit("ts")).alias("attribute_ts"),
        F.col("payload").cast("string").alias("payload"),
    )


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the samples as messages and read them back against the same schema."""
    parsed = message_sources.parse_typed_messages(
        published_samples(spark, tables_dir), TYPED_SAMPLE, REQUIRED
    )
    return enforce(parsed, F.col("error")).select(*TYPED_SAMPLE.fieldNames())


JSON_FILES_WRITE_SQL = "SELECT id, exit_time, license_plate FROM booth_exits"


def json_files_write(spark: SparkSession, tables_dir: str, prefix: str = "exits", shards: int = 4) -> DataFrame:
    """Exits written as four named JSON-lines shards, then read back with file names."""
    folder = work_dir(spark, "json-files")
    exits = read_table(spark, tables_dir, "booth_exits")
    write_json_files(exits, folder, prefix=prefix, shards=shards)
    schema = TABLES["booth_exits"][0]
    back = (
        spark.read.schema(schema)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        .json(f"{folder}/{prefix}-*")
    )
    return back.select(F.col("_metadata.file_name").alias("file_name"), "id", "exit_time", "license_plate")
