"""Loading the raw entry stream into the entry table, with an account of every message left out.

Each message goes to exactly one place: the table, the rows that the table
refused (whole, with the reason), or the messages that could not be parsed
(bytes, attributes and reason).  The last two are also counted as IO
diagnostics per 10-minute window.  All four outputs are keyed by batch id, so
a batch that is run again does not repeat its rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import parse_instant
from eventflow.operators.windows import window_counts
from eventflow.schemas import ENTRY_PAYLOAD_FIELDS, ENTRY_RECORD, IO_DIAGNOSTIC
from eventflow.streaming.batches import read_batches, write_batch
from eventflow.streaming.sources import message_stream
from eventflow.toll import messages as toll_messages
from eventflow.toll import rules

WINDOW = timedelta(minutes=10)


def table_rows(parsed: DataFrame) -> DataFrame:
    """Parsed entry messages typed for the entry table, with ``refusal``: why it takes no such row, or null."""
    typed = {"entry_time": parse_instant(F.col("entry_time")), "toll": toll_messages.toll_value()}
    rows = parsed.select(
        "message_id", "event_time", "attributes", "payload", "error",
        *[typed.get(name, F.col(name)).alias(name) for name in ENTRY_RECORD.fieldNames()],
        toll_messages.payload_fields(ENTRY_PAYLOAD_FIELDS),
    )
    refusal = (
        F.when(F.col("entry_time").isNull() | ~F.year("entry_time").between(1, 9999), "invalid entry_time")
        .when(F.col("toll").isNull(), "invalid toll")
    )
    return rows.withColumn("refusal", F.when(F.col("error").isNull(), refusal))


def start_entry_load(
    spark: SparkSession, source_path: str, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream entry messages into ``table``, ``refused``, ``unparsed`` and ``diagnostics`` under ``root``."""
    messages = message_stream(spark, source_path, max_files_per_trigger)
    rows = table_rows(toll_messages.entry_ingest(messages, once=False))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            unparsed, refused = batch.where("error is not null"), batch.where("refusal is not null")
            accepted = batch.where("error is null and refusal is null")
            write_batch(accepted.select(*ENTRY_RECORD.fieldNames()), f"{root}/table", batch_id)
            write_batch(refused.select("message_id", "event_time", "payload_fields", "refusal"), f"{root}/refused", batch_id)
            write_batch(unparsed.select("message_id", "event_time", "attributes", "payload", "error"), f"{root}/unparsed", batch_id)
            left_out = batch.where("error is not null or refusal is not null").select(
                "event_time", F.when(F.col("error").isNull(), rules.ENTRY_TABLE).otherwise(rules.ENTRY_SUBSCRIPTION).alias("id"),
                F.coalesce("error", "refusal").alias("reason"), F.lit(1).alias("count"),
            )
            write_batch(window_counts(left_out, "event_time", WINDOW, ["id", "reason"]), f"{root}/diagnostics", batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The entry table."""
    return read_batches(spark, f"{root}/table", ENTRY_RECORD)


def read_load_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not in the table, per IO id, reason and window; counts of several batches add up."""
    counts = read_batches(spark, f"{root}/diagnostics", IO_DIAGNOSTIC)
    return counts.groupBy("created_at", "id", "reason").agg(F.sum("count").cast("bigint").alias("count"))
