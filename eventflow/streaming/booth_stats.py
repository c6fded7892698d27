"""Streaming booth statistics with late deltas.

Each micro-batch classes its valid entries by their own arrival watermark
(publish time minus one minute) against the end of their 10-minute window:
on time, late (within 2 minutes after it) or dropped.  The batch's partial
figures per booth, window and timing are appended, keyed by batch id.  The
statistics table is the merge of all partials: counts and sums add, first
and last entries combine.  Because every partial is exact for its rows and
the merge is associative, the table does not depend on how the stream was
cut into batches, and a batch that is run again does not repeat its partials.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import stamp_before, tumbling_window
from eventflow.schemas import MONEY
from eventflow.streaming.batches import read_batches, write_batch
from eventflow.streaming.sources import message_stream
from eventflow.toll import lateness
from eventflow.toll import messages as toll_messages

WINDOW = timedelta(minutes=10)
LATENESS = timedelta(minutes=2)

PARTIAL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("timing", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("total_toll", MONEY), T.StructField("first_entry_time", T.TimestampType()),
    T.StructField("last_entry_time", T.TimestampType()),
])


def classed_entries(messages: DataFrame) -> DataFrame:
    """Valid entries with window end and timing at arrival (messages already unique)."""
    ingested = toll_messages.entry_ingest(messages, once=False).where(F.col("error").isNull())
    valid = toll_messages.entry_rules(ingested).where(F.col("domain_error").isNull())
    win = tumbling_window(F.col("event_time"), WINDOW)
    return valid.select(
        "id", win.end.alias("window_end"), F.col("_entry_time").alias("entry_time"), F.col("_toll").alias("toll"),
        lateness.timing(lateness.arrival_watermark(F.col("publish_time")), win.end, LATENESS).alias("timing"),
    )


def partials(entries: DataFrame) -> DataFrame:
    kept = entries.where(F.col("timing") != lateness.DROPPED)
    return kept.groupBy("id", "window_end", "timing").agg(
        F.count(F.lit(1)).alias("count"), F.sum("toll").alias("total_toll"),
        F.min("entry_time").alias("first_entry_time"), F.max("entry_time").alias("last_entry_time"),
    )


def start_booth_stats(
    spark: SparkSession, source_path: str, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's partial statistics under ``root/partials``."""
    stream = message_stream(spark, source_path, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(partials(classed_entries(batch)), f"{root}/partials", batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_booth_stats(spark: SparkSession, root: str) -> DataFrame:
    """On-time rows and merged late deltas per booth, window and timing."""
    merged = read_batches(spark, f"{root}/partials", PARTIAL_SCHEMA).groupBy("id", "window_end", "timing").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("total_toll").cast(MONEY).alias("total_toll"),
        F.min("first_entry_time").alias("first_entry_time"), F.max("last_entry_time").alias("last_entry_time"),
    )
    return merged.select(
        stamp_before(F.col("window_end")).alias("created_at"), "id", "timing", "count", "total_toll", "first_entry_time", "last_entry_time"
    )
