"""Streams of raw messages and of staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.schemas import MESSAGE

REDELIVERY_HORIZON = "30 minutes"


def stream_path(path: str) -> str:
    """A path the file stream source accepts, which takes a single file only as a pattern: here one that fits nothing else."""
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages, each message id once, however late they arrive.

    Redeliveries share a message id and arrive within minutes of each other.
    """
    return first_arrivals(file_stream(spark, path, MESSAGE, max_files_per_trigger), F.col("message_id"))


def first_arrivals(messages: DataFrame, key: Column, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """The first message to arrive of each ``key``; keys are forgotten after ``horizon``.

    The horizon runs on the arrival clock.  A watermark on the publish time
    would throw away every message of a backfill or of a late producer.
    """
    return (
        messages.withColumn("_arrived", F.current_timestamp()).withColumn("_dedup_key", key)
        .withWatermark("_arrived", horizon)
        .dropDuplicatesWithinWatermark(["_dedup_key"])
        .drop("_dedup_key", "_arrived")
    )
