"""Ingestion stages: raw messages to staging tables and dead letters.

One streaming query per entity reads the raw messages, keeps each message id
once, and in every micro-batch writes its outputs keyed by the batch id:
the valid rows (the staging table), the parse failures with their bytes,
attributes and reason, and the count of rejected (parsed but invalid)
messages, with the rejected messages themselves.  Nothing is dropped here for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.schemas import ENTRY_PAYLOAD_FIELDS, MESSAGE
from eventflow.streaming.batches import read_batches, write_batch
from eventflow.streaming.sources import message_stream
from eventflow.toll import messages as toll_messages

STAGED_COLUMNS = {
    "entry": ["message_id", "publish_time", "event_time", "id", "entry_time", "license_plate", "toll"],
    "exit": ["message_id", "publish_time", "event_time", "id", "exit_time", "license_plate"],
    "registration": ["message_id", "publish_time", "event_time", "id", "license_plate", "expired"],
}
#: A parsed but rejected message, as it is staged.
DEAD_LETTER = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("event_time", T.TimestampType()), MESSAGE["attributes"],
    T.StructField("payload_fields", T.MapType(T.StringType(), T.StringType())), T.StructField("error", T.StringType()),
])


def decode(entity: str, messages: DataFrame) -> DataFrame:
    """Every message of an entity with its domain values, ``error`` and ``parse_error``.

    Messages arrive already unique by id, so no further de-duplication.
    """
    if entity == "entry":
        ingested = toll_messages.entry_ingest(messages, once=False)
        checked = toll_messages.entry_rules(ingested)
        ok = F.col("error").isNull() & F.col("domain_error").isNull()
        return checked.select(
            "message_id", "publish_time", "event_time", "attributes", "payload",
            F.when(ok, F.col("id")).alias("id"),
            F.when(ok, F.col("_entry_time")).alias("entry_time"),
            F.when(ok, F.col("license_plate")).alias("license_plate"),
            F.when(ok, F.col("_toll")).alias("toll"),
            F.col("id").alias("payload_id"), F.col("license_plate").alias("payload_license_plate"),
            toll_messages.payload_fields(ENTRY_PAYLOAD_FIELDS),
            F.coalesce(F.col("error"), F.col("domain_error")).alias("error"),
            F.col("error").alias("parse_error"),
        )
    if entity == "exit":
        return toll_messages.exit_decode(messages, once=False)
    if entity == "registration":
        return toll_messages.registration_decode(messages, once=False)
    raise ValueError(f"unknown entity {entity}")


@dataclass(frozen=True)
class IngestLocations:
    """Where an ingestion stage writes: staging, dead letters of both kinds, rejection counts."""

    root: str

    @property
    def valid(self) -> str:
        return f"{self.root}/valid"

    @property
    def parse_dead_letters(self) -> str:
        return f"{self.root}/parse_dead_letters"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def rejections(self) -> str:
        return f"{self.root}/rejections"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def start_ingest(
    spark: SparkSession,
    entity: str,
    source_path: str,
    locations: IngestLocations,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stage of one entity ('entry', 'exit' or 'registration')."""
    stream = message_stream(spark, source_path, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(entity, batch).persist()
        try:
            valid = decoded.where(F.col("error").isNull()).select(*STAGED_COLUMNS[entity])
            write_batch(valid, locations.valid, batch_id)
            failures = decoded.where(F.col("parse_error").isNotNull()).select(
                "message_id", "event_time", "attributes", "payload", F.col("parse_error").alias("error")
            )
            write_batch(failures, locations.parse_dead_letters, batch_id)
            rejected = decoded.where(F.col("parse_error").isNull() & F.col("error").isNotNull())
            write_batch(
                rejected.select("message_id", "event_time", "attributes", "payload_fields", "error"), locations.dead_letters, batch_id
            )
            write_batch(
                rejected.agg(F.count(F.lit(1)).alias("count")).select(F.lit(entity).alias("entity"), "count"),
                locations.rejections, batch_id,
            )
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", locations.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.queryName(f"ingest_{entity}_{abs(hash(locations.root)) % 10**8}").start()


def staged_schema(entity: str) -> T.StructType:
    from eventflow.schemas import MONEY

    types = {
        "message_id": T.LongType(), "publish_time": T.TimestampType(), "event_time": T.TimestampType(),
        "id": T.StringType(), "entry_time": T.TimestampType(), "exit_time": T.TimestampType(),
        "license_plate": T.StringType(), "toll": MONEY, "expired": T.BooleanType(),
    }
    return T.StructType([T.StructField(c, types[c], True) for c in STAGED_COLUMNS[entity]])


def read_staged(spark: SparkSession, locations: IngestLocations, entity: str) -> DataFrame:
    """The staging table of valid rows written so far."""
    return read_batches(spark, locations.valid, staged_schema(entity))


def read_rejection_count(spark: SparkSession, locations: IngestLocations) -> DataFrame:
    schema = T.StructType([T.StructField("entity", T.StringType()), T.StructField("count", T.LongType())])
    return read_batches(spark, locations.rejections, schema).groupBy("entity").agg(
        F.sum("count").cast("bigint").alias("count")
    )
