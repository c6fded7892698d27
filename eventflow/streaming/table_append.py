"""Appending a stream to a table at least once, returning the rows it refused.

Each micro-batch is checked against the target schema: required values
present and typable, instants within years 1 to 9999.  Accepted rows are
appended to the table and refused rows, with their reasons, go to a separate
output; both are keyed by batch id so a replayed batch does not duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.streaming.batches import read_batches, write_batch


def start_table_append(
    rows: DataFrame,
    refusal: Column,
    table_columns: list[str],
    key_col: str,
    table_root: str,
    refused_root: str,
    receipts_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``rows`` to the table at ``table_root``; ``refusal`` gives a row's error or null.

    ``receipts_root`` records, per input key, whether the row was accepted.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("_refusal", refusal).persist()
        try:
            write_batch(checked.where(F.col("_refusal").isNull()).select(*table_columns), table_root, batch_id)
            write_batch(
                checked.where(F.col("_refusal").isNotNull()).select(key_col, F.col("_refusal").alias("error")),
                refused_root, batch_id,
            )
            write_batch(
                checked.select(key_col, F.col("_refusal").isNull().alias("accepted"), F.col("_refusal").alias("error")),
                receipts_root, batch_id,
            )
        finally:
            checked.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_receipts(spark: SparkSession, receipts_root: str, key_type: T.DataType = T.LongType()) -> DataFrame:
    schema = T.StructType([
        T.StructField("message_id", key_type), T.StructField("accepted", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ])
    return read_batches(spark, receipts_root, schema)
