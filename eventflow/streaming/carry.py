"""Streams that carry open rows and a clock from one micro-batch to the next.

A window or session stays open while rows for it may still come.  ``start_carried`` keeps such rows in a
table: each micro-batch gets those that the one before it left, with its own new rows, and decides what
it appends to the outputs and what stays.  What is kept grows with the open windows, not with history.

Time is told by the stream itself: the clock is the greatest time that its rows have brought so far.  It
doesn't matter how fast a backlog is read, how it is cut into batches, or when a restart happens.  With several
sources the slowest one sets the clock, so that a source that is read ahead closes nothing too early.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.arrival import running_max_before
from eventflow.streaming.batches import read_batch, read_batches, remove_batch, write_batch

CLOCKS = T.StructType([T.StructField("source", T.StringType()), T.StructField("time_us", T.LongType())])


@dataclass
class MicroBatch:
    """What a step works on: ``new`` and ``held`` rows, and the clock before and after the new ones.

    The clock is in microseconds since 1970, ``None`` before the first row of each source.
    """

    id: int
    new: DataFrame
    held: DataFrame
    before: int | None
    now: int | None
    kept: list[DataFrame] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once for all outputs of this batch."""
        self.kept.append(df.persist())
        return df


def _slowest(clocks: dict[str, int], sources: list[str]) -> int | None:
    return min(clocks[s] for s in sources) if all(s in clocks for s in sources) else None


def start_carried(
    rows: DataFrame,
    root: str,
    held: T.StructType,
    step: Callable[[MicroBatch], dict[str, DataFrame]],
    sources: list[str],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``step`` over the micro-batches of ``rows``, which have ``source`` and ``clock_us``.

    ``step`` returns the rows to append to each named output under ``root``, and under ``held`` those that
    stay open, in the columns of the schema ``held``.
    """
    own: set[int] = set()

    def process(rows: DataFrame, batch_id: int) -> None:
        spark, clocks, kept = rows.sparkSession, {}, None
        if batch_id:
            clocks = {r["source"]: r["time_us"] for r in read_batch(spark, f"{root}/clock", CLOCKS, batch_id - 1).collect()}
            kept = read_batch(spark, f"{root}/held", held, batch_id - 1)
        batch = MicroBatch(batch_id, rows, kept or spark.createDataFrame([], held), _slowest(clocks, sources), None)
        batch.keep(rows)
        try:
            for source, time_us in rows.groupBy("source").agg(F.max("clock_us")).collect():
                clocks[source] = max(time_us, clocks.get(source, time_us))
            batch.now = _slowest(clocks, sources)
            for name, df in step(batch).items():
                write_batch(df, f"{root}/{name}", batch_id)
            # written last: a batch with a clock is complete
            write_batch(spark.createDataFrame(list(clocks.items()), CLOCKS).coalesce(1), f"{root}/clock", batch_id)
            own.add(batch_id)
            if batch_id - 2 in own:  # a batch that is run again needs the one before it, not the one before that
                remove_batch(spark, f"{root}/held", batch_id - 2)
        finally:
            for df in batch.kept:
                df.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def arrival_watermark(batch: MicroBatch, time_column: str = "event_time") -> DataFrame:
    """The new rows with ``watermark``: the greatest time that arrived before each, in this batch or an earlier one.

    The rows carry their arrival order, and the stream's clock runs on the same time.
    """
    rows = running_max_before(batch.new, time_column, "watermark")
    if batch.before is None:
        return rows
    return rows.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(batch.before))))


def _last_batch(spark: SparkSession, root: str) -> int:
    full = T.StructType([*CLOCKS.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", f"{root}/clock").parquet(f"{root}/clock").agg(F.max("batch_id")).first()[0]


def read_clock(spark: SparkSession, root: str, sources: list[str]) -> int | None:
    """The clock after the last complete batch."""
    rows = read_batch(spark, f"{root}/clock", CLOCKS, _last_batch(spark, root)).collect()
    return _slowest({r["source"]: r["time_us"] for r in rows}, sources)


def read_carried(spark: SparkSession, root: str, outputs: dict[str, T.StructType], held: T.StructType) -> dict[str, DataFrame]:
    """The outputs and the rows still open (``held``) as the last complete batch left them."""
    last = _last_batch(spark, root)
    found = {name: read_batches(spark, f"{root}/{name}", schema, last) for name, schema in outputs.items()}
    return found | {"held": read_batch(spark, f"{root}/held", held, last)}
