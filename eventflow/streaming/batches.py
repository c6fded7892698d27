"""Micro-batch outputs that appear whole and once, also when a batch is run again after a failure."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder for batches that a stream will read, if nothing has been written yet."""
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``root/batch_id=<id>``.

    The folder is renamed into place when it is complete, so that a stream over ``root`` never sees a
    part of it.  A batch that is already there stays: it was written by an attempt that failed later.
    """
    fs, final = _file_system(df.sparkSession, batch_path(root, batch_id))
    if fs.exists(final):
        return
    hidden = f"{root.rstrip('/')}/_writing/{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    if not fs.rename(_file_system(df.sparkSession, hidden)[1], final):
        raise OSError(f"{hidden} could not be renamed to {final}")


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, last: int | None = None, first: int | None = None
) -> DataFrame:
    """All micro-batch outputs under ``root``, or those from batch ``first`` to ``last``, without the batch column."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    rows = spark.read.schema(full).option("basePath", root).parquet(root)
    if last is not None:
        rows = rows.where(rows[BATCH_COLUMN] <= last)
    if first is not None:
        rows = rows.where(rows[BATCH_COLUMN] >= first)
    return rows.drop(BATCH_COLUMN)


def read_batch(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The output of one micro-batch."""
    return spark.read.schema(schema).parquet(batch_path(root, batch_id))


def remove_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove a micro-batch's output that this run has written and nothing needs any more."""
    fs, path = _file_system(spark, batch_path(root, batch_id))
    fs.delete(path, True)
