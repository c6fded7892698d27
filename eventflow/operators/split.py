"""Routing each row to exactly one of two outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_valid_rejected(df: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows whose error is null, and the others.

    Both outputs derive from the same frame with complementary filters, so
    each row lands in exactly one.  :func:`write_split` delivers both in one pass.
    """
    err = F.col(error_col)
    return df.where(err.isNull()), df.where(err.isNotNull())


VALID, REJECTED = "valid", "rejected"


def write_split(df: DataFrame, root: str, error_col: str = "error") -> None:
    """Write valid and rejected rows to two outputs under ``root`` in one job, which reads its input once."""
    branch = F.when(F.col(error_col).isNull(), VALID).otherwise(REJECTED)
    df.withColumn("branch", branch).write.partitionBy("branch").parquet(root)


def read_split(spark: SparkSession, root: str, schema: T.StructType, branch: str) -> DataFrame:
    """One of the outputs, with its name in ``branch``; empty if no row went there."""
    full = T.StructType([*schema.fields, T.StructField("branch", T.StringType())])
    return spark.read.schema(full).parquet(root).where(F.col("branch") == branch)
