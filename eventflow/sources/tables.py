"""Typed table scans.

Every scan reads against a declared schema (never inferred) and enforces the
table's required fields with a job-failing check.  Restrictions are written so
that Catalyst pushes them into the Parquet reader: a SQL predicate, a day as a
half-open timestamp range, one load-date partition, or a set of named columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.checks import enforce
from eventflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema; no checks."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def required_null_error(required: Sequence[str]) -> Column:
    """Message naming the first required column that is null, else null."""
    expr = None
    for name in required:
        msg = F.lit(f"required field '{name}' is null")
        cond = F.col(name).isNull()
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr if expr is not None else F.lit(None).cast("string")


def require_fields(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail the job when any required column holds a null."""
    present = [c for c in required if c in df.columns]
    return enforce(df, required_null_error(present)) if present else df


def require_schema(found: T.StructType, declared: T.StructType) -> None:
    """Fail unless a table has the declared column names and types, in any order."""
    got, want = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (found, declared))
    if got != want:
        wrong = sorted(f"{n}: {got.get(n, 'missing')}" for n in got.keys() | want.keys() if got.get(n) != want.get(n))
        raise ValueError(f"columns differ from the declared schema: {', '.join(wrong)}")


def scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] = (),
    where: str | Column | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``path`` as typed rows of ``schema``.

    ``where`` is a SQL predicate, as text or a Column (rows where it is false
    or unknown are left out; none means every row).  It is applied before the
    required-field check, so only the rows read are checked.  ``fields`` names the columns to read; the
    other optional columns come back null, and omitting a required column is
    an error.  Null required values fail the job, and so does a table whose
    columns differ from ``schema``.
    """
    if fields is not None:
        unknown = [f for f in fields if f not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"unknown fields: {unknown}")
        missing = [f for f in required if f not in fields]
        if missing:
            raise ValueError(f"required fields must be read: {missing}")
        read_schema = T.StructType([f for f in schema.fields if f.name in fields])
    else:
        read_schema = schema
    require_schema(spark.read.parquet(path).schema, schema)
    df = spark.read.schema(read_schema).parquet(path)
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    df = df.select(
        *[
            F.col(f.name) if f.name in read_schema.fieldNames() else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    return require_fields(df, required)


def scan_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    where: str | Column | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """:func:`scan` of a known table with its declared schema and required fields."""
    schema, required = TABLES[name]
    return scan(spark, table_path(tables_dir, name), schema, required, where, fields)


def _utc_midnight(day: date | str) -> datetime:
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def day_range(column: str, day: date | str) -> Column:
    """``day <= column < day + 1`` in UTC, as literals Parquet can push down."""
    start = _utc_midnight(day)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(start + timedelta(days=1)))


def restrict_day(df: DataFrame, column: str, day: date | str) -> DataFrame:
    """Rows whose timestamp ``column`` falls on one UTC day."""
    return df.where(day_range(column, day))


def restrict_partition(df: DataFrame, day: date | str, column: str = "partition_date") -> DataFrame:
    """Rows of one load-date partition; a missing partition gives no rows."""
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return df.where(F.col(column) == F.lit(d))


def sql_source(
    spark: SparkSession, query: str, schema: T.StructType, required: Sequence[str] = ()
) -> DataFrame:
    """The result of a SQL query as a typed source.

    The query's columns must equal the declared names and types, and required
    fields must be non-null; otherwise the source fails.
    """
    df = spark.sql(query)
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise ValueError(f"query columns {got} do not match the declared schema {want}")
    return require_fields(df, required)
