"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(float(v))
    if isinstance(v, decimal.Decimal):
        v = v.normalize()
        return "0" if v == 0 else format(v, "f")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_value(x) for x in list(v)])
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(x) for x in r) for r in pdf.astype(object).values.tolist()]
    return sorted(out, key=lambda r: tuple("" if x is None else x for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.hex(f.name).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return rows(df.select(*cols).toPandas())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return rows(con.sql(sql).to_arrow_table().to_pandas(timestamp_as_object=True))


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")
