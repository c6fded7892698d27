"""JSON-lines files with chosen names and a fixed number of shards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventflow.sinks.messages import JSON_OPTIONS
from eventflow.sinks.tables import _delete_own, _fs


def shard_name(prefix: str, index: int, shards: int, suffix: str = ".json") -> str:
    """``prefix-00000-of-00004.json``."""
    return f"{prefix}-{index:05d}-of-{shards:05d}{suffix}"


def write_json_files(
    df: DataFrame, folder: str, prefix: str = "", suffix: str = ".json", shards: int | None = None
) -> list[str]:
    """Write ``df`` as JSON lines into ``folder``.

    With ``shards`` the rows are spread over exactly that many files named
    ``prefix-NNNNN-of-MMMMM<suffix>``; without it Spark chooses.  Files are
    written by Spark's commit protocol into a staging folder and are renamed
    only after the job has committed, so a visible file is always complete.
    Returns the final file names.
    """
    spark: SparkSession = df.sparkSession
    stage = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows = df.repartition(shards) if shards else df
    rows.write.options(**JSON_OPTIONS).json(stage)
    fs, stage_path = _fs(spark, stage)
    parts = sorted(
        s.getPath().getName() for s in fs.listStatus(stage_path)
        if s.getPath().getName().startswith("part-")
    )
    total = shards or len(parts)
    names = []
    jvm = spark.sparkContext._jvm
    for index in range(total):
        name = shard_name(prefix, index, total, suffix)
        target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        if index < len(parts):
            if not fs.rename(jvm.org.apache.hadoop.fs.Path(f"{stage}/{parts[index]}"), target):
                raise FileExistsError(f"{target} can't be written; the rows are still in {stage}")
        else:
            fs.create(target, True).close()
        names.append(name)
    _delete_own(spark, stage)
    return names
