"""Table rows to validated, timed domain rows.

An invalid row fails the whole job: a batch recomputation must not silently
publish partial figures.  The checks sit in a filter so that they survive
column pruning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.checks import enforce, first_failure, is_empty
from eventflow.sources.tables import restrict_partition
from eventflow.toll import rules


def entry_error():
    return first_failure([
        (is_empty(F.col("id")), rules.BOOTH_ID_EMPTY),
        (is_empty(F.col("license_plate")), rules.LICENSE_PLATE_EMPTY),
    ])


def entry_records(entries: DataFrame) -> DataFrame:
    """Entry table rows to entries timed by ``entry_time``, keeping four fields."""
    return enforce(entries, entry_error()).select(
        F.col("entry_time").alias("event_time"), "id", "entry_time", "license_plate", "toll"
    )


def exit_records(exits: DataFrame) -> DataFrame:
    """Exit table rows to exits timed by ``exit_time``."""
    return enforce(exits, entry_error()).select(
        F.col("exit_time").alias("event_time"), "id", "exit_time", "license_plate"
    )


def registration_error():
    expired = F.col("expired")
    return first_failure([
        (expired.isNull(), F.lit(rules.EXPIRED_NEGATIVE_PREFIX + "null'")),
        (expired < 0, F.concat(F.lit(rules.EXPIRED_NEGATIVE_PREFIX), expired.cast("string"), F.lit("'"))),
        (is_empty(F.col("id")), rules.REGISTRATION_ID_EMPTY),
        (is_empty(F.col("license_plate")), rules.LICENSE_PLATE_EMPTY),
    ])


def registration_snapshot(registrations: DataFrame, partition_date: date | str | None = None) -> DataFrame:
    """Registry snapshot rows to registrations timed at 00:00 UTC of their load day.

    With ``partition_date`` only that partition is read.
    """
    if partition_date is not None:
        registrations = restrict_partition(registrations, partition_date)
    start = F.col("partition_date").cast("timestamp")
    return enforce(registrations, registration_error()).select(
        start.alias("event_time"),
        "id",
        start.alias("registration_time"),
        "license_plate",
        (F.col("expired") != 0).alias("expired"),
        "partition_date",
    )
