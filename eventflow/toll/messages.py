"""Toll messages to validated domain rows or dead letters.

Each entity has ordered rules; the first failing rule is the row's error.
Checks are column expressions, so a whole stream is validated in the JVM in
one pass, and valid and rejected rows come out of the same frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.checks import first_failure, is_empty
from eventflow.functions.time import parse_instant, parse_instant_or_millis
from eventflow.schemas import ENTRY_PAYLOAD_FIELDS, EXIT_PAYLOAD_FIELDS, REGISTRATION_PAYLOAD_FIELDS
from eventflow.sources.messages import attribute, distinct_messages, parse_json_messages
from eventflow.toll import rules

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+\z"

ENTRY_TIME_ATTRIBUTE = "entry_time"
EXIT_TIME_ATTRIBUTE = "exit_time"
REGISTRATION_TIME_ATTRIBUTE = "registration_time"


def entry_ingest(messages: DataFrame, once: bool = True) -> DataFrame:
    """Entry messages parsed against the entry payload; failures keep bytes and attributes."""
    msgs = distinct_messages(messages) if once else messages
    parsed = parse_json_messages(msgs, ENTRY_PAYLOAD_FIELDS, ENTRY_TIME_ATTRIBUTE)
    return parsed.select(
        "message_id", "event_time", "attributes", "payload", *ENTRY_PAYLOAD_FIELDS, "error", "publish_time"
    )


def payload_fields(names: Sequence[str]) -> Column:
    """The payload as parsed: a map from each field's name to its text."""
    return F.create_map(*[part for n in names for part in (F.lit(n), F.col(n))]).alias("payload_fields")


def toll_value() -> Column:
    """The payload's toll as money, null when it is no decimal number."""
    return F.when(F.col("toll").rlike(DECIMAL_PATTERN), F.col("toll").try_cast("decimal(38,9)"))


def entry_rules(parsed: DataFrame) -> DataFrame:
    """Domain validation of parsed entries: adds ``domain_error`` and typed values."""
    typed = parsed.withColumn("_entry_time", parse_instant(F.col("entry_time"))).withColumn("_toll", toll_value())
    error = first_failure([
        (is_empty(F.col("id")), rules.BOOTH_ID_EMPTY),
        (F.col("_entry_time").isNull(), "invalid entry_time"),
        (is_empty(F.col("license_plate")), rules.LICENSE_PLATE_EMPTY),
        (F.col("_toll").isNull(), "invalid toll"),
    ])
    return typed.withColumn("domain_error", error)


def entry_decode(messages: DataFrame, once: bool = True) -> DataFrame:
    """Parsed entry messages to typed entries or domain dead letters.

    Columns: message_id, event_time, id, entry_time, license_plate, toll, error.
    """
    checked = entry_rules(entry_ingest(messages, once).where(F.col("error").isNull()))
    ok = F.col("domain_error").isNull()
    return checked.select(
        "message_id", "event_time",
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.col("_entry_time")).alias("entry_time"),
        F.when(ok, F.col("license_plate")).alias("license_plate"),
        F.when(ok, F.col("_toll")).alias("toll"),
        F.col("domain_error").alias("error"),
    )


def exit_ingest(messages: DataFrame, once: bool = True) -> DataFrame:
    """Exit messages parsed against the exit payload."""
    msgs = distinct_messages(messages) if once else messages
    return parse_json_messages(msgs, EXIT_PAYLOAD_FIELDS, EXIT_TIME_ATTRIBUTE)


def exit_decode(messages: DataFrame, once: bool = True) -> DataFrame:
    """Every exit message as a typed exit or a dead letter with its reason.

    Columns: message_id, event_time, id, exit_time, license_plate, error, then
    parse_error, publish_time, attributes, payload and the payload's raw id,
    plate and all its fields for dead letters.
    """
    parsed = exit_ingest(messages, once).withColumn("_exit_time", parse_instant(F.col("exit_time")))
    exit_time = F.col("_exit_time")
    error = F.coalesce(
        F.col("error"),
        first_failure([
            (is_empty(F.col("id")), rules.BOOTH_ID_EMPTY),
            (exit_time.isNull(), "invalid exit_time"),
            (is_empty(F.col("license_plate")), rules.LICENSE_PLATE_EMPTY),
        ]),
    )
    parsed = parsed.withColumn("_error", error)
    ok = F.col("_error").isNull()
    return parsed.select(
        "message_id", "event_time",
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, exit_time).alias("exit_time"),
        F.when(ok, F.col("license_plate")).alias("license_plate"),
        F.col("_error").alias("error"),
        F.col("error").alias("parse_error"),
        "publish_time", "attributes", "payload",
        F.col("id").alias("payload_id"), F.col("license_plate").alias("payload_license_plate"),
        payload_fields(EXIT_PAYLOAD_FIELDS),
    )


def registration_decode(messages: DataFrame, once: bool = True) -> DataFrame:
    """Every registration update as a typed registration or a dead letter.

    Non-zero ``expired`` means expired.  Columns: message_id, event_time, id,
    registration_time, license_plate, expired, error, then parse_error,
    publish_time, attributes, payload and the payload's raw id, plate and all
    its fields.
    """
    msgs = distinct_messages(messages) if once else messages
    parsed = parse_json_messages(msgs, REGISTRATION_PAYLOAD_FIELDS, None)
    expired_text = F.col("expired")
    parsed = parsed.withColumn(
        "_expired", F.when(expired_text.rlike(INTEGER_PATTERN), expired_text.try_cast("int"))
    ).withColumn("_registered_at", parse_instant_or_millis(attribute(REGISTRATION_TIME_ATTRIBUTE)))
    expired = F.col("_expired")
    registered_at = F.col("_registered_at")
    error = F.coalesce(
        F.col("error"),
        first_failure([
            (expired.isNull(), "invalid expired"),
            (expired < 0, F.concat(F.lit(rules.EXPIRED_NEGATIVE_PREFIX), expired.cast("string"), F.lit("'"))),
            (is_empty(F.col("id")), rules.REGISTRATION_ID_EMPTY),
            (registered_at.isNull(), f"invalid {REGISTRATION_TIME_ATTRIBUTE} attribute"),
            (is_empty(F.col("license_plate")), rules.LICENSE_PLATE_EMPTY),
        ]),
    )
    parsed = parsed.withColumn("_error", error)
    ok = F.col("_error").isNull()
    return parsed.select(
        "message_id",
        F.coalesce(registered_at, F.col("publish_time")).alias("event_time"),
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, registered_at).alias("registration_time"),
        F.when(ok, F.col("license_plate")).alias("license_plate"),
        F.when(ok, expired != 0).alias("expired"),
        F.col("_error").alias("error"),
        F.col("error").alias("parse_error"),
        "publish_time", "attributes", "payload",
        F.col("id").alias("payload_id"), F.col("license_plate").alias("payload_license_plate"),
        payload_fields(REGISTRATION_PAYLOAD_FIELDS),
    )
