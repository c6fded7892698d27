"""Declared schemas of every table and message this package reads or writes.

Schemas are declared, never inferred.  Table fields are declared nullable and
required fields are enforced by explicit checks, because Spark cannot cast a
nullable column to a non-null field and would otherwise prune checks placed in
unused projections.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- raw message envelope -------------------------------------------------
MESSAGE = _struct(
    ("message_id", T.LongType()),
    ("publish_time", TS),
    ("attributes", T.MapType(S, S)),
    ("payload", T.BinaryType()),
)

# --- toll tables ----------------------------------------------------------
ENTRY_RECORD = _struct(
    ("id", S), ("entry_time", TS), ("license_plate", S), ("state", S), ("make", S),
    ("model", S), ("vehicle_type", S), ("weight_type", S), ("toll", MONEY), ("tag", S),
)
EXIT_RECORD = _struct(("id", S), ("exit_time", TS), ("license_plate", S))
REGISTRATION_RECORD = _struct(
    ("id", S), ("license_plate", S), ("expired", T.IntegerType()), ("partition_date", T.DateType()),
)

# --- wire payloads: every field is text ------------------------------------
ENTRY_PAYLOAD_FIELDS = (
    "id", "entry_time", "license_plate", "state", "make", "model",
    "vehicle_type", "weight_type", "toll", "tag",
)
EXIT_PAYLOAD_FIELDS = ("id", "exit_time", "license_plate")
REGISTRATION_PAYLOAD_FIELDS = ("id", "license_plate", "expired")

# --- validated rows --------------------------------------------------------
ENTRY = _struct(("event_time", TS), ("id", S), ("entry_time", TS), ("license_plate", S), ("toll", MONEY))
EXIT = _struct(("event_time", TS), ("id", S), ("exit_time", TS), ("license_plate", S))
REGISTRATION = _struct(
    ("event_time", TS), ("id", S), ("registration_time", TS), ("license_plate", S), ("expired", T.BooleanType()),
)

# --- other event tables ----------------------------------------------------
TEXT_LINE = _struct(("event_time", TS), ("line", S))
ACTIVITY = _struct(("event_time", TS), ("user", S), ("activity", S))
ACTIVITY_ARRIVAL = _struct(
    ("arrival_id", T.LongType()), ("arrival_time", TS), ("event_time", TS), ("user", S), ("activity", S)
)

# --- table and file round-trip sample ---------------------------------------
TYPED_SAMPLE = _struct(
    ("id", S), ("string_field", S), ("optional_string_field", S), ("int_field", T.IntegerType()),
    ("long_field", T.LongType()), ("float_field", T.FloatType()), ("double_field", T.DoubleType()),
    ("big_decimal_field", MONEY), ("instant_field", TS), ("local_date_time_field", T.TimestampNTZType()),
    ("local_date_field", T.DateType()), ("local_time_field", S),
)
TYPED_SAMPLE_OPTIONAL = ("optional_string_field",)

# Declared schema and required (never-null) columns of each table.
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "booth_entries": (ENTRY_RECORD, ("id", "entry_time", "license_plate", "vehicle_type", "weight_type", "toll")),
    "booth_exits": (EXIT_RECORD, ("id", "exit_time", "license_plate")),
    "vehicle_registrations": (REGISTRATION_RECORD, ("id", "license_plate", "expired", "partition_date")),
    "entry_messages": (MESSAGE, ("message_id", "publish_time", "payload")),
    "exit_messages": (MESSAGE, ("message_id", "publish_time", "payload")),
    "registration_messages": (MESSAGE, ("message_id", "publish_time", "payload")),
    "text_lines": (TEXT_LINE, ("event_time", "line")),
    "activities": (ACTIVITY, ("event_time", "user", "activity")),
    "activity_arrivals": (ACTIVITY_ARRIVAL, ("arrival_id", "arrival_time", "event_time", "user", "activity")),
    "typed_samples": (
        TYPED_SAMPLE,
        tuple(f.name for f in TYPED_SAMPLE.fields if f.name not in TYPED_SAMPLE_OPTIONAL),
    ),
}

# --- outputs ----------------------------------------------------------------
BOOTH_STATS = _struct(
    ("created_at", TS), ("id", S), ("count", T.LongType()), ("total_toll", MONEY),
    ("first_entry_time", TS), ("last_entry_time", TS),
)
VEHICLE_TIMES = _struct(
    ("created_at", TS), ("license_plate", S), ("toll_booth_id", S), ("entry_time", TS),
    ("exit_time", TS), ("duration_seconds", T.LongType()),
)
EXPIRED_ALERT = _struct(
    ("created_at", TS), ("vehicle_registration_id", S), ("toll_booth_id", S), ("entry_time", TS),
    ("license_plate", S),
)
BOOTH_DIAGNOSTIC = _struct(("created_at", TS), ("toll_booth_id", S), ("reason", S), ("count", T.LongType()))
IO_DIAGNOSTIC = _struct(("created_at", TS), ("id", S), ("reason", S), ("count", T.LongType()))
