"""Jobs over the raw entry, exit and registration message tables.

Every message id counts once (copies are redeliveries).  Parsing, validation,
diagnostics and delay reports are column expressions and hash aggregates.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import stamp_before, tumbling_window
from eventflow.operators import windows
from eventflow.operators.arrival import with_arrival_order
from eventflow.operators.split import REJECTED, VALID, read_split, write_split
from eventflow.operators.sets import history_with_updates as snapshot_with_updates
from eventflow.session import work_dir
from eventflow.sources import messages as msg
from eventflow.sources.tables import read_table
from eventflow.toll import lateness, records, rules, stats
from eventflow.toll import messages as toll_messages

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
STATS_WINDOW = timedelta(minutes=10)
STATS_LATENESS = timedelta(minutes=2)

SUBSCRIPTIONS = {
    "entry": rules.ENTRY_SUBSCRIPTION,
    "exit": rules.EXIT_SUBSCRIPTION,
    "registration": rules.REGISTRATION_SUBSCRIPTION,
}
EXIT_DECODE_COLUMNS = ("message_id", "event_time", "id", "exit_time", "license_plate", "error")
REGISTRATION_DECODE_COLUMNS = (
    "message_id", "event_time", "id", "registration_time", "license_plate", "expired", "error",
)
TIME_ATTRIBUTES = {
    "entry": toll_messages.ENTRY_TIME_ATTRIBUTE,
    "exit": toll_messages.EXIT_TIME_ATTRIBUTE,
    "registration": toll_messages.REGISTRATION_TIME_ATTRIBUTE,
}


def messages(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """The raw message table of an entity: 'entry', 'exit' or 'registration'."""
    return read_table(spark, tables_dir, f"{entity}_messages")


# --- parsing and validation ------------------------------------------------------------


def json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry messages parsed as JSON; failures keep bytes, attributes and a reason."""
    return toll_messages.entry_ingest(messages(spark, tables_dir, "entry")).drop("publish_time")


def entry_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed entry messages validated into typed entries or domain dead letters."""
    return toll_messages.entry_decode(messages(spark, tables_dir, "entry"))


def exit_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit messages parsed and validated; every message gives one row."""
    return toll_messages.exit_decode(messages(spark, tables_dir, "exit")).select(*EXIT_DECODE_COLUMNS)


def registration_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration updates parsed and validated; every message gives one row."""
    return toll_messages.registration_decode(messages(spark, tables_dir, "registration")).select(
        *REGISTRATION_DECODE_COLUMNS
    )


def split_valid_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded exit message routed to exactly one of two outputs, which one pass writes."""
    decoded = toll_messages.exit_decode(messages(spark, tables_dir, "exit")).select(*EXIT_DECODE_COLUMNS)
    root = work_dir(spark, "exit-messages")
    write_split(decoded, root)
    outputs = [read_split(spark, root, decoded.schema, branch).select("message_id", "branch", "error") for branch in (VALID, REJECTED)]
    return reduce(DataFrame.unionByName, outputs)


def domain_rejections(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Per entity, messages that parse but fail domain validation.

    Columns: message_id, event_time, error and the payload's id and plate.
    """
    entries = toll_messages.entry_rules(
        toll_messages.entry_ingest(messages(spark, tables_dir, "entry")).where(F.col("error").isNull())
    ).where(F.col("domain_error").isNotNull())
    exits_decoded = toll_messages.exit_decode(messages(spark, tables_dir, "exit"))
    regs = toll_messages.registration_decode(messages(spark, tables_dir, "registration"))
    return {
        "entry": entries.select("message_id", "event_time", F.col("domain_error").alias("error")),
        "exit": exits_decoded.where(F.col("parse_error").isNull() & F.col("error").isNotNull()).select(
            "message_id", "event_time", "error"
        ),
        "registration": regs.where(F.col("parse_error").isNull() & F.col("error").isNotNull()).select(
            "message_id", "event_time", "error"
        ),
    }


REJECT_ENTITIES = ("entry", "exit", "registration")


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected (parsed but invalid) messages per entity; every entity appears."""
    rejected = domain_rejections(spark, tables_dir)
    counts = [
        rejected[entity].agg(F.count(F.lit(1)).alias("count")).select(F.lit(entity).alias("entity"), "count")
        for entity in REJECT_ENTITIES
    ]
    return reduce(DataFrame.unionByName, counts)


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the three subscriptions whose payload or time attribute fails parsing."""
    entry = toll_messages.entry_ingest(messages(spark, tables_dir, "entry"))
    exit_ = toll_messages.exit_decode(messages(spark, tables_dir, "exit"))
    reg = toll_messages.registration_decode(messages(spark, tables_dir, "registration"))
    parts = [
        entry.select("message_id", F.lit(SUBSCRIPTIONS["entry"]).alias("id"), F.col("error").alias("reason"), "event_time"),
        exit_.select("message_id", F.lit(SUBSCRIPTIONS["exit"]).alias("id"), F.col("parse_error").alias("reason"), "event_time"),
        reg.select("message_id", F.lit(SUBSCRIPTIONS["registration"]).alias("id"), F.col("parse_error").alias("reason"), "event_time"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())


def dead_letter_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One diagnostic (source, reason, count 1) per message that fails parsing."""
    return parse_failures(spark, tables_dir).select(
        "message_id", "id", "reason", F.lit(1).cast("bigint").alias("count"), "event_time"
    )


def io_diagnostic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse-failure diagnostics summed per IO id, reason and day."""
    return windows.window_counts(dead_letter_diagnostics(spark, tables_dir), "event_time", DAY, ["id", "reason"])


# --- event time and de-duplication ------------------------------------------------------


def event_time_from_attribute(spark: SparkSession, tables_dir: str, name: str | None = "exit_time") -> DataFrame:
    """Exit messages timed by their ``exit_time`` attribute, with a validity flag."""
    return msg.event_time_from_attribute(msg.distinct_messages(messages(spark, tables_dir, "exit")), name).select(
        "message_id", "event_time", "valid"
    )


def dedup_by_message_id(spark: SparkSession, tables_dir: str, name: str = "id") -> DataFrame:
    """Entry messages without republished copies: first arrival per publisher id."""
    ordered = with_arrival_order(messages(spark, tables_dir, "entry"))
    return msg.dedup_by_id_attribute(ordered, name).select("message_id", "publish_time", "attributes", "payload")


def deduped_booth_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly booth statistics from entry messages after dropping redeliveries and retries."""
    ordered = with_arrival_order(messages(spark, tables_dir, "entry"))
    first = msg.dedup_by_id_attribute(ordered, "id")
    valid = toll_messages.entry_decode(first, once=False).where(F.col("error").isNull())
    return stats.booth_stats(valid, HOUR)


# --- delays -----------------------------------------------------------------------------------


def message_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: stream, publish time and delay (publish minus event time) in ms."""
    parts = []
    for entity, attr in TIME_ATTRIBUTES.items():
        timed = msg.event_time_from_attribute(msg.distinct_messages(messages(spark, tables_dir, entity)), attr)
        parts.append(
            timed.select(
                F.lit(entity).alias("stream"), "publish_time",
                (F.unix_millis("publish_time") - F.unix_millis("event_time")).alias("delay_ms"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def message_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and publish hour: messages, missing times, late and early ones, worst delay."""
    delays = message_delays(spark, tables_dir)
    return delays.groupBy("stream", F.date_trunc("hour", "publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay_ms").isNull(), 1)).alias("missing_time"),
        F.count(F.when(F.col("delay_ms") > 60_000, 1)).alias("late"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("early"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def message_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail publish delays per stream and day (rank error below 0.1%)."""
    delays = message_delays(spark, tables_dir).where(F.col("delay_ms").isNotNull())
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], 10_000)
    return (
        delays.groupBy("stream", F.to_date("publish_time").alias("day"))
        .agg(q.alias("q"))
        .select(
            "stream", "day",
            F.col("q")[0].cast("double").alias("p50_ms"),
            F.col("q")[1].cast("double").alias("p95_ms"),
            F.col("q")[2].cast("double").alias("p99_ms"),
        )
    )


# --- lateness at arrival ------------------------------------------------------------------------


def timed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid entries with their 10-minute window and timing at arrival."""
    raw = messages(spark, tables_dir, "entry")
    ingested = toll_messages.entry_ingest(raw).where(F.col("error").isNull())
    checked = toll_messages.entry_rules(ingested).where(F.col("domain_error").isNull())
    win = tumbling_window(F.col("event_time"), STATS_WINDOW)
    return checked.select(
        "message_id", "event_time", "id", F.col("_entry_time").alias("entry_time"),
        "license_plate", F.col("_toll").alias("toll"), "publish_time",
        win.alias("window"),
        lateness.timing(lateness.arrival_watermark(F.col("publish_time")), win.end, STATS_LATENESS).alias("timing"),
    )


def booth_stats_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booth and 10-minute window: on-time figures and merged late corrections."""
    kept = timed_entries(spark, tables_dir).where(F.col("timing") != lateness.DROPPED)
    return kept.groupBy("id", "window", "timing").agg(*[e.alias(n) for n, e in stats.booth_stats_measures().items()]).select(
        stamp_before(F.col("window.end")).alias("created_at"), "id", "timing", "count", "total_toll",
        "first_entry_time", "last_entry_time",
    )


def corrected_booth_stats_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected totals per booth and 10-minute window over on-time and late entries."""
    kept = timed_entries(spark, tables_dir).where(F.col("timing") != lateness.DROPPED)
    return kept.groupBy("id", "window").agg(*[e.alias(n) for n, e in stats.booth_stats_measures().items()]).select(
        stamp_before(F.col("window.end")).alias("created_at"), "id", "count", "total_toll",
        "first_entry_time", "last_entry_time",
    )


def dropped_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: valid entries taken on time, taken late, or dropped."""
    return (
        timed_entries(spark, tables_dir)
        .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), F.col("timing").alias("status"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


# --- snapshot plus updates -----------------------------------------------------------------


def registrations_with_updates(
    spark: SparkSession, tables_dir: str, effective_date: date | str = "2026-03-03"
) -> DataFrame:
    """Yesterday's registry snapshot and the valid registration updates together."""
    day = date.fromisoformat(effective_date) if isinstance(effective_date, str) else effective_date
    snap = records.registration_snapshot(read_table(spark, tables_dir, "vehicle_registrations"), day - DAY)
    updates = toll_messages.registration_decode(messages(spark, tables_dir, "registration")).where(
        F.col("error").isNull()
    )
    return snapshot_with_updates(
        snap.select("event_time", "id", "license_plate", "expired"),
        updates.select("event_time", "id", "license_plate", "expired"),
    )


def snapshot_and_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry snapshot of the day before 2026-03-03 plus all valid updates."""
    return registrations_with_updates(spark, tables_dir, "2026-03-03")
