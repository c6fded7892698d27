"""Vehicles on the move: journeys, travel times between booths, and registrations over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.sessions import assign_sessions
from eventflow.sources.tables import read_table
from eventflow.toll.messages import registration_decode

JOURNEY_GAP = timedelta(hours=1)

VEHICLE_JOURNEYS_SQL = """
WITH e AS (
  SELECT *, lag(entry_time) OVER w IS NULL OR entry_time - lag(entry_time) OVER w >= INTERVAL 1 HOUR AS starts
  FROM booth_entries WINDOW w AS (PARTITION BY license_plate ORDER BY entry_time, id)
), n AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY license_plate ORDER BY entry_time) AS journey FROM e
)
SELECT license_plate, min(entry_time) AS journey_start, max(entry_time) AS journey_end,
       list(id ORDER BY entry_time, id) AS booths, sum(toll) AS total_toll
FROM n GROUP BY license_plate, journey
"""

ROUTE_TRAVEL_TIMES_SQL = """
WITH e AS (
  SELECT id AS to_booth_id, lag(id) OVER w AS from_booth_id, lag(entry_time) OVER w AS left_at, entry_time
  FROM booth_entries WINDOW w AS (PARTITION BY license_plate ORDER BY entry_time, id)
), t AS (
  SELECT *, (epoch_ms(entry_time) - epoch_ms(left_at)) // 1000 AS s FROM e
  WHERE from_booth_id <> to_booth_id AND entry_time - left_at < INTERVAL 1 HOUR
)
SELECT from_booth_id, to_booth_id, CAST(left_at AS DATE) AS travel_date, count(*) AS trips,
       list(s ORDER BY s)[(count(*) + 1) // 2] AS median_seconds,
       list(s ORDER BY s)[(95 * count(*) + 99) // 100] AS p95_seconds
FROM t GROUP BY 1, 2, 3
"""

REGISTRATION_CHURN_SQL = """
WITH r AS (SELECT DISTINCT ON (id, partition_date) * FROM vehicle_registrations),
d AS (SELECT partition_date, lag(partition_date) OVER (ORDER BY partition_date) AS before
      FROM (SELECT DISTINCT partition_date FROM vehicle_registrations))
SELECT r.partition_date, r.license_plate, count(*) AS turned_expired
FROM r JOIN d USING (partition_date) JOIN r AS p ON p.id = r.id AND p.partition_date = d.before
WHERE r.expired <> 0 AND p.expired = 0 GROUP BY 1, 2
"""


def journey_passages(entries: DataFrame) -> DataFrame:
    """One row per plate and journey with its ``passages`` (time, booth) in order and the toll paid."""
    return (
        assign_sessions(entries, ["license_plate"], "entry_time", JOURNEY_GAP, start_col="journey_start")
        .groupBy("license_plate", "journey_start")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col("entry_time").alias("time"), F.col("id").alias("booth")))).alias("passages"),
            F.sum("toll").cast("decimal(38,9)").alias("total_toll"),
        )
    )


def vehicle_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of a vehicle less than an hour apart, as one journey with its booths and toll."""
    return journey_passages(read_table(spark, tables_dir, "booth_entries")).select(
        "license_plate", "journey_start", F.array_max("passages.time").alias("journey_end"),
        F.col("passages.booth").alias("booths"), "total_toll",
    )


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from one booth to the next per day, with exact median and 95th percentile of their seconds.

    Times are counted per second before they are ranked, so a busy route ranks at most an hour's seconds.
    """
    passages = F.col("passages")
    legs = F.transform(
        F.slice(passages, 2, F.size(passages)), lambda to, i: F.struct(F.get(passages, i).alias("start"), to.alias("end"))
    )
    route = ["from_booth_id", "to_booth_id", "travel_date"]
    trips = (
        journey_passages(read_table(spark, tables_dir, "booth_entries"))
        .select(F.explode(legs).alias("leg"))
        .where("leg.start.booth <> leg.end.booth")
        .select(
            F.col("leg.start.booth").alias("from_booth_id"), F.col("leg.end.booth").alias("to_booth_id"),
            F.to_date("leg.start.time").alias("travel_date"),
            F.expr("(unix_micros(leg.end.time) - unix_micros(leg.start.time)) div 1000000").alias("seconds"),
        )
        .groupBy(*route, "seconds").agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = trips.withColumn("up_to", F.sum("n").over(Window.partitionBy(*route).orderBy("seconds"))).withColumn(
        "trips", F.sum("n").over(Window.partitionBy(*route))
    )

    def least(percent: int):
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("trips"), F.col("seconds")))

    return ranked.groupBy(*route).agg(
        F.max("trips").alias("trips"), least(50).alias("median_seconds"), least(95).alias("p95_seconds")
    )


def registration_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates whose registration was valid in one registry snapshot and expired in the next."""
    registry = read_table(spark, tables_dir, "vehicle_registrations").dropDuplicates(["id", "partition_date"])
    days = registry.select("partition_date").distinct().withColumn(
        "day_before", F.lag("partition_date").over(Window.orderBy("partition_date"))
    )
    by_id = Window.partitionBy("id").orderBy("partition_date")
    return (
        registry.withColumns({
            "seen_before": F.lag("partition_date").over(by_id), "expired_before": F.lag("expired").over(by_id),
        })
        .where("expired <> 0 and expired_before = 0")
        .join(days, "partition_date").where("seen_before = day_before")
        .groupBy("partition_date", "license_plate").agg(F.count(F.lit(1)).alias("turned_expired"))
    )


def registration_periods(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Periods in which a registration's plate and status stayed the same.

    ``snapshots`` are registry rows, each true from the start of its day; ``updates`` are decoded valid
    messages.  Of several states of an id at one time the last update holds.
    """
    states = snapshots.select(
        "id", F.timestamp_seconds(F.unix_date("partition_date").cast("long") * 86400).alias("valid_from"),
        F.lit(None).cast("long").alias("message_id"), "license_plate", (F.col("expired") != 0).alias("expired"),
    ).unionByName(updates.select("id", F.col("registration_time").alias("valid_from"), "message_id", "license_plate", "expired"))
    # a null message id, that of a snapshot, is the smallest one
    last = states.groupBy("id", "valid_from").agg(F.max(F.struct("message_id", "license_plate", "expired")).alias("state"))
    by_id = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct("state.license_plate", "state.expired")
    return (
        last.select("id", "valid_from", state.alias("state"))
        .withColumn("before", F.lag("state").over(by_id))
        .where("before is null or before <> state")
        .select("id", "state.license_plate", "state.expired", "valid_from", F.lead("valid_from").over(by_id).alias("valid_to"))
    )


def registration_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of each registration from the daily snapshots and the valid updates."""
    updates = registration_decode(read_table(spark, tables_dir, "registration_messages")).where("error is null")
    return registration_periods(read_table(spark, tables_dir, "vehicle_registrations"), updates)


def expired_cases(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per plate, the passages at which it had registrations in force and all of them were expired."""
    moments = entries.select("license_plate", "entry_time").distinct()
    in_force = periods.select(F.col("license_plate").alias("plate"), "expired", "valid_from", "valid_to")
    expired = (
        moments.join(
            in_force,
            (F.col("license_plate") == F.col("plate")) & (F.col("valid_from") <= F.col("entry_time"))
            & (F.col("valid_to").isNull() | (F.col("entry_time") < F.col("valid_to"))),
        )
        .groupBy("license_plate", "entry_time").agg(F.bool_and("expired").alias("all_expired"))
        .where("all_expired")
    )
    return entries.join(expired, ["license_plate", "entry_time"], "left_semi").groupBy("license_plate").agg(
        F.count(F.lit(1)).alias("passages"), F.countDistinct("id").alias("booths"),
        F.sum("toll").cast("decimal(38,9)").alias("total_toll"),
        F.min("entry_time").alias("first_entry_time"), F.max("entry_time").alias("last_entry_time"),
    )


def expired_vehicle_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that passed booths while every registration in force for their plate was expired."""
    return expired_cases(read_table(spark, tables_dir, "booth_entries"), registration_history(spark, tables_dir))
