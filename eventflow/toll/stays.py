"""Stays of vehicles inside booths: how full a booth is, and plates seen in two booths at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds; every stay is shorter
MINUTE = 60_000_000


def _hour(micros: Column) -> Column:
    return F.floor(micros / HOUR)


def booth_stays(entries: DataFrame, exits: DataFrame) -> DataFrame:
    """``id``, ``license_plate``, ``start`` and ``end`` (microseconds) of each stay at a booth.

    An entry begins a stay if the next event of its plate at the booth is a later exit within an hour.
    Repeated rows count once.  Events are sorted per hour, together with those of the hour after it.
    """
    key = ["id", "license_plate"]
    events = (
        entries.select(*key, F.unix_micros("entry_time").alias("time"), F.lit(False).alias("leaves"))
        .union(exits.select(*key, F.unix_micros("exit_time"), F.lit(True))).distinct()
        .withColumn("hour", F.explode(F.array(_hour(F.col("time")), _hour(F.col("time")) - 1)))
    )
    following = F.lead(F.struct("time", "leaves")).over(Window.partitionBy(*key, "hour").orderBy("time", "leaves"))
    return (
        events.withColumn("next", following)
        .where(~F.col("leaves") & (_hour(F.col("time")) == F.col("hour")) & F.col("next.leaves"))
        .where((F.col("next.time") > F.col("time")) & (F.col("next.time") < F.col("time") + HOUR))
        .select(*key, F.col("time").alias("start"), F.col("next.time").alias("end"))
    )


def in_hours(stays: DataFrame) -> DataFrame:
    """Each stay once for every ``hour`` in which it has a moment: one or two."""
    return stays.withColumn("hour", F.explode(F.sequence(_hour(F.col("start")), _hour(F.col("end") - 1))))


def occupancy(stays: DataFrame) -> DataFrame:
    """Per booth and hour: the most vehicles inside at once, when that was first so, and the average.

    Comings and goings are added up per minute first, so that a busy booth's hour is not one task.
    """
    parts = in_hours(stays).select(
        "id", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end")
    )
    changes = parts.select("id", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("spent")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("spent")),
    )).alias("at")).groupBy("id", "hour", "at.time").agg(F.sum("at.change").alias("change"), F.sum("at.spent").alias("spent"))
    minute = ["id", "hour", F.floor(F.col("time") / MINUTE).alias("minute")]
    level = F.sum("change").over(Window.partitionBy("id", "hour", "minute").orderBy("time"))
    minutes = (
        changes.select(*minute, "time", "change", "spent").withColumn("level", level)
        .groupBy("id", "hour", "minute").agg(
            F.max(F.struct("level", (-F.col("time")).alias("before"))).alias("top"), F.sum("change").alias("change"), F.sum("spent").alias("spent")
        )
    )
    earlier = Window.partitionBy("id", "hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    top = F.struct((F.col("top.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("level"), "top.before")
    return minutes.withColumn("top", top).groupBy("id", "hour").agg(F.max("top").alias("top"), F.sum("spent").alias("spent")).select(
        F.col("id").alias("toll_booth_id"), F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        F.col("top.level").alias("peak_vehicles"), F.timestamp_micros(-F.col("top.before")).alias("peak_time"),
        (F.col("spent") / HOUR).alias("average_vehicles"),
    )


def plate_conflicts(stays: DataFrame) -> DataFrame:
    """Per plate, its stays during which it was also inside another booth.

    Stays of a plate at one booth never overlap.  So any earlier stay that lasts beyond a stay's start, or
    any later one that begins before its end, is at another booth, and no pairs have to be formed.
    """
    by_start = Window.partitionBy("license_plate", "hour").orderBy("start", "id")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    meets = (F.coalesce(before, F.col("start")) > F.col("start")) | (F.coalesce(F.lead("start").over(by_start), F.col("end")) < F.col("end"))
    return (
        in_hours(stays).withColumn("meets", meets).where("meets").select("license_plate", "id", "start").distinct()
        .groupBy("license_plate").agg(
            F.count(F.lit(1)).alias("conflicts"), F.countDistinct("id").alias("booths"),
            F.timestamp_micros(F.min("start")).alias("first_entry_time"), F.timestamp_micros(F.max("start")).alias("last_entry_time"),
        )
    )
