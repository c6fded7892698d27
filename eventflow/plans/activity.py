"""User sessions over the app activity stream.

The batch form groups each user's activities into 10-minute-gap sessions.
The streaming forms read activities in arrival order with the watermark at
each arrival (the greatest event time seen before it) and report what a
streaming session operator emits: on time only, late deltas, or totals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.sessions import activity_sessions, assign_sessions
from eventflow.schemas import ACTIVITY, ACTIVITY_ARRIVAL
from eventflow.session import work_dir
from eventflow.sources.tables import read_table, table_path
from eventflow.streaming.activity_sessions import read_early_results, read_sessions, start_early_results, start_sessions
from eventflow.streaming.sources import file_stream

GAP = timedelta(minutes=10)
LATENESS = timedelta(minutes=5)

USER_SESSIONS_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS s
  FROM activities WINDOW w AS (PARTITION BY "user" ORDER BY event_time)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY "user" ORDER BY event_time, s DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT "user", min(event_time) AS session_start, max(event_time) + INTERVAL 10 MINUTE AS session_end,
       list(activity ORDER BY event_time, activity) AS activities
FROM numbered GROUP BY "user", sid
"""

FUNNEL = ["open app", "show product", "add to cart", "checkout"]

CHECKOUT_FUNNEL_SQL = """
WITH flagged AS (
  SELECT *, lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 10 MINUTE AS starts
  FROM activities WINDOW w AS (PARTITION BY "user" ORDER BY event_time)
), a AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY "user" ORDER BY event_time) AS sid FROM flagged
), s1 AS (
  SELECT "user", sid, min(event_time) AS start, min(event_time) FILTER (activity = 'open app') AS t1 FROM a GROUP BY ALL
), s2 AS (
  SELECT s1.*, (SELECT min(event_time) FROM a WHERE a."user" = s1."user" AND a.sid = s1.sid
                AND activity = 'show product' AND event_time >= t1) AS t2 FROM s1
), s3 AS (
  SELECT s2.*, (SELECT min(event_time) FROM a WHERE a."user" = s2."user" AND a.sid = s2.sid
                AND activity = 'add to cart' AND event_time >= t2) AS t3 FROM s2
), s4 AS (
  SELECT s3.*, (SELECT min(event_time) FROM a WHERE a."user" = s3."user" AND a.sid = s3.sid
                AND activity = 'checkout' AND event_time >= t3) AS t4 FROM s3
)
SELECT CAST(start AS DATE) AS session_date, 1 AS step_number, 'open app' AS step, count(t1) AS sessions FROM s4 GROUP BY 1
UNION ALL SELECT CAST(start AS DATE), 2, 'show product', count(t2) FROM s4 GROUP BY 1
UNION ALL SELECT CAST(start AS DATE), 3, 'add to cart', count(t3) FROM s4 GROUP BY 1
UNION ALL SELECT CAST(start AS DATE), 4, 'checkout', count(t4) FROM s4 GROUP BY 1
"""


ACTIVITY_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT "user", CAST(event_time AS DATE) AS day FROM activities),
     cohorts AS (SELECT "user", min(day) AS cohort_date FROM days GROUP BY 1),
     sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM days JOIN cohorts USING ("user") JOIN sizes USING (cohort_date) GROUP BY 1, 2
"""


def activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activities")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10-minute-gap sessions with activities in event-time order."""
    return activity_sessions(activities(spark, tables_dir), GAP)


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that reach each step from opening the app to checkout, in this order."""
    tagged = assign_sessions(activities(spark, tables_dir), ["user"], "event_time", GAP)
    times = [F.collect_set(F.when(F.col("activity") == step, F.col("event_time"))).alias(f"times_{i}") for i, step in enumerate(FUNNEL)]
    sessions = tagged.groupBy("user", "session_start").agg(*times).withColumn("reached_0", F.array_min("times_0"))
    for i in range(1, len(FUNNEL)):
        # without the step before, no time passes the comparison
        sessions = sessions.withColumn(f"reached_{i}", F.array_min(F.expr(f"filter(times_{i}, t -> t >= reached_{i - 1})")))
    counts = sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        *[F.count(f"reached_{i}").alias(f"sessions_{i}") for i in range(len(FUNNEL))]
    )
    steps = [
        F.struct(F.lit(i + 1).alias("step_number"), F.lit(step).alias("step"), F.col(f"sessions_{i}").alias("sessions"))
        for i, step in enumerate(FUNNEL)
    ]
    return counts.select("session_date", F.inline(F.array(*steps)))


def activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active on each day after their first, by the day on which they first appeared.

    A user's days fit into one small set, so the rows are reduced to one per user before anything is joined.
    """
    users = activities(spark, tables_dir).groupBy("user").agg(F.collect_set(F.to_date("event_time")).alias("days"))
    first = F.array_min("days")
    active = users.select(first.alias("cohort_date"), F.explode(F.transform("days", lambda day: F.datediff(day, first))).alias("day_number"))
    counts = active.groupBy("cohort_date", "day_number").agg(F.count(F.lit(1)).alias("active_users"))
    # everybody is active on the first day
    sizes = counts.where("day_number = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort_date").select("cohort_date", "day_number", "cohort_users", "active_users")


def streamed_sessions(
    spark: SparkSession, source_path: str, root: str, lateness: timedelta, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sessions of an activity stream in its order of arrival, as far as it has come; running again on ``root`` goes on.

    One row for each session and timing, with its activities in ``items``.
    """
    stream = file_stream(spark, source_path, ACTIVITY, max_files_per_trigger)
    start_sessions(stream, root, GAP, lateness).awaitTermination()
    return read_sessions(spark, root, GAP, lateness)


def _streamed(spark: SparkSession, tables_dir: str, lateness: timedelta) -> DataFrame:
    return streamed_sessions(spark, table_path(tables_dir, "activities"), work_dir(spark, "activity-sessions"), lateness)


def _names(items: Column) -> Column:
    return F.transform(items, lambda i: i["activity"]).alias("activities")


def _whole(sessions: DataFrame) -> DataFrame:
    """One row for each session, over both timings."""
    return sessions.groupBy("user", "session_start", "session_end").agg(_names(F.array_sort(F.flatten(F.collect_list("items")))))


def sessions_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions emitted once when the watermark passes their end; expired rows dropped."""
    return _streamed(spark, tables_dir, timedelta(0)).select("user", "session_start", "session_end", _names(F.col("items")))


def sessions_late_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and late emissions per final session, each with only its new activities."""
    return _streamed(spark, tables_dir, LATENESS).select("user", "session_start", "session_end", "timing", _names(F.col("items")))


def sessions_late_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest emission of every final session: all its kept activities."""
    return _whole(_streamed(spark, tables_dir, LATENESS))


EARLY_LIMITS = {"gap": GAP, "lateness": timedelta(minutes=10), "delay": timedelta(minutes=1), "behind": timedelta(minutes=1)}


def early_results(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Results of the sessions of an arrival stream, as far as it has come; running again on ``root`` goes on."""
    stream = file_stream(spark, source_path, ACTIVITY_ARRIVAL, max_files_per_trigger)
    start_early_results(stream, root, **EARLY_LIMITS).awaitTermination()
    return read_early_results(spark, root, **EARLY_LIMITS)


def sessions_early_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's provisional results a minute after new activity, then those on time and late.

    Every result restates all activities of its session so far.  Activities count up to 10 minutes late.
    """
    return early_results(spark, table_path(tables_dir, "activity_arrivals"), work_dir(spark, "early-results"))
