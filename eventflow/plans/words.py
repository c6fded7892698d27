"""Word counts per one-minute event-time window over timed text lines.

Tokens are runs of non-separator characters; case, punctuation and Unicode
form are kept.  The streaming variants read the lines in arrival order and
judge each row against the greatest event time that arrived before it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.text import tokens
from eventflow.functions.time import stamp_before, tumbling_window
from eventflow.operators import late
from eventflow.operators.arrival import with_arrival_order
from eventflow.schemas import TEXT_LINE
from eventflow.session import work_dir
from eventflow.sources.tables import read_table, table_path
from eventflow.streaming.carry import MicroBatch, arrival_watermark
from eventflow.streaming.sources import file_stream
from eventflow.streaming.window_totals import SOURCE, Totals, read_window_totals, start_window_totals

WINDOW = timedelta(minutes=1)
LATENESS = timedelta(seconds=30)

# Tokens of a line: strip trailing separators, then split at runs of them; an
# empty line gives one empty token and a line of separators none.
_WORDS_CTE = r"""
WITH w AS (
  SELECT event_time,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+')
                END) AS word
  FROM text_lines
)
"""

WORD_COUNT_SQL = _WORDS_CTE + """
SELECT time_bucket(INTERVAL '1 minute', event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL '1 minute' - INTERVAL '1 millisecond' AS created_at,
       word, count(*) AS count
FROM w GROUP BY 1, 2
"""

RESULT_TIMESTAMP_SQL = _WORDS_CTE + """
SELECT word, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS count,
       time_bucket(INTERVAL '1 minute', event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL '1 minute' - INTERVAL '1 millisecond' AS end_stamp,
       min(event_time) AS earliest_stamp, max(event_time) AS latest_stamp
FROM w GROUP BY 1, 2
"""


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def words(df: DataFrame) -> DataFrame:
    """One row per token occurrence, with the line's other columns."""
    return df.select("*", F.explode(tokens(F.col("line"))).alias("word")).drop("line")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per one-minute window."""
    w = words(lines(spark, tables_dir))
    return (
        w.groupBy(tumbling_window(F.col("event_time"), WINDOW).alias("window"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(stamp_before(F.col("window.end")).alias("created_at"), "word", "count")
    )


def result_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts stamped at the window end, and at the earliest and latest input."""
    w = words(lines(spark, tables_dir))
    return (
        w.groupBy(tumbling_window(F.col("event_time"), WINDOW).alias("window"), "word")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("event_time").alias("earliest_stamp"),
            F.max("event_time").alias("latest_stamp"),
        )
        .select(
            "word", F.col("window.start").alias("window_start"), "count",
            stamp_before(F.col("window.end")).alias("end_stamp"), "earliest_stamp", "latest_stamp",
        )
    )


def streamed_totals(lateness: timedelta) -> Totals:
    return Totals({"word": T.StringType()}, {"count": (T.LongType(), "sum")}, lateness)


def counted_words(lateness: timedelta):
    """A micro-batch's counts per word, window and timing against the watermark at each line's arrival."""
    def count(batch: MicroBatch) -> DataFrame:
        win = tumbling_window(F.col("event_time"), WINDOW)
        timed = arrival_watermark(batch).select(
            "line", win.end.alias("window_end"), late.classify(F.col("watermark"), win.end, lateness).alias("timing")
        )
        return words(timed.where(F.col("timing") != late.DROPPED)).groupBy("word", "window_end", "timing").count()

    return count


def stream_word_counts(
    spark: SparkSession, source_path: str, root: str, lateness: timedelta, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Count the lines of a stream in their order of arrival, as far as it has come; running again on ``root`` goes on."""
    stream = with_arrival_order(file_stream(spark, source_path, TEXT_LINE, max_files_per_trigger)).withColumns(
        {"source": F.lit(SOURCE), "clock_us": F.unix_micros("event_time")}
    )
    start_window_totals(stream, root, streamed_totals(lateness), counted_words(lateness)).awaitTermination()
    return read_window_totals(spark, root, streamed_totals(lateness), ended=True)


def _streamed(spark: SparkSession, tables_dir: str, lateness: timedelta) -> dict[str, DataFrame]:
    return stream_word_counts(spark, table_path(tables_dir, "text_lines"), work_dir(spark, "word-counts"), lateness)


def tumbling_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window counted once, from the rows that arrived before the watermark passed it."""
    return _streamed(spark, tables_dir, timedelta(0))["results"].select("created_at", "word", "count")


def tumbling_late_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time counts, then counts over only the late rows (30 seconds of lateness)."""
    return _streamed(spark, tables_dir, LATENESS)["results"].select("created_at", "word", "timing", "count")


def tumbling_late_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected running totals per word and window, with the on-time part."""
    return _streamed(spark, tables_dir, LATENESS)["totals"].select("created_at", "word", "count", "on_time_count")
