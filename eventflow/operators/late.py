"""Tumbling windows with allowed lateness, judged by a watermark per row.

Given each row's watermark (for an arrival log, the greatest event time that
arrived before it), a row of the window ending at ``e`` is on time when the
watermark is before ``e``, late when it falls in ``[e, e + lateness)``, and
dropped after that.  Once every row is classed, on-time results, late deltas
(discarding) and corrected totals (accumulating) are plain aggregates, so
they are exact however the rows would have been cut into micro-batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.time import seconds

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def classify(watermark: Column, window_end: Column, lateness: timedelta | int = 0) -> Column:
    """'on_time', 'late' or 'dropped' for a row of the window ending at ``window_end``."""
    limit = window_end + F.expr(f"INTERVAL {seconds(lateness)} SECONDS")
    return (
        F.when(watermark.isNull() | (watermark < window_end), F.lit(ON_TIME))
        .when(watermark < limit, F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )
