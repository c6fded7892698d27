"""Vehicles inside booths, copied plates and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.tables import read_table
from eventflow.toll import accounts, stays

STAYS_SQL = """
WITH RECURSIVE events AS (
  SELECT DISTINCT id, license_plate, entry_time AS t, 0 AS leaves FROM booth_entries
  UNION ALL SELECT DISTINCT id, license_plate, exit_time, 1 FROM booth_exits
), n AS (
  SELECT *, lead(t) OVER w AS next_t, lead(leaves) OVER w AS next_leaves
  FROM events WINDOW w AS (PARTITION BY id, license_plate ORDER BY t, leaves)
), stays AS (
  SELECT id, license_plate, t AS s, next_t AS e FROM n
  WHERE leaves = 0 AND next_leaves = 1 AND next_t > t AND next_t - t < INTERVAL 1 HOUR
)
"""

BOOTH_OCCUPANCY_SQL = STAYS_SQL + """
, parts AS (
  SELECT DISTINCT id, license_plate, h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, date_trunc('hour', s) AS h FROM stays UNION ALL SELECT *, date_trunc('hour', e) FROM stays)
  WHERE e > h
), levels AS (
  SELECT m.id, m.h, m.s, count(*) AS n
  FROM (SELECT DISTINCT id, h, s FROM parts) AS m JOIN parts AS p ON p.id = m.id AND p.h = m.h AND p.s <= m.s AND p.e > m.s
  GROUP BY ALL
), spent AS (SELECT id, h, sum(epoch_us(e) - epoch_us(s)) / 3600000000 AS average FROM parts GROUP BY ALL)
SELECT id AS toll_booth_id, h AS hour_start, max(n) AS peak_vehicles, first(s ORDER BY n DESC, s) AS peak_time,
       any_value(average) AS average_vehicles
FROM levels JOIN spent USING (id, h) GROUP BY id, h
"""

CLONED_PLATE_CASES_SQL = STAYS_SQL + """
SELECT license_plate, count(*) AS conflicts, count(DISTINCT id) AS booths, min(s) AS first_entry_time, max(s) AS last_entry_time
FROM stays AS a
WHERE EXISTS (FROM stays AS b WHERE b.license_plate = a.license_plate AND b.id <> a.id AND b.s < a.e AND b.e > a.s)
GROUP BY license_plate
"""

VEHICLE_ACCOUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM booth_entries),
links AS (
  SELECT DISTINCT a.license_plate AS a, b.license_plate AS b FROM e AS a JOIN e AS b ON a.tag = b.tag AND a.tag <> ''
), reached AS (
  SELECT DISTINCT license_plate AS a, license_plate AS b FROM e
  UNION SELECT r.a, l.b FROM reached AS r JOIN links AS l ON l.a = r.b
), owner AS (SELECT a AS license_plate, min(b) AS account FROM reached GROUP BY a)
SELECT account AS account_plate, list(DISTINCT license_plate ORDER BY license_plate) AS plates,
       count(DISTINCT nullif(tag, '')) AS tags, count(*) AS passages,
       coalesce(sum(toll) FILTER (toll > 0), 0) AS charges, coalesce(sum(toll) FILTER (toll < 0), 0) AS refunds
FROM e JOIN owner USING (license_plate) GROUP BY account
"""


def _stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.booth_stays(read_table(spark, tables_dir, "booth_entries"), read_table(spark, tables_dir, "booth_exits"))


def booth_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles inside each booth per hour: the peak, when it was first reached, and the average."""
    return stays.occupancy(_stays(spark, tables_dir))


def cloned_plate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License plates that were inside two booths at the same time."""
    return stays.plate_conflicts(_stays(spark, tables_dir))


def vehicle_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates joined into accounts by the tags read with them, with passages, charges and refunds."""
    return accounts.vehicle_accounts(read_table(spark, tables_dir, "booth_entries"))
