"""Detector health queries over the daily lane reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import audits, flows, geo, health
from roadflow.session import broadcast_if_small
from roadflow.sources import tables

MATRIX_YEAR = 2024

_DAILY_SQL = """
WITH d AS (SELECT station_id, report_date, count(*) AS n_lanes, count(*) FILTER (WHERE status = 0) AS n_good,
                  count(*) FILTER (WHERE status = 0) / count(*) AS health
           FROM lane_health GROUP BY station_id, report_date)
"""


def daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Share of good lanes per station and report day."""
    return health.daily_health(tables.lane_health(spark, folder)).select("station_id", "report_date", "health")


DAILY_HEALTH_SQL = _DAILY_SQL + "SELECT station_id, report_date, health FROM d"


def health_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Station by day health for 2024 (366 values) with the yearly average."""
    return health.health_matrix(tables.lane_health(spark, folder), MATRIX_YEAR)


HEALTH_MATRIX_SQL = _DAILY_SQL + """,
y AS (SELECT * FROM d WHERE year(report_date) = 2024),
s AS (SELECT DISTINCT station_id FROM y),
grid AS (SELECT s.station_id, i, y.health FROM s CROSS JOIN range(366) t(i)
         LEFT JOIN y ON y.station_id = s.station_id AND y.report_date = DATE '2024-01-01' + CAST(i AS INTEGER))
SELECT g.station_id, list(g.health ORDER BY g.i) AS days, (SELECT avg(health) FROM y WHERE y.station_id = g.station_id)
       AS year_avg FROM grid g GROUP BY g.station_id
"""


def health_series(spark: SparkSession, folder: str) -> DataFrame:
    """Date-ordered daily health per station and year."""
    return health.health_series(tables.lane_health(spark, folder))


HEALTH_SERIES_SQL = _DAILY_SQL + """
SELECT station_id, CAST(year(report_date) AS INTEGER) AS year,
       list({'report_date': report_date, 'health': health} ORDER BY report_date) AS points
FROM d GROUP BY ALL
"""


def fault_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lane-days and stations per fault code and day, with labels."""
    codes = broadcast_if_small(tables.health_codes(spark, folder), 10_000)
    return health.fault_code_counts(tables.lane_health(spark, folder), codes)


FAULT_CODE_COUNTS_SQL = """
SELECT h.report_date, h.status, c.label, count(*) AS n_lanes, count(DISTINCT h.station_id) AS n_stations
FROM lane_health h LEFT JOIN health_codes c ON c.code = h.status GROUP BY ALL
"""


def station_health_fault_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: reported days, fault days and the most frequent fault code."""
    codes = broadcast_if_small(tables.health_codes(spark, folder), 10_000)
    return health.station_fault_days(tables.lane_health(spark, folder), codes)


STATION_HEALTH_FAULT_DAYS_SQL = """
WITH base AS (SELECT station_id, count(DISTINCT report_date) AS n_days,
                     count(DISTINCT report_date) FILTER (WHERE status BETWEEN 1 AND 9) AS n_fault_days
              FROM lane_health GROUP BY station_id),
codes AS (SELECT station_id, status, count(*) AS n FROM lane_health WHERE status BETWEEN 1 AND 9 GROUP BY ALL),
top AS (SELECT station_id, arg_max(status, (n, -status)) AS top_code FROM codes GROUP BY station_id)
SELECT b.station_id, b.n_days, b.n_fault_days, CAST(t.top_code AS INTEGER) AS top_code, c.label AS top_label
FROM base b LEFT JOIN top t USING (station_id) LEFT JOIN health_codes c ON c.code = t.top_code
"""


def health_vs_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lane health next to reading completeness, per station-day."""
    return health.health_vs_completeness(tables.lane_health(spark, folder), tables.readings(spark, folder))


HEALTH_VS_COMPLETENESS_SQL = _DAILY_SQL + """,
c AS (SELECT station_id, CAST(ts AS DATE) AS day,
             count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) / 288.0 AS completeness
      FROM detector_readings GROUP BY ALL)
SELECT coalesce(d.station_id, c.station_id) AS station_id, coalesce(d.report_date, c.day) AS day,
       d.health, c.completeness
FROM d FULL OUTER JOIN c ON c.station_id = d.station_id AND c.day = d.report_date
"""


def area_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily lane health of the stations inside each study area."""
    members = geo.area_members(tables.snapshots(spark, folder), tables.study_areas(spark, folder))
    return health.area_daily_health(tables.lane_health(spark, folder), members)


AREA_DAILY_HEALTH_SQL = _DAILY_SQL + """,
edges AS (
  SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i) WHERE i <= len(ring)),
pts AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
tests AS (
  SELECT e.area_id, p.station_id, p.latitude, p.longitude,
         sum(CASE WHEN ((y1 > latitude) <> (y2 > latitude))
                   AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) = 0
                 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts p, edges e GROUP BY ALL),
m AS (SELECT DISTINCT area_id, station_id FROM tests WHERE crossings % 2 = 1 AND NOT on_edge)
SELECT m.area_id, d.report_date, count(*) AS n_stations, avg(d.health) AS mean_health
FROM d JOIN m USING (station_id) GROUP BY ALL
"""


def health_fault_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive fault days per lane detector, for the maintenance queue."""
    return health.fault_streaks(tables.lane_health(spark, folder))


HEALTH_FAULT_STREAKS_SQL = """
WITH days AS (SELECT station_id, detector_id, report_date, min(lane) AS lane,
                     list_distinct(list(status)) AS codes
              FROM lane_health WHERE status BETWEEN 1 AND 9
              GROUP BY station_id, detector_id, report_date),
g AS (SELECT *, date_diff('day', DATE '1970-01-01', report_date)
                - row_number() OVER (PARTITION BY station_id, detector_id ORDER BY report_date) AS island
      FROM days)
SELECT station_id, detector_id, min(lane) AS lane, min(report_date) AS start_date,
       max(report_date) AS end_date, count(*) AS n_days,
       list_sort(list_distinct(flatten(list(codes)))) AS codes
FROM g GROUP BY station_id, detector_id, island
"""


def station_coverage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and week: reading days, complete days, health days, mean health and fault days."""
    return audits.coverage_calendar(tables.readings(spark, folder), tables.lane_health(spark, folder))


STATION_COVERAGE_CALENDAR_SQL = """
WITH rd AS (SELECT station_id, CAST(ts AS DATE) AS day,
                   count(DISTINCT hour(ts)) FILTER (WHERE total_flow IS NOT NULL) = 24 AS complete
            FROM detector_readings GROUP BY ALL),
hd AS (SELECT station_id, report_date AS day, count(*) FILTER (WHERE status = 0) / count(*) AS health,
              count(*) FILTER (WHERE status BETWEEN 1 AND 9) > 0 AS fault
       FROM lane_health GROUP BY ALL),
d AS (SELECT coalesce(rd.station_id, hd.station_id) AS station_id, coalesce(rd.day, hd.day) AS day,
             complete, health, fault
      FROM rd FULL JOIN hd ON rd.station_id = hd.station_id AND rd.day = hd.day)
SELECT station_id, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start,
       count(complete) AS n_reading_days, count(*) FILTER (WHERE complete) AS n_complete_days,
       count(health) AS n_health_days, avg(health) AS mean_health, count(*) FILTER (WHERE fault) AS n_fault_days
FROM d GROUP BY ALL
"""


def station_incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month, flow-drop hours with and without a detector fault on their date."""
    drops = flows.flow_drops(tables.readings(spark, folder), min_readings=1)
    return health.incident_summary(drops, health.fault_streaks(tables.lane_health(spark, folder)))


STATION_INCIDENT_SUMMARY_SQL = """
WITH h AS (SELECT station_id, date_trunc('hour', ts) AS hour_start, avg(total_flow) AS flow
           FROM detector_readings WHERE total_flow IS NOT NULL GROUP BY ALL),
o AS (SELECT a.station_id, a.hour_start, a.flow, avg(b.flow) AS expected
      FROM h a JOIN h b ON a.station_id = b.station_id AND dayofweek(a.hour_start) = dayofweek(b.hour_start)
                       AND hour(a.hour_start) = hour(b.hour_start) AND a.hour_start <> b.hour_start
      GROUP BY ALL HAVING count(*) >= 4),
d AS (SELECT station_id, CAST(hour_start AS DATE) AS day, count(*) AS n FROM o
      WHERE expected >= 20 AND flow < expected / 2 GROUP BY ALL),
f AS (SELECT DISTINCT station_id, detector_id, report_date FROM lane_health WHERE status BETWEEN 1 AND 9),
g AS (SELECT *, report_date - CAST(row_number() OVER (PARTITION BY station_id, detector_id ORDER BY report_date)
                                   AS INTEGER) AS island FROM f),
s AS (SELECT station_id, detector_id, min(report_date) AS a, max(report_date) AS b, count(*) AS days
      FROM g GROUP BY station_id, detector_id, island),
m AS (SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(n) AS n_drops,
             coalesce(sum(n) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.station_id = d.station_id
                                                   AND d.day BETWEEN s.a AND s.b)), 0) AS n_fault_drops
      FROM d GROUP BY ALL),
k AS (SELECT station_id, month, count(*) AS n_streaks, max(days) AS longest FROM (
        SELECT DISTINCT s.*, CAST(date_trunc('month', d.day) AS DATE) AS month
        FROM d JOIN s ON s.station_id = d.station_id AND d.day BETWEEN s.a AND s.b) GROUP BY ALL)
SELECT station_id, month, CAST(n_drops AS BIGINT) AS n_drops, CAST(n_fault_drops AS BIGINT) AS n_fault_drops,
       CAST(n_drops - n_fault_drops AS BIGINT) AS n_incident_drops, coalesce(n_streaks, 0) AS n_streaks,
       coalesce(longest, 0) AS longest_streak
FROM m LEFT JOIN k USING (station_id, month)
"""


def lane_fault_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lane status reports beside the flow the lane recorded that day, with contradictions marked."""
    return health.lane_fault_audit(tables.lane_health(spark, folder), tables.readings(spark, folder))


LANE_FAULT_AUDIT_SQL = """
WITH h AS (SELECT DISTINCT detector_id, report_date, station_id, lane, status FROM lane_health),
n AS (SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS n FROM detector_readings GROUP BY ALL),
u AS (SELECT station_id, CAST(ts AS DATE) AS day, unnest(lane_flow) AS flow,
             generate_subscripts(lane_flow, 1) AS lane FROM detector_readings),
l AS (SELECT station_id, day, lane, CAST(sum(flow) AS BIGINT) AS flow FROM u GROUP BY ALL)
SELECT h.*, coalesce(n.n, 0) AS n_readings, l.flow AS lane_flow,
       coalesce((status BETWEEN 1 AND 9 AND coalesce(l.flow, 0) > 0)
                OR (status = 0 AND coalesce(n.n, 0) > 0 AND coalesce(l.flow, 0) = 0), false) AS mismatch
FROM h LEFT JOIN n ON n.station_id = h.station_id AND n.day = h.report_date
LEFT JOIN l ON l.station_id = h.station_id AND l.day = h.report_date AND l.lane = h.lane
"""
