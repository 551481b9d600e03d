"""Queries over the detector readings: selections, series, rollups, audits and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.time import in_time_period as period_test
from roadflow.functions.time import minute_of_day
from roadflow.operators import audits, distributions, flows, geo, rollup, series
from roadflow.sources import tables

HOT_STATION = 400456
STUDY_START, STUDY_END = "2024-03-04", "2024-04-26"
WORKDAYS = [1, 2, 3, 4, 5]

# Readings with NaN speed as NULL, shared by the reference SQL below.
_READINGS_SQL = """
WITH r AS (SELECT * REPLACE (CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed)
           FROM detector_readings)
"""

_FIELDS = ("station_id, ts, district, fwy, dir, lane_type, length, samples, observed, total_flow, "
           "avg_occ, avg_speed")


def station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the hot station plus the three smallest other station ids."""
    r = tables.readings(spark, folder)
    others = (r.select("station_id").where(F.col("station_id") != HOT_STATION).distinct()
              .orderBy("station_id").limit(3))
    ids = others.unionByName(spark.range(1).select(F.lit(HOT_STATION).cast("bigint").alias("station_id")))
    return series.station_series(r, F.broadcast(ids))


STATION_SERIES_SQL = _READINGS_SQL + f"""
SELECT {_FIELDS} FROM r
WHERE station_id = 400456 OR station_id IN (
  SELECT DISTINCT station_id FROM detector_readings WHERE station_id <> 400456 ORDER BY station_id LIMIT 3)
"""


def readings_on_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from 2024-03-10 to 2024-04-20 on Monday to Friday."""
    r = series.readings_on_dates(tables.readings(spark, folder), "2024-03-10", "2024-04-20", WORKDAYS)
    return r.select("station_id", "ts", "total_flow", "avg_speed", "observed")


READINGS_ON_DATES_SQL = _READINGS_SQL + """
SELECT station_id, ts, total_flow, avg_speed, observed FROM r
WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-10' AND DATE '2024-04-20' AND dayofweek(ts) BETWEEN 1 AND 5
"""


def target_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of stations strictly inside study area 1 in any snapshot."""
    members = geo.area_members(tables.snapshots(spark, folder), tables.area(spark, folder, 1))
    return series.target_readings(tables.readings(spark, folder), members) \
        .select("station_id", "ts", "total_flow", "avg_speed", "samples")


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station first day, last day, row count and length spread."""
    return series.station_summary(tables.readings(spark, folder))


STATION_SUMMARY_SQL = """
SELECT station_id, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       count(*) AS total_observations, round_even(stddev_pop(length), 2) AS length_std
FROM detector_readings GROUP BY station_id
"""


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings on a full 5-minute grid over each station's active days."""
    return series.fill_gaps(tables.readings(spark, folder))


FILL_GAPS_SQL = _READINGS_SQL + """,
span AS (SELECT station_id, min(CAST(ts AS DATE)) AS a, max(CAST(ts AS DATE)) AS b FROM r GROUP BY station_id),
grid AS (SELECT station_id, g.ts FROM span,
         LATERAL (SELECT unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP) + INTERVAL 1 DAY
                                                - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS ts) g)
SELECT g.station_id, g.ts, r.total_flow, r.avg_speed, r.samples, r.observed
FROM grid g LEFT JOIN r ON r.station_id = g.station_id AND r.ts = g.ts
"""


def study_readings(spark: SparkSession, folder: str) -> DataFrame:
    return series.readings_on_dates(tables.readings(spark, folder), STUDY_START, STUDY_END, WORKDAYS)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average hourly flow per station over Monday-Friday dates of the study period."""
    return series.hourly_profile(study_readings(spark, folder))


_HOURLY_SUMS_SQL = """
WITH h AS (SELECT station_id, CAST(ts AS DATE) AS day, hour(ts) AS hour, sum(total_flow) AS flow_sum
           FROM detector_readings
           WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-04-26'
             AND dayofweek(ts) BETWEEN 1 AND 5
           GROUP BY ALL),
p AS (SELECT station_id, CAST(hour AS INTEGER) AS hour, avg(flow_sum) AS avg_flow, count(*) AS n_days
      FROM h WHERE flow_sum IS NOT NULL GROUP BY station_id, hour)
"""

HOURLY_PROFILE_SQL = _HOURLY_SUMS_SQL + "SELECT * FROM p"


def peak_hour_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's busiest weekday hour from its average hourly profile."""
    return series.peak_hours(series.hourly_profile(study_readings(spark, folder)))


PEAK_HOUR_PER_STATION_SQL = _HOURLY_SUMS_SQL + """
SELECT station_id, CAST(arg_max(hour, (avg_flow, -hour)) AS INTEGER) AS peak_hour,
       max(avg_flow) AS peak_flow, count(*) AS n_hours
FROM p GROUP BY station_id
"""


def day_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and complete weekday: 24 hourly flow sums, raw and z-scored."""
    return series.day_vectors(study_readings(spark, folder))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Total flow as a time-ordered series per station and day."""
    return series.daily_series(tables.readings(spark, folder), "total_flow")


def rollup_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-minute rollup of every station on the full bucket grid of the readings span."""
    return rollup.dense_rollup(tables.readings(spark, folder), 15, "2024-03-03 00:00:00", "2024-04-27 23:45:00")


_HARMONIC_SQL = """
CASE WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0
     WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) = 0 THEN NULL
     ELSE sum(total_flow) / sum(CASE WHEN total_flow > 0 AND avg_speed > 0 THEN total_flow / avg_speed END) END
"""

ROLLUP_DENSE_SQL = _READINGS_SQL + f""",
agg AS (SELECT station_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS bucket_start,
               count(*) AS n_rows, sum(samples) AS samples, sum(total_flow) AS total_flow,
               {_HARMONIC_SQL} AS avg_speed
        FROM r GROUP BY ALL),
grid AS (SELECT s.station_id, unnest(generate_series(TIMESTAMP '2024-03-03 00:00:00',
                TIMESTAMP '2024-04-27 23:45:00', INTERVAL 15 MINUTE)) AS bucket_start
         FROM (SELECT DISTINCT station_id FROM r) s)
SELECT g.station_id, g.bucket_start, coalesce(a.n_rows, 0) AS n_rows, a.samples, a.total_flow, a.avg_speed
FROM grid g LEFT JOIN agg a USING (station_id, bucket_start)
"""


def rollup_paired_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup whose harmonic mean uses only readings with both flow and speed."""
    return rollup.rollup(tables.readings(spark, folder), 60, paired=True, with_attributes=False) \
        .select("station_id", "bucket_start", "total_flow", "avg_speed")


ROLLUP_PAIRED_SPEED_SQL = _READINGS_SQL + """
SELECT station_id, date_trunc('hour', ts) AS bucket_start, sum(total_flow) AS total_flow,
       CASE WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) > 0
              THEN sum(total_flow) FILTER (WHERE total_flow > 0 AND avg_speed > 0)
                   / sum(total_flow / avg_speed) FILTER (WHERE total_flow > 0 AND avg_speed > 0)
            WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0 END AS avg_speed
FROM r GROUP BY ALL
"""


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rollup per station from a Sunday origin (2024-03-03)."""
    return rollup.rollup(tables.readings(spark, folder), 7 * 24 * 60, origin="2024-03-03 00:00:00",
                         with_attributes=False) \
        .select("station_id", "bucket_start", "n_rows", "samples", "total_flow", "avg_speed")


WEEKLY_ROLLUP_SQL = _READINGS_SQL + f"""
SELECT station_id, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '2024-03-03') AS bucket_start,
       count(*) AS n_rows, sum(samples) AS samples, sum(total_flow) AS total_flow, {_HARMONIC_SQL} AS avg_speed
FROM r GROUP BY ALL
"""


def in_time_period(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose slot lies between 23:00 and 01:00, wrapping past midnight."""
    r = tables.readings(spark, folder).withColumn("minute_of_day", minute_of_day("ts"))
    return r.where(period_test("minute_of_day", "23:00", "01:00")) \
        .select("station_id", "ts", "minute_of_day", "total_flow")


IN_TIME_PERIOD_SQL = """
WITH m AS (SELECT station_id, ts, CAST((hour(ts) * 60 + minute(ts)) // 5 * 5 AS INTEGER) AS minute_of_day,
                  total_flow FROM detector_readings)
SELECT * FROM m WHERE minute_of_day >= 1380 OR minute_of_day <= 60
"""


def metric_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and speed values of Saturday and Sunday readings, tagged with weekday and slot."""
    return distributions.metric_by_weekday(tables.readings(spark, folder), "both", [0, 6])


METRIC_BY_WEEKDAY_SQL = _READINGS_SQL + """,
k AS (SELECT station_id, ts, CAST(dayofweek(ts) AS INTEGER) AS weekday,
             CAST((hour(ts) * 60 + minute(ts)) // 5 * 5 AS INTEGER) AS minute_of_day, total_flow, avg_speed
      FROM r WHERE dayofweek(ts) IN (0, 6))
SELECT station_id, ts, weekday, minute_of_day, 'count' AS metric, CAST(total_flow AS DOUBLE) AS value FROM k
UNION ALL
SELECT station_id, ts, weekday, minute_of_day, 'speed' AS metric, avg_speed AS value FROM k
"""


def daily_observed_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean observed share per station and day."""
    return audits.daily_observed_means(tables.readings(spark, folder))


DAILY_OBSERVED_MEANS_SQL = """
SELECT station_id, CAST(ts AS DATE) AS day, avg(observed) AS mean_observed, count(*) AS n_rows,
       count(*) FILTER (WHERE observed IS NULL) AS n_null
FROM detector_readings GROUP BY ALL
"""


def late_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows that belong to earlier dates and how late they are."""
    return audits.late_rows_audit(tables.readings(spark, folder))


LATE_ROWS_AUDIT_SQL = """
WITH f AS (SELECT *, CAST(strptime(regexp_extract(source_file, '(\\d{4}_\\d{2}_\\d{2})', 1), '%Y_%m_%d') AS DATE)
                  AS file_date FROM detector_readings)
SELECT source_file, file_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(ts AS DATE) < file_date) AS n_late,
       CAST(coalesce(max(date_diff('day', CAST(ts AS DATE), file_date))
                     FILTER (WHERE CAST(ts AS DATE) < file_date), 0) AS INTEGER) AS max_days_late,
       count(DISTINCT station_id) FILTER (WHERE CAST(ts AS DATE) < file_date) AS n_late_stations
FROM f GROUP BY source_file, file_date
"""


def duplicate_readings_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and conflicting readings per station."""
    return audits.duplicate_readings_audit(tables.table(spark, folder, "detector_readings"))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th speed percentiles per station."""
    return audits.approx_speed_percentiles(tables.readings(spark, folder))


def approx_daily_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting stations per day and freeway."""
    return audits.approx_daily_active_stations(tables.readings(spark, folder))


def link_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flow per road-network link."""
    return flows.link_daily_flow(tables.readings(spark, folder), tables.link_map(spark, folder))


LINK_DAILY_FLOW_SQL = """
SELECT l.link_id, CAST(r.ts AS DATE) AS day, sum(r.total_flow) AS total_flow,
       count(DISTINCT r.station_id) AS n_stations, count(*) AS n_rows
FROM detector_readings r JOIN link_map l USING (station_id) GROUP BY ALL
"""


def corridor_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flow and station coverage per freeway and direction."""
    return flows.corridor_daily_flow(tables.readings(spark, folder))


CORRIDOR_DAILY_FLOW_SQL = """
SELECT fwy, dir, CAST(ts AS DATE) AS day, sum(total_flow) AS total_flow, count(DISTINCT station_id) AS n_stations,
       sum(total_flow) FILTER (WHERE lane_type = 'ML') AS mainline_flow
FROM detector_readings GROUP BY ALL
"""


TARGET_READINGS_SQL = """
WITH edges AS (
  SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i)
  WHERE i <= len(ring) AND area_id = 1),
pts AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
tests AS (
  SELECT p.station_id, p.latitude, p.longitude,
         sum(CASE WHEN ((y1 > latitude) <> (y2 > latitude))
                   AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) = 0
                 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts p, edges e GROUP BY ALL),
targets AS (SELECT DISTINCT station_id FROM tests WHERE crossings % 2 = 1 AND NOT on_edge)
SELECT station_id, ts, total_flow, CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed, samples
FROM detector_readings WHERE station_id IN (SELECT station_id FROM targets)
"""

DAY_VECTORS_SQL = """
WITH h AS (SELECT station_id, CAST(ts AS DATE) AS day, hour(ts) AS hour, CAST(sum(total_flow) AS DOUBLE) AS s
           FROM detector_readings
           WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-04-26' AND dayofweek(ts) BETWEEN 1 AND 5
           GROUP BY ALL),
d AS (SELECT station_id, day, list(s ORDER BY hour) AS raw, avg(s) AS m, stddev_pop(s) AS sd
      FROM h GROUP BY station_id, day HAVING count(s) = 24)
SELECT station_id, day, raw,
       list_transform(raw, lambda x: CASE WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END) AS z FROM d
"""

DAILY_SERIES_SQL = """
SELECT station_id, CAST(ts AS DATE) AS day,
       list({'ts': ts, 'value': total_flow} ORDER BY ts, total_flow NULLS FIRST) AS points
FROM detector_readings GROUP BY ALL
"""

DUPLICATE_READINGS_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM detector_readings GROUP BY ALL),
t AS (SELECT station_id, ts, count(*) AS variants, sum(c - 1) AS repeats FROM d GROUP BY station_id, ts),
s AS (SELECT station_id, CAST(sum(repeats) AS BIGINT) AS n_exact_repeats,
             count(*) FILTER (WHERE variants >= 2) AS n_conflicting_ts FROM t GROUP BY station_id)
SELECT * FROM s WHERE n_exact_repeats > 0 OR n_conflicting_ts > 0
"""


def incident_flow_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Station-hours with flow far below the station's own profile for that hour of the week."""
    return flows.flow_drops(tables.readings(spark, folder))


INCIDENT_FLOW_DROPS_SQL = """
WITH h AS (SELECT station_id, date_trunc('hour', ts) AS hour_start, avg(total_flow) AS flow_rate
           FROM detector_readings WHERE total_flow IS NOT NULL
           GROUP BY ALL HAVING count(*) >= 6),
p AS (SELECT *, CAST(dayofweek(hour_start) * 24 + hour(hour_start) AS INTEGER) AS hour_of_week FROM h),
s AS (SELECT *, (sum(flow_rate) OVER w - flow_rate) / (count(*) OVER w - 1) AS expected_rate,
             count(*) OVER w - 1 AS n_weeks
      FROM p WINDOW w AS (PARTITION BY station_id, hour_of_week))
SELECT station_id, hour_start, hour_of_week, flow_rate, expected_rate, n_weeks, flow_rate / expected_rate AS ratio
FROM s WHERE n_weeks >= 4 AND expected_rate >= 20 AND flow_rate < expected_rate * 0.5
"""


def corridor_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mainline travel time, covered miles and space-mean speed per freeway and direction."""
    return flows.corridor_travel_time(tables.readings(spark, folder))


CORRIDOR_TRAVEL_TIME_SQL = _READINGS_SQL + """,
s AS (SELECT fwy, dir, station_id, date_trunc('hour', ts) AS hour_start,
             min(length) FILTER (WHERE length > 0 AND NOT isnan(length)) AS length,
             sum(total_flow) FILTER (WHERE total_flow > 0 AND avg_speed > 0) AS num,
             sum(total_flow / avg_speed) FILTER (WHERE total_flow > 0 AND avg_speed > 0) AS den
      FROM r WHERE lane_type = 'ML' GROUP BY ALL),
t AS (SELECT *, length * den / num * 60 AS minutes FROM s WHERE length IS NOT NULL AND den IS NOT NULL)
SELECT fwy, dir, hour_start, count(*) AS n_stations, sum(length) AS covered_miles, sum(minutes) AS travel_minutes,
       sum(length) / (sum(minutes) / 60) AS space_mean_speed
FROM t GROUP BY ALL
"""


def freeway_daily_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mainline vehicle miles, vehicle hours and hours lost to slow traffic per freeway, direction and day."""
    return flows.freeway_daily_delay(tables.readings(spark, folder))


FREEWAY_DAILY_DELAY_SQL = _READINGS_SQL + """,
m AS (SELECT fwy, dir, CAST(ts AS DATE) AS day, total_flow * length AS miles, avg_speed,
             coalesce(length IS NOT NULL AND NOT isnan(length) AND total_flow IS NOT NULL AND avg_speed > 0, false) AS ok
      FROM r WHERE lane_type = 'ML')
SELECT fwy, dir, day, sum(miles) FILTER (WHERE ok) AS vehicle_miles, sum(miles / avg_speed) FILTER (WHERE ok) AS vehicle_hours,
       sum(greatest(miles / avg_speed - miles / 60, 0)) FILTER (WHERE ok) AS delay_hours,
       count(*) FILTER (WHERE ok) AS n_used, count(*) FILTER (WHERE NOT ok) AS n_unused
FROM m GROUP BY ALL HAVING count(*) FILTER (WHERE ok) > 0
"""
