"""Station screening queries.

The study period is 2024-03-04 to 2024-04-26, Monday to Friday dates; the
observed-share threshold is 50 (percent, the column's own units); the
boundary buffer is 10 km around study area 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import catalog, health, outliers, rollup, screening, series
from roadflow.sources import tables

START, END = "2024-03-04", "2024-04-26"
WORKDAYS = [1, 2, 3, 4, 5]
OBSERVED_THRESHOLD = 50.0
BOUNDARY_AREA = 1
BUFFER_KM = 10.0
OUTLIER_SHARE = 0.05
RULE_ORDER = ["date_range", "link_mapping", "missing_data", "observed"]


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.snapshots(spark, folder).select("station_id").distinct()


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return screening.station_facts(tables.readings(spark, folder), START, END, WORKDAYS, OBSERVED_THRESHOLD)


def screen_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Pass stations whose readings start before 2024-03-04 and end after 2024-04-26."""
    return screening.rule_date_range(_stations(spark, folder), _facts(spark, folder), START, END)


_RULES_SQL = """
WITH st AS (SELECT DISTINCT station_id FROM station_snapshots),
span AS (SELECT station_id, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day
         FROM detector_readings GROUP BY station_id),
hrs AS (SELECT station_id, count(DISTINCT hour(ts)) AS n_hours FROM detector_readings
        WHERE total_flow IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-04-26'
          AND dayofweek(ts) BETWEEN 1 AND 5 GROUP BY station_id),
obs AS (SELECT station_id, CAST(ts AS DATE) AS day, avg(observed) AS m FROM detector_readings
        WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-04-26' AND dayofweek(ts) BETWEEN 1 AND 5
        GROUP BY ALL),
low AS (SELECT station_id, count(*) FILTER (WHERE m < 50) AS n_low_days FROM obs GROUP BY station_id),
rules AS (
  SELECT st.station_id, span.first_day, span.last_day,
         coalesce(span.first_day < DATE '2024-03-04' AND DATE '2024-04-26' < span.last_day, false) AS p_date_range,
         st.station_id IN (SELECT station_id FROM link_map) AS p_link_mapping,
         coalesce(hrs.n_hours, 0) AS n_hours, coalesce(hrs.n_hours, 0) = 24 AS p_missing_data,
         coalesce(low.n_low_days, 0) AS n_low_days, coalesce(low.n_low_days, 0) = 0 AS p_observed
  FROM st LEFT JOIN span USING (station_id) LEFT JOIN hrs USING (station_id) LEFT JOIN low USING (station_id))
"""

_STATIONS_SQL = _RULES_SQL + """,
screened AS (
  SELECT station_id,
         (CASE WHEN p_date_range THEN CAST([] AS VARCHAR[]) ELSE ['date_range'] END)
         || (CASE WHEN p_link_mapping THEN CAST([] AS VARCHAR[]) ELSE ['link_mapping'] END)
         || (CASE WHEN p_missing_data THEN CAST([] AS VARCHAR[]) ELSE ['missing_data'] END)
         || (CASE WHEN p_observed THEN CAST([] AS VARCHAR[]) ELSE ['observed'] END) AS reasons
  FROM rules)
"""

SCREEN_DATE_RANGE_SQL = _STATIONS_SQL + "SELECT station_id, first_day, last_day, p_date_range AS passed FROM rules"


def screen_link_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Pass stations that map to at least one road-network link."""
    return screening.rule_link_mapping(_stations(spark, folder), tables.link_map(spark, folder))


SCREEN_LINK_MAPPING_SQL = _STATIONS_SQL + "SELECT station_id, p_link_mapping AS passed FROM rules"


def screen_missing_data(spark: SparkSession, folder: str) -> DataFrame:
    """Fail stations with an hour of the day that has no flow on any study date."""
    return screening.rule_missing_data(_stations(spark, folder), _facts(spark, folder))


SCREEN_MISSING_DATA_SQL = _STATIONS_SQL + "SELECT station_id, n_hours, p_missing_data AS passed FROM rules"


def screen_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Fail stations whose daily mean observed share is below 50 on a study date."""
    return screening.rule_observed(_stations(spark, folder), _facts(spark, folder))


SCREEN_OBSERVED_SQL = _STATIONS_SQL + "SELECT station_id, n_low_days, p_observed AS passed FROM rules"


def screen_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Fail stations within 10 km (0.1 degree) of study area 1's outline."""
    return screening.rule_boundary(_stations(spark, folder), tables.snapshots(spark, folder),
                                   tables.area(spark, folder, BOUNDARY_AREA), BUFFER_KM)


# Pass conditions over a station's facts and flags; each report picks and orders its own.
CONDITIONS = {"date_range": lambda: screening.spans_period(START, END),
              "link_mapping": lambda: F.col("mapped"),
              "missing_data": screening.has_every_hour,
              "boundary": lambda: ~F.col("near_boundary"),
              "outlier_days": lambda: F.col("outlier_share") <= OUTLIER_SHARE,
              "observed": screening.well_observed}


def conditions(names: list[str]) -> list[tuple[str, Column]]:
    return [(name, CONDITIONS[name]()) for name in names]


def stations_with_facts(spark: SparkSession, folder: str, facts: DataFrame | None = None) -> DataFrame:
    """Every station with its readings facts, joined once, and whether it maps to a link."""
    facts = _facts(spark, folder) if facts is None else facts
    return screening.with_link_flag(_stations(spark, folder).join(facts, "station_id", "left"),
                                    tables.link_map(spark, folder))


def stations_with_boundary(spark: SparkSession, folder: str, facts: DataFrame | None = None) -> DataFrame:
    """:func:`stations_with_facts` and whether the station lies near the outline of the study area."""
    return screening.with_boundary_flag(stations_with_facts(spark, folder, facts), tables.snapshots(spark, folder),
                                        tables.area(spark, folder, BOUNDARY_AREA), BUFFER_KM)


def screen_four_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and reasons under date_range, link_mapping, missing_data and observed, and days with readings."""
    return screening.verdicts(stations_with_facts(spark, folder), conditions(RULE_ORDER), keep=["n_days"])


def screen_stations_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing rule per station."""
    return screen_four_rules(spark, folder).select("station_id", "verdict", "first_reason")


SCREEN_STATIONS_FIRST_FAILURE_SQL = _STATIONS_SQL + """
SELECT station_id, CASE WHEN len(reasons) > 0 THEN 'removed' ELSE 'kept' END AS verdict,
       reasons[1] AS first_reason FROM screened
"""


def screening_reasons_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per removed station and failed rule, with the rule's position."""
    return screening.reasons_log_by_order(screen_four_rules(spark, folder), RULE_ORDER)


SCREENING_REASONS_LOG_SQL = _STATIONS_SQL + """
SELECT station_id, CAST(list_position(['date_range', 'link_mapping', 'missing_data', 'observed'], r) AS INTEGER)
       AS rule_pos, r AS rule
FROM (SELECT station_id, unnest(reasons) AS r FROM screened)
"""


def screened_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup of the stations kept by screening."""
    kept = screen_four_rules(spark, folder).where(F.col("verdict") == "kept").select("station_id")
    r = series.target_readings(tables.readings(spark, folder), kept)
    return rollup.rollup(r, 60, with_attributes=False).select("station_id", "bucket_start", "total_flow",
                                                               "avg_speed")


SCREENED_HOURLY_ROLLUP_SQL = _STATIONS_SQL + """,
r AS (SELECT * REPLACE (CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed)
      FROM detector_readings WHERE station_id IN (SELECT station_id FROM screened WHERE len(reasons) = 0))
SELECT station_id, date_trunc('hour', ts) AS bucket_start, sum(total_flow) AS total_flow,
       CASE WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0
            WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) = 0 THEN NULL
            ELSE sum(total_flow) / sum(CASE WHEN total_flow > 0 AND avg_speed > 0 THEN total_flow / avg_speed END)
       END AS avg_speed
FROM r GROUP BY ALL
"""


def station_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per station: verdict, first reason, moving flag, mean health, active days."""
    meta = tables.snapshots(spark, folder)
    verdicts = screen_four_rules(spark, folder).select("station_id", "verdict", "first_reason", "n_days")
    moving = catalog.location_counts(meta).select("station_id", (F.col("n_locations") > 1).alias("moving"))
    mean_health = (health.daily_health(tables.lane_health(spark, folder))
                   .groupBy("station_id").agg(F.avg("health").alias("mean_health")))
    return (verdicts.join(moving, "station_id", "left").join(mean_health, "station_id", "left")
            .select("station_id", "verdict", "first_reason", "moving", "mean_health",
                    F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days")))


STATION_SCORECARD_SQL = _STATIONS_SQL + """,
locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots),
mv AS (SELECT station_id, count(*) > 1 AS moving FROM locs GROUP BY station_id),
dh AS (SELECT station_id, report_date, count(*) FILTER (WHERE status = 0) / count(*) AS h
       FROM lane_health GROUP BY ALL),
mh AS (SELECT station_id, avg(h) AS mean_health FROM dh GROUP BY station_id),
nd AS (SELECT station_id, count(DISTINCT CAST(ts AS DATE)) AS n_days FROM detector_readings GROUP BY station_id)
SELECT s.station_id, CASE WHEN len(s.reasons) > 0 THEN 'removed' ELSE 'kept' END AS verdict,
       s.reasons[1] AS first_reason, mv.moving, mh.mean_health, coalesce(nd.n_days, 0) AS n_days
FROM screened s LEFT JOIN mv USING (station_id) LEFT JOIN mh USING (station_id) LEFT JOIN nd USING (station_id)
"""


def outlier_day_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One-class SVM score of every complete study weekday per station (nu 0.5, RBF, gamma 1/24)."""
    r = series.readings_on_dates(tables.readings(spark, folder), START, END, WORKDAYS)
    return outliers.outlier_day_scores(series.day_vectors(r))


def screen_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pass stations whose share of outlier study weekdays is at most 5%."""
    return outliers.screen_outlier_days(_stations(spark, folder), outlier_day_scores(spark, folder), OUTLIER_SHARE)


SCREEN_BOUNDARY_SQL = """
WITH edges AS (
  SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i)
  WHERE i <= len(ring) AND area_id = 1),
locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
seg AS (
  SELECT l.station_id, l.latitude, l.longitude, e.*,
         CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
              ELSE greatest(0.0, least(1.0, ((l.longitude - x1) * (x2 - x1) + (l.latitude - y1) * (y2 - y1))
                   / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS t
  FROM locs l, edges e),
near AS (SELECT DISTINCT station_id FROM seg
         WHERE sqrt((longitude - (x1 + t * (x2 - x1))) ** 2 + (latitude - (y1 + t * (y2 - y1))) ** 2) < 0.1)
SELECT s.station_id, s.station_id NOT IN (SELECT station_id FROM near) AS passed
FROM (SELECT DISTINCT station_id FROM station_snapshots) s
"""
