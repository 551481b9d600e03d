"""Fault streaks, flow drops, travel times and coverage on small rows made up for the test, and against SQL."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadflow.operators import audits, flows, health
from roadflow.plans import series_queries
from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tests.test_units import readings

HEALTH_SCHEMA = ("report_date date, district int, station_id long, detector_id long, lane int, fwy int, "
                 "dir string, lane_type string, status int")


def _health(spark, rows):
    """rows: (station, detector, date text, status)."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), 4, st, det, det % 10, 101, "N", "ML", status) for st, det, d, status in rows],
        HEALTH_SCHEMA)


def test_fault_streaks_split_on_good_null_and_missing_days(spark):
    rows = [
        (1, 11, "2024-03-01", 3), (1, 11, "2024-03-02", 5), (1, 11, "2024-03-02", 5),  # repeated report
        (1, 11, "2024-03-03", 0),                                                         # good day ends the run
        (1, 11, "2024-03-04", 2), (1, 11, "2024-03-05", None),                            # null status ends it
        (1, 11, "2024-03-06", 2), (1, 11, "2024-03-08", 2),                               # 03-07 not reported
        (1, 12, "2024-03-01", 0), (1, 12, "2024-03-01", 9),                               # conflicting reports
        (1, 12, "2024-03-02", 9), (2, 11, "2024-03-01", 4),                               # same detector id elsewhere
    ]
    got = sorted((r.station_id, r.detector_id, str(r.start_date), str(r.end_date), r.n_days, list(r.codes))
                 for r in health.fault_streaks(_health(spark, rows)).collect())
    assert got == [
        (1, 11, "2024-03-01", "2024-03-02", 2, [3, 5]),
        (1, 11, "2024-03-04", "2024-03-04", 1, [2]),
        (1, 11, "2024-03-06", "2024-03-06", 1, [2]),
        (1, 11, "2024-03-08", "2024-03-08", 1, [2]),
        (1, 12, "2024-03-01", "2024-03-02", 2, [9]),
        (2, 11, "2024-03-01", "2024-03-01", 1, [4]),
    ]
    longer = health.fault_streaks(_health(spark, rows), min_days=2).count()
    assert longer == 2


def _week_rows(station, day, flow, n=12, step_minutes=5):
    start = dt.datetime.fromisoformat(day + " 08:00:00")
    return [(station, (start + dt.timedelta(minutes=step_minutes * i)).isoformat(sep=" "), flow, 60.0)
            for i in range(n)]


def test_flow_drops_against_other_weeks(spark):
    # Station 1: five Mondays at 100 vehicles per 5 minutes, one Monday at 30.
    mondays = ["2024-03-04", "2024-03-11", "2024-03-18", "2024-03-25", "2024-04-01", "2024-04-08"]
    rows = []
    for day in mondays:
        rows += _week_rows(1, day, 30 if day == "2024-04-01" else 100)
    # Station 2 reports every 30 seconds; in the drop week its 120 readings carry 40.
    for day in mondays:
        rows += _week_rows(2, day, 40 if day == "2024-03-11" else 100, n=120, step_minutes=0.5)
    # Station 3: a partly reported hour (3 readings) is not judged, even at a low rate.
    for day in mondays:
        rows += _week_rows(3, day, 5 if day == "2024-03-04" else 100, n=3 if day == "2024-03-04" else 12)
    # Station 4: too few other weeks to back an expectation.
    for day in mondays[:3]:
        rows += _week_rows(4, day, 10 if day == mondays[0] else 100)
    # Station 5: quiet station below the minimum expected rate.
    for day in mondays:
        rows += _week_rows(5, day, 1 if day == mondays[0] else 10)
    got = {(r.station_id, str(r.hour_start), r.hour_of_week, round(r.expected_rate, 6), r.n_weeks, round(r.ratio, 6))
           for r in flows.flow_drops(readings(spark, rows)).collect()}
    monday_8 = 1 * 24 + 8
    assert got == {
        (1, "2024-04-01 08:00:00", monday_8, 100.0, 5, 0.3),
        (2, "2024-03-11 08:00:00", monday_8, 100.0, 5, 0.4),
    }


def test_flow_drops_match_sql_where_drops_exist(spark):
    folder = os.path.join(data_root(), "sf0.1")
    df = series_queries.incident_flow_drops(spark, folder)
    assert df.count() > 0
    assert_same(df, duck(folder), series_queries.INCIDENT_FLOW_DROPS_SQL)


def test_corridor_travel_time_sums_segments(spark):
    t = "2024-03-04 08:"
    rows = [
        (1, t + "00:00", 100, 50.0, 1.0), (1, t + "05:00", 100, 25.0, 1.0),    # harmonic 33.3 mph
        (2, t + "00:00", 100, 60.0, 0.5),
        (3, t + "00:00", 80, 0.0, 0.5), (3, t + "05:00", 100, 60.0, None),      # stopped reading ignored
        (4, t + "00:00", 100, 60.0, None),                                       # no known length
        (5, t + "00:00", 100, 30.0, 2.0),                                        # off-ramp, not mainline
        (6, t + "00:00", 0, 60.0, 1.0), (6, t + "05:00", None, None, 1.0),      # no usable speed
    ]
    df = readings(spark, rows).withColumn(
        "lane_type", F.when(F.col("station_id") == 5, "OR").otherwise(F.col("lane_type")))
    got = flows.corridor_travel_time(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.fwy, r.dir, str(r.hour_start), r.n_stations) == (101, "N", "2024-03-04 08:00:00", 3)
    assert abs(r.covered_miles - 2.0) < 1e-9
    assert abs(r.travel_minutes - (1.8 + 0.5 + 0.5)) < 1e-9
    assert abs(r.space_mean_speed - 2.0 / (2.8 / 60)) < 1e-9


def test_coverage_calendar_counts_days_per_week(spark):
    full_day = [(1, f"2024-03-04 {h:02d}:10:00", 50, 60.0) for h in range(24)]      # Monday, complete
    part_day = [(1, f"2024-03-05 {h:02d}:10:00", 50, 60.0) for h in range(23)]      # Tuesday, hour 23 missing
    null_hour = [(1, f"2024-03-06 {h:02d}:10:00", None if h == 5 else 50, 60.0) for h in range(24)]
    next_week = [(1, "2024-03-10 00:00:00", 50, 60.0)]                               # Sunday starts a week
    r = readings(spark, full_day + part_day + null_hour + next_week)
    h = _health(spark, [(1, 11, "2024-03-04", 0), (1, 12, "2024-03-04", 3),           # fault day, health 0.5
                        (1, 11, "2024-03-09", 0), (1, 11, "2024-03-09", None),         # null status, health 0.5
                        (2, 21, "2024-03-05", 0)])                                     # health without readings
    got = sorted((x.station_id, str(x.week_start), x.n_reading_days, x.n_complete_days, x.n_health_days,
                  x.mean_health, x.n_fault_days) for x in audits.coverage_calendar(r, h).collect())
    assert got == [
        (1, "2024-03-03", 3, 1, 2, 0.5, 1),
        (1, "2024-03-10", 1, 0, 0, None, 0),
        (2, "2024-03-03", 0, 0, 1, 1.0, 0),
    ]
