"""Screening in one pass, day groups and fault reports on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadflow.operators import audits, catalog, flows, health
from roadflow.plans import report_jobs, screening_queries
from tests.conftest import data_root


def _rows(df, *order):
    return [tuple(str(v) for v in r) for r in df.orderBy(*order).collect()]


def _readings(spark, rows):
    """rows: (station, time text, flow, speed)."""
    return spark.createDataFrame(rows, "station_id long, t string, total_flow long, avg_speed double") \
        .withColumn("ts", F.col("t").cast("timestamp_ntz")).drop("t")


@pytest.mark.parametrize("query", [screening_queries.screen_stations_first_failure, screening_queries.station_scorecard])
def test_screening_scans_readings_once(spark, query):
    plan = query(spark, os.path.join(data_root(), "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "total_flow" in line for line in plan.splitlines()) == 1


def test_all_six_rules_name_a_station_with_an_outlier_day(spark, scratch):
    # Station 1 has 16 workdays from noon-heavy traffic, the last one upside down; station 2 lacks an hour on one day.
    days = [d for d in (dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(22)) if d.weekday() < 5]
    assert len(days) == 16
    rows = []
    for station in (1, 2):
        for day in days:
            for hour in range(24):
                busy = (hour < 12) == (day == days[-1])
                if not (station == 2 and day == days[0] and hour == 5):
                    rows.append((station, f"{day} {hour:02d}:00:00", 100 if busy else 10, 60.0))
        rows += [(station, "2024-03-03 00:00:00", 1, 60.0), (station, "2024-04-27 00:00:00", 1, 60.0)]
    folder = os.path.join(data_root(), "odd")
    _readings(spark, rows).withColumn("observed", F.lit(100.0)).write.parquet(os.path.join(scratch, "detector_readings.parquet"))
    spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0)], "station_id long, latitude double, longitude double") \
        .write.parquet(os.path.join(scratch, "station_snapshots.parquet"))
    spark.createDataFrame([(7, 1), (8, 2)], "link_id long, station_id long").write.parquet(os.path.join(scratch, "link_map.parquet"))
    spark.read.parquet(os.path.join(folder, "study_areas.parquet")).write.parquet(os.path.join(scratch, "study_areas.parquet"))
    got = _rows(report_jobs.screening_all_rules_job(spark, scratch), "station_id")
    assert got == [("1", "removed", "['outlier_days']", "0.0625"), ("2", "kept", "[]", "None")]


def test_incidents_are_told_from_faults(spark):
    drops = spark.sql("""SELECT station_id, CAST(t AS timestamp_ntz) AS hour_start FROM VALUES
        (1L, '2024-03-05 08:00:00'), (1L, '2024-03-05 09:00:00'), (1L, '2024-03-20 08:00:00'),
        (2L, '2024-04-01 08:00:00') AS d(station_id, t)""")
    streaks = spark.sql("""SELECT station_id, detector_id, CAST(a AS date) AS start_date, CAST(b AS date) AS end_date, n AS n_days
        FROM VALUES (1L, 11L, '2024-02-28', '2024-03-05', 7L), (1L, 12L, '2024-03-05', '2024-03-06', 2L),
        (1L, 11L, '2024-03-10', '2024-03-11', 2L) AS s(station_id, detector_id, a, b, n)""")
    assert _rows(health.incident_summary(drops, streaks), "station_id") == [
        ("1", "2024-03-01", "3", "2", "1", "2", "7"), ("2", "2024-04-01", "1", "0", "1", "0", "0")]


def test_lane_reports_against_lane_flow(spark):
    readings = spark.sql("""SELECT 1L AS station_id, CAST('2024-03-05 08:00:00' AS timestamp_ntz) AS ts, f AS lane_flow
        FROM VALUES (array(5L, 0L, NULL)), (array(5L)), (CAST(array() AS array<bigint>)) AS r(f)""")
    lanes = spark.sql("""SELECT 1L AS station_id, lane + 10L AS detector_id, DATE '2024-03-05' AS report_date, lane, status
        FROM VALUES (1, 3), (2, 0), (3, 0), (4, NULL), (1, 3) AS h(lane, status)""")
    got = health.lane_fault_audit(lanes, readings).select("detector_id", "n_readings", "lane_flow", "mismatch")
    assert _rows(got, "detector_id") == [("11", "3", "10", "True"), ("12", "3", "0", "True"),
                                         ("13", "3", "None", "True"), ("14", "3", "None", "False")]


def test_a_station_that_returns_has_three_periods(spark):
    meta = spark.sql("""SELECT s AS station_id, CAST(d AS date) AS snapshot_date, lat AS latitude, 1.0D AS longitude FROM VALUES
        (1L, '2024-03-01', 5.0D), (1L, '2024-03-08', 6.0D), (1L, '2024-03-10', NULL), (1L, '2024-03-12', 6.0D),
        (1L, '2024-03-15', 5.0D), (1L, '2024-03-15', 5.0D), (2L, '2024-03-01', 5.0D) AS m(s, d, lat)""")
    periods = catalog.location_periods(meta)
    assert _rows(periods.select("period_no", "valid_from", "valid_to", "latitude"), "period_no") == [
        ("1", "2024-03-01", "2024-03-07", "5.0"), ("2", "2024-03-08", "2024-03-14", "6.0"), ("3", "2024-03-15", "None", "5.0")]
    r = _readings(spark, [(1, "2024-02-01 00:00:00", 10, 50.0), (1, "2024-03-14 23:59:00", 20, 40.0), (2, "2024-03-02 00:00:00", 1, 1.0)])
    compared = flows.compare_locations(flows.split_by_location(r, periods), periods)
    assert _rows(compared.select("period_no", "n_readings", "mean_flow", "avg_speed"), "period_no") == [
        ("1", "1", "10.0", "50.0"), ("2", "1", "20.0", "40.0"), ("3", "0", "None", "None")]


def test_rows_that_differ_only_in_where_a_null_stands_are_conflicts(spark):
    rows = spark.sql("""SELECT 1L AS station_id, CAST('2024-03-05 08:00:00' AS timestamp_ntz) AS ts, f AS lane_flow, a, b
        FROM VALUES (array(1L, NULL), 1, NULL), (array(NULL, 1L), 1, NULL), (array(NULL, 1L), 1, NULL),
        (array(NULL, 1L), NULL, 1) AS r(f, a, b)""")
    assert _rows(audits.duplicate_readings_audit(rows), "station_id") == [("1", "1", "1")]
    variants = rows.select(audits.row_hash(rows)).distinct().count()
    assert variants == 3


def test_traffic_counts_weigh_weekdays_alike(spark):
    # Two complete Mondays and one complete Tuesday; a Wednesday without hour 7; a zero-flow station in April.
    rows = []
    for day, flow in (("2024-03-04", 10), ("2024-03-11", 20), ("2024-03-12", 30), ("2024-03-13", 99)):
        rows += [(1, f"{day} {h:02d}:00:00", 2 * flow if h in (8, 17) else flow, 60.0) for h in range(24) if (day, h) != ("2024-03-13", 7)]
    rows += [(1, "2024-03-04 00:05:00", None, 60.0), (1, "2024-03-04 00:00:00", 10, 60.0)]
    rows += [(2, f"2024-04-01 {h:02d}:00:00", 0, None) for h in range(24)]
    got = flows.average_daily_traffic(_readings(spark, rows)).orderBy("station_id").collect()
    assert [(r["station_id"], str(r["month"]), r["n_days"], r["peak_hour"]) for r in got] == [(1, "2024-03-01", 3, 8), (2, "2024-04-01", 1, 0)]
    # A day of 24 hours with two double ones is 26 hours of 12 counts.
    assert got[0]["weekday_volumes"] == pytest.approx([None, 15 * 26 * 12, 30 * 26 * 12, None, None, None, None])
    assert got[0]["adt"] == pytest.approx(22.5 * 26 * 12) and got[0]["peak_share"] == pytest.approx(2 / 26)
    assert (got[1]["adt"], got[1]["peak_share"]) == (0, None)


def test_each_area_screens_its_own_stations(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    inputs = [spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
              for t in ("detector_readings", "station_snapshots", "link_map", "study_areas")]
    found = report_jobs.build_area_screening(*inputs, scratch)
    first = found.where("area_id = 1").drop("area_id")
    assert first.count() and not first.exceptAll(report_jobs.screening_job(spark, folder)).count()
    # Without the other areas, the rows of one stay the same.
    alone = report_jobs.build_area_screening(*inputs[:3], inputs[3].where("area_id = 2"), os.path.join(scratch, "alone"))
    assert not alone.exceptAll(found).count() and alone.count() == found.where("area_id = 2").count()
    kept = spark.read.option("header", True).csv(os.path.join(scratch, "kept"))
    assert kept.count() == found.where("verdict = 'kept'").count()
    log = spark.read.option("header", True).option("sep", "\t").csv(os.path.join(scratch, "reasons_log"))
    assert log.count() == found.selectExpr("sum(size(reasons)) AS n").first()["n"]
