"""Hand-computed cases for each formula, built from small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadflow.functions import geometry, time as rtime
from roadflow.operators import catalog, health, rollup, screening, series

READING_SCHEMA = ("station_id long, ts timestamp_ntz, district int, fwy int, dir string, lane_type string, "
                  "length double, samples long, observed double, total_flow long, avg_occ double, avg_speed double")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def readings(spark, rows):
    """rows: (station, ts text, flow, speed[, length, observed])."""
    full = []
    for r in rows:
        st, t, flow, speed = r[:4]
        length = r[4] if len(r) > 4 else 0.5
        observed = r[5] if len(r) > 5 else 100.0
        full.append((st, ts(t), 4, 101, "N", "ML", length, 10, observed, flow, 0.05, speed))
    return spark.createDataFrame(full, READING_SCHEMA)


def test_station_summary_std(spark):
    df = readings(spark, [(1, "2024-03-04 00:00:00", 1, 60.0, 0.5), (1, "2024-03-04 00:05:00", 1, 60.0, 0.5),
                          (1, "2024-03-05 00:00:00", 1, 60.0, 1.0), (1, "2024-03-06 00:00:00", 1, 60.0, None)])
    row = series.station_summary(df).first()
    assert row.total_observations == 4
    assert row.length_std == 0.24
    assert row.first_day == dt.date(2024, 3, 4) and row.last_day == dt.date(2024, 3, 6)


@pytest.mark.parametrize("flows,speeds,expected,paired", [
    ([10, 20, 30], [60.0, 30.0, 60.0], 45.0, False),
    ([10, 20, 30], [60.0, None, 60.0], 90.0, False),
    ([10, 20, 30], [60.0, None, 60.0], 60.0, True),
    ([10, 20], [0.0, 60.0], 0.0, False),
    ([0, 20], [0.0, 60.0], 60.0, False),
    ([10, 20], [None, None], None, False),
    ([0, 0], [60.0, 50.0], None, False),
    ([10, 20], [float("nan"), 40.0], 60.0, False),
])
def test_harmonic_speed(spark, flows, speeds, expected, paired):
    rows = [(1, f"2024-03-04 07:{5 * i:02d}:00", f, s) for i, (f, s) in enumerate(zip(flows, speeds))]
    out = rollup.rollup(readings(spark, rows), 60, paired=paired).first()
    assert out.total_flow == sum(flows)
    if expected is None:
        assert out.avg_speed is None
    else:
        assert out.avg_speed == pytest.approx(expected)


def test_rollup_buckets_by_time_with_origin(spark):
    rows = [(1, "2024-03-04 00:00:00", 1, 60.0), (1, "2024-03-04 00:34:59", 1, 60.0),
            (1, "2024-03-04 00:35:00", 1, 60.0)]
    out = rollup.rollup(readings(spark, rows), 35, origin="2024-03-04 00:00:00").orderBy("bucket_start").collect()
    assert [r.n_rows for r in out] == [2, 1]
    assert out[1].bucket_start == ts("2024-03-04 00:35:00")


def test_weekday_numbering(spark):
    df = spark.createDataFrame([(ts("2014-05-01 07:05:00"),)], "ts timestamp_ntz")
    row = df.select(rtime.weekday("ts").alias("a"), rtime.weekday("ts", "monday").alias("b")).first()
    assert (row.a, row.b) == (4, 3)


@pytest.mark.parametrize("start,end,n", [("07:00", "09:00", 25), ("07:00", "07:30", 7), ("23:00", "01:00", 25),
                                         ("08:00", "08:00", 1)])
def test_time_period_slots(spark, start, end, n):
    slots = spark.range(0, 1440, 5).select(F.col("id").cast("int").alias("m"))
    assert slots.where(rtime.in_time_period("m", start, end)).count() == n


def test_off_grid_time_floors_to_slot(spark):
    df = spark.createDataFrame([(ts("2024-03-04 07:07:31"),)], "ts timestamp_ntz")
    assert df.select(rtime.minute_of_day("ts")).first()[0] == 425


UNIT_SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


def _ring_df(spark, points):
    return spark.createDataFrame([(1, [{"lon": x, "lat": y} for x, y in UNIT_SQUARE], x, y) for x, y in points],
                                 "area_id int, ring array<struct<lon:double,lat:double>>, x double, y double")


def test_point_in_polygon_strict(spark):
    df = _ring_df(spark, [(0.5, 0.5), (1.0, 0.5), (0.0, 0.0), (2.0, 2.0), (None, 0.5)])
    got = [r.inside for r in df.select(geometry.strictly_inside("x", "y", geometry.ring_edges("ring")).alias("inside")).collect()]
    assert got == [True, False, False, False, False]


def test_concave_polygon(spark):
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0)]  # a V-shaped notch at the top
    df = spark.createDataFrame([([{"lon": x, "lat": y} for x, y in ring], px, py)
                                for px, py in [(2.0, 3.0), (1.0, 1.0), (3.0, 2.0), (2.0, 1.0)]],
                               "ring array<struct<lon:double,lat:double>>, x double, y double")
    got = [r.i for r in df.select(geometry.strictly_inside("x", "y", geometry.ring_edges("ring")).alias("i")).collect()]
    assert got == [False, True, True, False]


def test_boundary_buffer(spark):
    meta = spark.createDataFrame([(i, 0.5, x) for i, x in enumerate([0.05, -0.05, 0.5, 3.0])],
                                 "station_id long, latitude double, longitude double")
    areas = spark.createDataFrame([(1, [{"lon": x, "lat": y} for x, y in UNIT_SQUARE])],
                                  "area_id int, ring array<struct<lon:double,lat:double>>")
    got = {r.station_id: r.passed for r in
           screening.rule_boundary(meta.select("station_id"), meta, areas, 10.0).collect()}
    assert got == {0: False, 1: False, 2: True, 3: True}


def test_distance_to_outline(spark):
    df = _ring_df(spark, [(0.5, 0.5), (2.0, 0.5), (2.0, 2.0)])
    got = [r.d for r in df.select(geometry.distance_to_outline("x", "y", geometry.ring_edges("ring")).alias("d")).collect()]
    assert got == pytest.approx([0.5, 1.0, math.sqrt(2)])


def test_moving_station_histories(spark):
    rows = [(1, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0), (2, 2.0, 2.0), (2, 1.0, 1.0),
            (3, 1.0, 1.0), (3, None, None), (4, None, None), (4, None, None)]
    meta = spark.createDataFrame([(s, la, lo, dt.date(2024, 1, 1 + i)) for i, (s, la, lo) in enumerate(rows)],
                                 "station_id long, latitude double, longitude double, snapshot_date date")
    moving = {r.station_id for r in catalog.moving_stations(meta).select("station_id").distinct().collect()}
    stable = catalog.stable_stations(meta)
    assert moving == {2, 3}
    assert stable.count() + catalog.moving_stations(meta).count() == meta.count()


def test_fill_gaps_one_day(spark):
    rows = [(1, "2024-03-04 00:00:00", 5, 60.0), (1, "2024-03-04 12:00:00", 5, 60.0),
            (1, "2024-03-04 23:55:00", 5, 60.0), (1, "2024-03-04 10:02:30", 5, 60.0)]
    out = series.fill_gaps(readings(spark, rows))
    assert out.count() == 288
    assert out.where(F.col("total_flow").isNull()).count() == 285


def test_daily_health_and_average(spark):
    lanes = spark.createDataFrame([(1, dt.date(2024, 1, 1), s) for s in [0, 0, 3, None]] +
                                  [(1, dt.date(2024, 1, 3), 0)],
                                  "station_id long, report_date date, status int")
    d = {r.report_date: r.health for r in health.daily_health(lanes).collect()}
    assert d[dt.date(2024, 1, 1)] == 0.5
    m = health.health_matrix(lanes, 2024).first()
    assert m.year_avg == 0.75 and len(m.days) == 366 and m.days[1] is None


def test_date_range_rule_is_strict(spark):
    df = readings(spark, [(1, "2024-03-04 00:00:00", 1, 60.0), (1, "2024-04-30 00:00:00", 1, 60.0),
                          (2, "2024-03-01 00:00:00", 1, 60.0), (2, "2024-04-30 00:00:00", 1, 60.0)])
    facts = screening.station_facts(df, "2024-03-04", "2024-04-26", None, 50.0)
    st = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")
    got = {r.station_id: r.passed for r in screening.rule_date_range(st, facts, "2024-03-04", "2024-04-26").collect()}
    assert got == {1: False, 2: True, 3: False}


def test_missing_data_rule(spark):
    full = [(1, f"2024-03-0{4 + (h % 2)} {h:02d}:00:00", 5, 60.0) for h in range(24)]
    short = [(2, f"2024-03-04 {h:02d}:00:00", 5, 60.0) for h in range(23)]
    facts = screening.station_facts(readings(spark, full + short), "2024-03-04", "2024-03-05", None, 50.0)
    st = spark.createDataFrame([(1,), (2,)], "station_id long")
    got = {r.station_id: r.passed for r in screening.rule_missing_data(st, facts).collect()}
    assert got == {1: True, 2: False}


def test_screen_reasons_first_and_all(spark):
    st = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")
    r1 = spark.createDataFrame([(1, True), (2, True), (3, None)], "station_id long, passed boolean")
    r2 = spark.createDataFrame([(1, False), (2, True), (3, None)], "station_id long, passed boolean")
    r3 = spark.createDataFrame([(1, False), (2, True), (3, None)], "station_id long, passed boolean")
    out = {r.station_id: r for r in screening.screen(st, [("a", r1), ("b", r2), ("c", r3)]).collect()}
    assert out[1].verdict == "removed" and out[1].reasons == ["b", "c"] and out[1].first_reason == "b"
    assert out[2].verdict == "kept" and out[2].reasons == []
    assert out[3].verdict == "undecided"
