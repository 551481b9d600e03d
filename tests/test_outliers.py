"""One-class SVM: optimality conditions, planted outlier days, and incomplete days."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from roadflow.operators import outliers, series
from tests.test_units import READING_SCHEMA


def test_solver_satisfies_kkt_conditions():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 24))
    k = outliers.kernel_matrix(x, x, "rbf", 1.0 / 24)
    nu = 0.5
    alpha, rho = outliers.fit_one_class(k, nu, tol=1e-9)
    assert np.all(alpha >= -1e-12) and np.all(alpha <= 1 + 1e-12)
    assert abs(alpha.sum() - nu * len(alpha)) < 1e-9
    g = k @ alpha
    assert np.all(g[alpha < 1e-9] >= rho - 1e-6)
    assert np.all(g[alpha > 1 - 1e-9] <= rho + 1e-6)
    free = (alpha > 1e-9) & (alpha < 1 - 1e-9)
    assert np.allclose(g[free], rho, atol=1e-6)


def test_planted_days_score_lowest(spark):
    # Made-up station: a steady commute profile on most days, two days with the peak at night.
    rows = []
    base = [10 + 50 * np.exp(-((h - 8) ** 2) / 4) + 40 * np.exp(-((h - 17) ** 2) / 4) for h in range(24)]
    planted = {dt.date(2024, 3, 6), dt.date(2024, 3, 13)}
    day = dt.date(2024, 3, 4)
    while day <= dt.date(2024, 3, 29):
        if day.isoweekday() <= 5:
            for h in range(24):
                v = base[(h + 12) % 24] if day in planted else base[h] * (1 + 0.02 * ((day.day + h) % 3))
                rows.append((1, dt.datetime.combine(day, dt.time(h)), 4, 101, "N", "ML", 0.5, 10, 100.0,
                             int(v), 0.05, 60.0))
        day += dt.timedelta(days=1)
    vectors = series.day_vectors(spark.createDataFrame(rows, READING_SCHEMA))
    scores = outliers.outlier_day_scores(vectors, nu=0.5).orderBy("score").collect()
    assert {r.day for r in scores[:2]} == planted


def test_incomplete_day_gives_no_verdict(spark):
    rows = [(1, dt.datetime(2024, 3, 4, h), 4, 101, "N", "ML", 0.5, 10, 100.0, 5, 0.05, 60.0) for h in range(23)]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    vectors = series.day_vectors(readings)
    assert vectors.count() == 0
    stations = spark.createDataFrame([(1,)], "station_id long")
    verdict = outliers.screen_outlier_days(stations, outliers.outlier_day_scores(vectors)).first()
    assert verdict.passed is None and verdict.n_days == 0


def test_day_vector_zscores(spark):
    rows = [(1, dt.datetime(2024, 3, 4, h), 4, 101, "N", "ML", 0.5, 10, 100.0, h, 0.05, 60.0) for h in range(24)]
    rows += [(2, dt.datetime(2024, 3, 4, h), 4, 101, "N", "ML", 0.5, 10, 100.0, 7, 0.05, 60.0) for h in range(24)]
    v = {r.station_id: r for r in series.day_vectors(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    z = np.array(v[1].z)
    assert abs(z.mean()) < 1e-12 and abs(z.std() - 1) < 1e-12
    assert v[2].z == [0.0] * 24
    assert F is not None


def test_approximate_percentiles_within_rank_bound(spark):
    import math
    import os

    from roadflow.operators import audits
    from roadflow.sources import tables
    from tests.conftest import data_root

    r = tables.readings(spark, os.path.join(data_root(), "sf0.01"))
    approx = {row.station_id: row for row in audits.approx_speed_percentiles(r).collect()}
    speeds = {}
    for row in r.where(F.col("avg_speed").isNotNull()).select("station_id", "avg_speed").collect():
        speeds.setdefault(row.station_id, []).append(row.avg_speed)
    for station, values in speeds.items():
        values.sort()
        n = len(values)
        got = approx[station]
        assert got.n == n
        for q, v in ((0.05, got.p05), (0.5, got.p50), (0.95, got.p95)):
            assert v in values
            target = max(math.ceil(q * n), 1)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approximate_distinct_stations_within_bound(spark):
    import os

    from roadflow.operators import audits
    from roadflow.sources import tables
    from tests.conftest import data_root

    r = tables.readings(spark, os.path.join(data_root(), "sf0.01"))
    got = {(x.day, x.fwy): x for x in audits.approx_daily_active_stations(r).collect()}
    exact = r.groupBy(F.to_date("ts").alias("day"), "fwy").agg(F.count_distinct("station_id").alias("d"),
                                                                F.count("*").alias("n")).collect()
    for e in exact:
        g = got[(e.day, e.fwy)]
        assert g.n_rows == e.n and abs(g.n_stations - e.d) <= 0.05 * e.d


def test_station_without_a_solution_leaves_the_others_their_verdict(spark):
    # Made-up days: station 1 repeats one day and is solved at once, station 2 needs more steps than allowed.
    rng = np.random.default_rng(4)
    rows = [(1, f"2024-03-{d:02d}", [0.5] * 24) for d in range(1, 9)]
    rows += [(2, f"2024-03-{d:02d}", rng.normal(size=24).tolist()) for d in range(1, 9)]
    vectors = spark.createDataFrame(rows, "station_id long, day string, z array<double>").withColumn("day", F.col("day").cast("date"))
    scores = outliers.outlier_day_scores(vectors, max_steps=1)
    got = {r["station_id"]: r for r in outliers.screen_outlier_days(vectors.select("station_id").distinct(), scores).collect()}
    assert got[1]["passed"] is True and got[1]["failure"] is None
    assert got[2]["passed"] is None and got[2]["n_days"] == 8 and "no solution" in got[2]["failure"]
