"""Physical plans: filters reach the scan, columns are pruned, Python runs only for the SVM,
and results do not depend on partitioning. Also algebraic properties of the outputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from roadflow.plans import catalog_queries, screening_queries, series_queries
from roadflow.sources import tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "odd")


def test_date_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(series_queries.readings_on_dates(spark, _folder()))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "lane_flow" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_outside_the_outlier_model(spark):
    for df in (series_queries.fill_gaps(spark, _folder()), screening_queries.station_scorecard(spark, _folder()),
               catalog_queries.stations_in_area(spark, _folder())):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "FlatMapGroupsInPandas" in _plan(screening_queries.outlier_day_scores(spark, _folder()))


def test_target_readings_join_is_a_semi_join(spark):
    plan = _plan(series_queries.target_readings(spark, _folder()))
    assert "LeftSemi" in plan


def test_stable_and_moving_partition_snapshots(spark):
    meta = tables.snapshots(spark, _folder())
    stable = catalog_queries.stable_stations(spark, _folder())
    moving = catalog_queries.moving_stations(spark, _folder())
    assert stable.count() + moving.count() == meta.count()
    assert stable.select("station_id").intersect(moving.select("station_id")).count() == 0


def test_rollup_conserves_flow(spark):
    r = tables.readings(spark, _folder())
    hourly = series_queries.rollup_paired_speed(spark, _folder())
    assert hourly.agg(F.sum("total_flow")).first()[0] == r.agg(F.sum("total_flow")).first()[0]


def test_kept_and_removed_are_disjoint(spark):
    v = screening_queries.screen_four_rules(spark, _folder())
    assert v.where((F.col("verdict") == "kept") & (F.size("reasons") > 0)).count() == 0
    assert v.select("station_id").distinct().count() == v.count()
