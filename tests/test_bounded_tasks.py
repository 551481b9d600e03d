"""However many readings there are, a task that groups them by slot gets a bounded number."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow import session
from roadflow.plans import report_jobs, store_jobs
from roadflow.sources import store, tables
from tests.conftest import data_root

N_TASKS = 50


@pytest.fixture()
def readings(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    return spark.range(100 * N_TASKS).selectExpr(
        "id div 500 AS station_id", "timestamp_ntz'2024-04-01 00:00:00' + make_dt_interval(0, 0, (id % 500) * 5) AS ts",
        "id % 90 AS total_flow", "CAST(id % 70 AS DOUBLE) AS avg_speed", "'station_2024_04_01.txt' AS source_file")


def test_stored_histograms_are_sorted_and_added_up_by_more_tasks(spark, readings, scratch):
    report_jobs.load_histograms(readings, scratch)
    table = report_jobs.read_histograms(spark, scratch)
    # A row per metric for each reading, as no two readings share a slot.
    assert table.rdd.getNumPartitions() == 2 * N_TASKS
    files = spark.read.parquet(f"{scratch}/histogram_store/histograms").select(F.input_file_name()).distinct().count()
    assert files > N_TASKS / 2


def test_day_group_histograms_are_written_by_more_tasks(spark, readings, scratch):
    readings.write.parquet(f"{scratch}/detector_readings.parquet")
    table = report_jobs.day_group_distributions_job(spark, scratch)
    assert len(table.inputFiles()) > N_TASKS / 2


def test_day_group_counts_are_shuffled_without_what_follows_from_them(spark, scratch, monkeypatch):
    spark.sql("""SELECT * FROM VALUES (1L, 30L, 12.0D), (1L, 30L, 17.0D), (NULL, NULL, NULL) AS r(station_id, total_flow, avg_speed)
                 CROSS JOIN (SELECT timestamp_ntz'2024-04-01 00:05:00' AS ts)""").write.parquet(f"{scratch}/detector_readings.parquet")
    stored = []
    monkeypatch.setattr(report_jobs, "written", lambda df, *args: stored.append(df) or store.written(df, *args))
    found = {(r["station_id"], r["metric"]): r for r in report_jobs.day_group_distributions_job(spark, scratch).collect()}
    above, below, *_ = stored[0]._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "AS shares" in above and "AS trend" in above
    assert "AS shares" not in below and "AS trend" not in below
    assert found[1, "flow"]["shares"][:3] == [0.0, 1.0, 0.0] and found[1, "flow"]["trend"] == 30.0
    assert found[1, "speed"]["shares"][2:4] == [0.5, 0.5] and found[1, "speed"]["trend"] == 15.0
    for metric in ("flow", "speed"):
        empty = found[None, metric]
        assert sum(empty["counts"]) == 0 and empty["shares"] is None and empty["trend"] is None
