"""Written outputs: rerunnable stores, incremental loads, streaming restarts, exports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadflow.operators.series import station_summary
from roadflow.plans import report_jobs, store_jobs
from roadflow.sources import store, tables
from roadflow.streaming import queries as sq
from tests.conftest import data_root


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_series_store_rerun_replaces_version(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    r, meta = tables.readings(spark, folder), tables.snapshots(spark, folder)
    v1, _ = store_jobs.build_series_store(r, meta, scratch)
    os.makedirs(os.path.join(scratch, "store", "v=zz-partial"))  # a stopped run's unlogged folder
    v2, _ = store_jobs.build_series_store(r, meta, scratch)
    assert v1 != v2
    back = store_jobs.read_store(spark, scratch)
    assert back.count() == r.join(meta.select("station_id").distinct(), "station_id", "left_semi").count()
    one = back.select("station_id").first()[0]
    assert store_jobs.read_store(spark, scratch, [one]).select("station_id").distinct().count() == 1
    summary = store_jobs.read_summary(spark, scratch)
    assert summary.count() == back.select("station_id").distinct().count()


def test_incremental_load_equals_full_rebuild(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    r, meta = tables.readings(spark, folder), tables.snapshots(spark, folder)
    early = r.where(F.col("source_file") < "d04_text_station_5min_2024_04_07")
    assert store_jobs.load_arrivals(early, scratch)
    assert store_jobs.load_arrivals(r, scratch)
    assert store_jobs.load_arrivals(r, scratch) == []
    got = store_jobs.read_loaded_store(spark, scratch, meta)
    want = r.join(meta.select("station_id").distinct(), "station_id", "left_semi").select(*store_jobs.STORE_COLUMNS)
    assert _sorted(got) == _sorted(want)
    assert _sorted(store_jobs.read_loaded_summary(spark, scratch, meta)) == _sorted(station_summary(want))


def test_incremental_load_completes_after_a_stop_at_any_write(spark, scratch, monkeypatch):
    folder = os.path.join(data_root(), "odd")
    r = tables.readings(spark, folder).where(F.col("source_file") < "d04_text_station_5min_2024_03_12")
    meta = tables.snapshots(spark, folder)
    early = r.where(F.col("source_file") < "d04_text_station_5min_2024_03_08")
    one = meta.where(F.col("station_id") != early.join(meta, "station_id", "left_semi").first()["station_id"])
    write, allowed = DataFrameWriter.parquet, []

    def stops(self, path, *args, **kw):
        if path.startswith(scratch):
            if not allowed:
                raise InterruptedError("stopped for this test")
            allowed.pop()
        return write(self, path, *args, **kw)

    store_jobs.load_arrivals(early, scratch)
    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    for writes in range(3):  # the rows, their summary, the log
        allowed[:] = [True] * writes
        with pytest.raises(InterruptedError):
            store_jobs.load_arrivals(r, scratch)
        assert store_jobs.read_loaded_store(spark, scratch, meta).count() == early.join(meta, "station_id", "left_semi").count()
    monkeypatch.undo()
    store_jobs.load_arrivals(r, scratch)
    for listed in (one, meta):  # a station that is listed only later has its earlier readings
        want = r.join(listed.select("station_id").distinct(), "station_id", "left_semi")
        assert _sorted(store_jobs.read_loaded_store(spark, scratch, listed)) == _sorted(want.select(*store_jobs.STORE_COLUMNS))
        assert _sorted(store_jobs.read_loaded_summary(spark, scratch, listed)) == _sorted(station_summary(want))


def test_distribution_outputs_are_ordered(spark):
    folder = os.path.join(data_root(), "odd")
    runs = os.path.join(spark.conf.get("spark.checkpoint.dir"), "roadflow", "distributions-*")
    before = set(glob.glob(runs))
    report_jobs.distribution_job(spark, folder)
    (out,) = set(glob.glob(runs)) - before
    wide = glob.glob(os.path.join(out, "wide", "metric=*", "station_id=*", "day_label=*", "*.csv"))
    assert wide
    for path in wide:
        minutes = [ln.split(",")[0] for ln in open(path)][1:]
        assert minutes == sorted(minutes)
    trend = glob.glob(os.path.join(out, "trendlines", "metric=*", "weekday=*", "*.csv"))
    assert trend
    for path in trend:
        stations = [int(ln.split(",")[0]) for ln in list(open(path))[1:]]
        assert stations == sorted(set(stations))


def _split_by_file(spark, folder, name, key, landing):
    """Stage a table as one Parquet file per value of ``key``, to stream it in arrival order."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    values = sorted(r[0] for r in df.select(key).distinct().collect())
    for i, v in enumerate(values):
        df.where(F.col(key) == v).coalesce(1).write.parquet(os.path.join(landing, f"part={i:04d}"))
    return values


def test_streams_count_late_rows_and_resume(spark, scratch):
    """Newest rows first, older ones in a later run over a folder of files, then a run with nothing new."""
    # Made-up readings: station 1 with flow 10 at speed 50, flow 30 at speed 60, and an old reading that comes last.
    readings = "station_id long, ts timestamp_ntz, total_flow long, avg_speed double"
    lanes = "station_id long, report_date date, status int"
    batches = [([(1, "2024-04-20 08:00:00", 10, 50.0)], [(1, "2024-04-20", 0), (1, "2024-04-20", None)]),
               ([(1, "2024-04-20 08:05:00", 30, 60.0), (1, "2024-03-04 23:55:00", 7, None)], [(1, "2024-03-04", 3), (1, "2024-04-20", 0)]),
               ([], [])]

    def arrive(name, rows, schema):
        names = [c.split()[0] for c in schema.split(", ")]
        text = ", ".join(f"{n} string" for n in names)
        df = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], text)
        typed = [F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]
        df.select(*typed).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))

    for day_readings, day_lanes in batches:
        if day_readings:
            arrive("detector_readings", day_readings, readings)
            arrive("lane_health", day_lanes, lanes)
        found = [[tuple(map(str, r)) for r in query(spark, scratch, os.path.join(scratch, name)).orderBy("station_id", day).collect()]
                 for name, query, day in (("rollup", sq.streaming_hourly_rollup, "bucket_start"),
                                          ("health", sq.streaming_daily_health, "report_date"),
                                          ("gaps", sq.streaming_feed_gaps, "day"))]
    speed = str(40 / (10 / 50.0 + 30 / 60.0))
    assert found == [
        [("1", "2024-03-04 23:00:00", "1", "7", "None"), ("1", "2024-04-20 08:00:00", "2", "40", speed)],
        [("1", "2024-03-04", "1", "0", "0.0"), ("1", "2024-04-20", "3", "2", str(2 / 3))],
        [("1", "2024-03-04", "1", "287", "1", "False"), ("1", "2024-04-20", "2", "286", "1", "False")]]


def test_distribution_metrics_are_flow_and_speed(spark):
    found = report_jobs.distribution_job(spark, os.path.join(data_root(), "odd")).select("metric").distinct().collect()
    assert {r["metric"] for r in found} == {"flow", "speed"}


def test_newest_version_is_the_one_committed_last(spark, scratch):
    log = [("20240501T000000-ffffffff", "2024-05-01 00:00:00.1"), ("20240501T000000-00000000", "2024-05-01 00:00:00.2")]
    spark.createDataFrame(log, "version string, at string").select(
        "version", F.col("at").cast("timestamp").alias("committed_at")).write.parquet(os.path.join(scratch, "_log"))
    assert store.latest_version(spark, scratch) == "20240501T000000-00000000"
    assert store.latest_version(spark, os.path.join(scratch, "absent")) is None


def test_an_unreadable_file_log_is_not_taken_for_an_empty_store(spark, scratch):
    os.makedirs(os.path.join(scratch, "_files"))
    with open(os.path.join(scratch, "_files", "part-0.parquet"), "w") as f:
        f.write("damaged on purpose for this test")
    with pytest.raises(Exception):  # the reader's own error
        store.loaded_files(spark, scratch).collect()


def test_result_table_is_updated_per_day_and_survives_a_repeated_batch(spark, scratch):
    # Made-up readings of one station on three days, the last of them late.
    schema = "station_id long, ts timestamp_ntz, total_flow long, avg_speed double"

    def arrived(*rows):
        return spark.createDataFrame([(1, t, n, v) for t, n, v in rows], "station_id long, ts string, total_flow long, avg_speed double") \
            .select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")])

    def parts(*rows):
        return sq.hourly_rollup_parts(arrived(*rows))

    table = sq.result_table(arrived(), sq.hourly_rollup_parts, sq.merge_hourly_rollup, F.to_date("bucket_start"), scratch)

    def flows():
        return {str(r["bucket_start"]): r["total_flow"] for r in table.read().collect()}

    assert flows() == {}
    table.update(parts(("2024-04-20 08:00:00", 10, 50.0), ("2024-04-21 08:00:00", 5, 50.0)), 0)
    first = glob.glob(os.path.join(scratch, "result", "data", "batch=0", "_day=2024-04-21", "*.parquet"))
    for _ in range(2):  # the second run repeats the batch, as after a stop
        table.update(parts(("2024-04-20 08:30:00", 7, 60.0), ("2024-03-04 23:55:00", 3, None)), 1)
        assert flows() == {"2024-03-04 23:00:00": 3, "2024-04-20 08:00:00": 17, "2024-04-21 08:00:00": 5}
    # The day without new rows is still read from where the first batch left it.
    assert first and set(f.split("file://")[-1] for f in table.read().inputFiles()) >= set(first)
    table.update(parts(), 2)
    assert len(flows()) == 3
