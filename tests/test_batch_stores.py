"""Batch stores: merging keeps every row once, whatever the moment of a stop, and empty stores have their columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from roadflow.operators.series import station_summary
from roadflow.plans import store_jobs
from roadflow.sources import store, tables
from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tests.test_jobs import _sorted


def readings(spark):
    return tables.readings(spark, os.path.join(data_root(), "odd"))


def test_merge_keeps_rows_and_summary_and_leaves_few_files(spark, scratch):
    r, meta = readings(spark), tables.snapshots(spark, os.path.join(data_root(), "odd"))
    store_jobs.load_arrivals(r, scratch, per_file=True)
    root = os.path.join(scratch, "store")
    assert len(store.live_batches(spark, root)) == r.select("source_file").distinct().count()
    assert store_jobs.files_per_station(spark, scratch).agg(F.max("n_files")).first()[0] > 10
    store_jobs.merge_series_batches(spark, scratch)
    assert store_jobs.merge_series_batches(spark, scratch) == []
    assert store_jobs.load_arrivals(r, scratch, per_file=True) == []
    assert store_jobs.files_per_station(spark, scratch).agg(F.max("n_files")).first()[0] <= 2
    want = r.join(meta, "station_id", "left_semi").select(*store_jobs.STORE_COLUMNS)
    assert _sorted(store_jobs.read_loaded_store(spark, scratch, meta)) == _sorted(want)
    assert _sorted(store_jobs.read_loaded_summary(spark, scratch, meta)) == _sorted(station_summary(want))


def test_merge_stopped_at_any_write_changes_nothing(spark, scratch, monkeypatch):
    r = readings(spark).where(F.col("source_file") < "d04_text_station_5min_2024_03_09")
    store_jobs.load_arrivals(r, scratch, per_file=True)
    root, want = os.path.join(scratch, "store"), _sorted(r.select(*store_jobs.STORE_COLUMNS))
    before, write, allowed = store.live_batches(spark, root), DataFrameWriter.parquet, []

    def stops(self, path, *args, **kw):
        if not allowed:
            raise InterruptedError("stopped for this test")
        allowed.pop()
        return write(self, path, *args, **kw)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    for writes in range(3):  # the rows, their summary, the log
        allowed[:] = [True] * writes
        with pytest.raises(InterruptedError):
            store_jobs.merge_series_batches(spark, scratch)
        assert store.live_batches(spark, root) == before
        assert _sorted(store.read_loaded(spark, root, "data")) == want
    monkeypatch.undo()
    assert store_jobs.merge_series_batches(spark, scratch) == before == store.replaced_batches(spark, root)
    assert _sorted(store.read_loaded(spark, root, "data")) == want


def test_large_batches_are_not_written_again(spark, scratch):
    rows = [(1, f"d04_text_station_5min_2024_03_{day:02d}.txt.gz") for day, n in [(3, 50), (4, 1), (5, 2)] for _ in range(n)]
    few = spark.createDataFrame(rows, "station_id long, source_file string")
    parts = [store.Part("rows", ("station_id",), lambda rows, keys: rows.select(*keys, "station_id", "source_file"), lambda rows: rows)]
    store.load_new_files(few, scratch, parts, per_file=True)
    assert len(store.merge_batches(spark, scratch, parts, below=10)) == 2
    assert len(store.live_batches(spark, scratch)) == 2
    assert _sorted(store.read_loaded(spark, scratch, "rows")) == _sorted(few)


def test_store_without_arrivals_has_its_columns(spark, scratch):
    meta = tables.snapshots(spark, os.path.join(data_root(), "odd"))
    assert store_jobs.load_arrivals(readings(spark).limit(0), scratch) == []
    assert store_jobs.merge_series_batches(spark, scratch) == []
    empty = store_jobs.read_loaded_store(spark, scratch, meta)
    assert empty.columns == store_jobs.STORE_COLUMNS and empty.count() == 0
    with pytest.raises(FileNotFoundError):
        store.read_loaded(spark, os.path.join(scratch, "absent"), "data")


def test_compaction_report_equals_sql(spark):
    folder = os.path.join(data_root(), "odd")
    got = store_jobs.series_store_compaction_job(spark, folder)
    assert got.where("files_after > 2 OR files_before < files_after").count() == 0
    assert_same(got.drop("files_before", "files_after"), duck(folder), store_jobs.SERIES_STORE_CONTENT_SQL)
