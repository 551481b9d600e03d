"""Series store jobs: a full rebuild and an incremental, rerunnable load.

The store holds the 12 station-level fields of every reading of a target
station (one with a snapshot row), partitioned by station with rows ordered
by time. Range partitioning on (station, ts) splits a hot station over
several writer tasks instead of one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.series import station_summary, target_readings
from roadflow.session import new_run_dir
from roadflow.sources import store, tables
from roadflow.sources.tables import READING_FIELDS

STORE_COLUMNS = ["station_id", "ts", "source_file", *READING_FIELDS[2:]]


def build_series_store(readings: DataFrame, meta: DataFrame, out: str) -> tuple[str, str]:
    """Write a new store version and its summary version; returns both version ids."""
    rows = target_readings(readings, meta).select(*READING_FIELDS)
    v = store.write_version(rows, os.path.join(out, "store"), partition_by=["station_id"],
                            range_by=["station_id", "ts"], sort_by=["station_id", "ts"])
    written = store.read_version(readings.sparkSession, os.path.join(out, "store"), v)
    s = store.write_version(station_summary(written), os.path.join(out, "summary"))
    return v, s


def read_store(spark: SparkSession, out: str, station_ids: list[int] | None = None) -> DataFrame:
    """The committed store; ``station_ids`` prunes to those station folders."""
    df = store.read_version(spark, os.path.join(out, "store"))
    if station_ids is not None:
        df = df.where(F.col("station_id").isin(list(station_ids)))
    return df


def series_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Series store content for every station with a snapshot row."""
    out = new_run_dir(spark, "series_store")
    build_series_store(tables.readings(spark, folder), tables.snapshots(spark, folder), out)
    return read_store(spark, out).select(*READING_FIELDS)


def load_arrivals(readings: DataFrame, out: str, per_file: bool = False) -> list[str]:
    """Load source files not yet in the store, as one batch or one a file; returns their names.

    Late rows belong to the file they arrived in, so they are loaded with it.
    Each batch brings its rows and its share of the station summary, and
    counts only once it is logged: after a stop at any point, the same call
    completes the load, and re-running it later loads nothing new. Rows of all
    stations are kept, so a station that joins the metadata later has its
    earlier readings too; readers choose the stations.
    """
    return store.load_new_files(readings.select(*STORE_COLUMNS), os.path.join(out, "store"), SERIES_PARTS, per_file)


def summary_parts(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per station, the sums from which :func:`read_loaded_summary` adds up any set of batches."""
    return rows.groupBy(*keys, "station_id").agg(
        F.min(F.to_date("ts")).alias("first_day"), F.max(F.to_date("ts")).alias("last_day"),
        F.count("*").alias("n"), F.count("length").alias("n_length"), F.sum("length").alias("length_sum"),
        F.sum(F.col("length") * F.col("length")).alias("length_sq"))


def merge_summary_parts(parts: DataFrame) -> DataFrame:
    """Sums of several batches added up to one row per station."""
    return parts.groupBy("station_id").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        *[F.sum(c).alias(c) for c in ("n", "n_length", "length_sum", "length_sq")])


SERIES_PARTS = [store.Part("data", ("station_id", "ts"), lambda rows, keys: rows.select(*keys, *STORE_COLUMNS), lambda rows: rows),
                store.Part("summary", ("station_id",), summary_parts, merge_summary_parts)]


def merge_series_batches(spark: SparkSession, out: str, below: int | None = None) -> list[str]:
    """Merge the store's batches, or those with fewer than ``below`` rows, into one with few files."""
    return store.merge_batches(spark, os.path.join(out, "store"), SERIES_PARTS, below)


def read_loaded_store(spark: SparkSession, out: str, meta: DataFrame) -> DataFrame:
    """Rows of the stations in ``meta`` from every logged batch, with their source file."""
    return target_readings(store.read_loaded(spark, os.path.join(out, "store"), "data"), meta).select(*STORE_COLUMNS)


def read_loaded_summary(spark: SparkSession, out: str, meta: DataFrame) -> DataFrame:
    """:func:`~roadflow.operators.series.station_summary` of the loaded rows, from the batches' sums alone."""
    parts = target_readings(store.read_loaded(spark, os.path.join(out, "store"), "summary"), meta)
    mean = F.try_divide("length_sum", "n_length")
    variance = F.try_divide("length_sq", "n_length") - mean * mean
    return merge_summary_parts(parts).select(
        "station_id", "first_day", "last_day", F.col("n").alias("total_observations"),
        F.when(variance.isNotNull(), F.bround(F.sqrt(F.greatest(variance, F.lit(0.0))), 2)).alias("length_std"))


def files_per_station(spark: SparkSession, out: str) -> DataFrame:
    """(station_id, n_files): how many data files hold rows of each station."""
    rows = store.read_loaded(spark, os.path.join(out, "store"), "data")
    return rows.select("station_id", F.input_file_name().alias("file")).distinct().groupBy("station_id").agg(
        F.count("*").alias("n_files"))


def series_store_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load each daily file as a batch of its own, merge the batches, and report what the store holds per station.

    ``files_before`` and ``files_after`` tell over how many files a station's
    rows were spread before and after the merge, which changes no row.
    """
    out = new_run_dir(spark, "series_store_compaction")
    meta = tables.snapshots(spark, folder)
    load_arrivals(tables.readings(spark, folder), out, per_file=True)
    before = store.written(files_per_station(spark, out).withColumnRenamed("n_files", "files_before"), os.path.join(out, "files_before"))
    merge_series_batches(spark, out)
    after = files_per_station(spark, out).withColumnRenamed("n_files", "files_after")
    held = read_loaded_store(spark, out, meta).groupBy("station_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("source_file").alias("n_source_files"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.sum("total_flow").alias("total_flow"))
    return held.join(before, "station_id").join(after, "station_id")


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary written with the latest full build."""
    return store.read_version(spark, os.path.join(out, "summary"))


SERIES_STORE_JOB_SQL = """
SELECT station_id, ts, district, fwy, dir, lane_type, length, samples, observed, total_flow, avg_occ,
       CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed
FROM detector_readings WHERE station_id IN (SELECT station_id FROM station_snapshots)
"""

# The table as it stands in the store; how its rows are spread over files is no property of the data.
SERIES_STORE_CONTENT_SQL = """
SELECT station_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_source_files, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(total_flow) AS total_flow
FROM detector_readings WHERE station_id IN (SELECT station_id FROM station_snapshots) GROUP BY station_id
"""
