"""Streaming rollup, daily health, feed completeness and raw-line ingest.

Inputs are streaming DataFrames; :func:`read_table_stream` makes one from a
folder of Parquet files with the schema taken from the files themselves.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import harmonic_parts, harmonic_speed, merge_harmonic_parts
from roadflow.functions.time import hour_start, minute_of_day
from roadflow.session import new_run_dir
from roadflow.streaming.sinks import BucketTable, batch_folder_writer, read_batches, run_available

SLOT_WORD_BITS = 60  # 288 five-minute slots as five 60-bit words (powers of two stay exact)


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``name.parquet`` in ``folder``, be it one file or a folder of files."""
    path = f"{folder}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if [os.path.basename(f) for f in table.inputFiles()] == [f"{name}.parquet"]:
        # A stream watches folders, so a single file is picked from the one it lies in.
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), folder
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def hourly_rollup_parts(readings: DataFrame) -> DataFrame:
    """Mergeable sums per station and hour of the readings in one micro-batch."""
    return readings.groupBy("station_id", hour_start("ts").alias("bucket_start")).agg(
        F.count("*").alias("n_rows"), F.sum("total_flow").alias("total_flow"), *harmonic_parts())


def merge_hourly_rollup(parts: DataFrame) -> DataFrame:
    """Sums of several micro-batches added up per station and hour."""
    return parts.groupBy("station_id", "bucket_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_flow").alias("total_flow"), *merge_harmonic_parts())


def daily_health_parts(lanes: DataFrame) -> DataFrame:
    """Lane counts per station and report date in one micro-batch."""
    return lanes.groupBy("station_id", "report_date").agg(
        F.count("*").alias("n_lanes"), F.count_if(F.col("status") == 0).alias("n_good"))


def merge_daily_health(parts: DataFrame) -> DataFrame:
    """Lane counts of several micro-batches added up per station and report date."""
    return parts.groupBy("station_id", "report_date").agg(F.sum("n_lanes").alias("n_lanes"), F.sum("n_good").alias("n_good"))


def feed_gaps_parts(readings: DataFrame) -> DataFrame:
    """Bit masks of the 5-minute slots and of the hours with flow per station-day in one micro-batch."""
    slot = (minute_of_day("ts") / 5).cast("int")
    words = []
    for w in range(5):
        bit = F.pow(F.lit(2), slot - w * SLOT_WORD_BITS).cast("bigint")
        in_word = (slot >= w * SLOT_WORD_BITS) & (slot < (w + 1) * SLOT_WORD_BITS)
        words.append(F.coalesce(F.bit_or(F.when(in_word, bit)), F.lit(0).cast("bigint")).alias(f"m{w}"))
    hour_bit = F.when(F.col("total_flow").isNotNull(), F.pow(F.lit(2), F.hour("ts")).cast("int"))
    return readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        *words, F.coalesce(F.bit_or(hour_bit), F.lit(0)).alias("hmask"))


def merge_feed_gaps(parts: DataFrame) -> DataFrame:
    """Bit masks of several micro-batches joined per station-day."""
    masks = [f"m{w}" for w in range(5)] + ["hmask"]
    return parts.groupBy("station_id", "day").agg(*[F.bit_or(m).alias(m) for m in masks])


def feed_gaps(merged: DataFrame) -> DataFrame:
    """Per station-day: distinct slots present, missing slots, hours with flow, completeness."""
    n_slots = sum((F.bit_count(F.col(f"m{w}")) for w in range(1, 5)), F.bit_count(F.col("m0"))).cast("bigint")
    return merged.select("station_id", "day", n_slots.alias("n_slots"),
                         (F.lit(288) - n_slots).cast("bigint").alias("missing_slots"),
                         F.bit_count("hmask").cast("bigint").alias("n_hours"), (n_slots == 288).alias("complete"))


def result_table(stream: DataFrame, parts: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 day: Column, out: str) -> BucketTable:
    """The table below ``out`` that :func:`run_table_query` keeps; it can be read while the stream runs."""
    spark = stream.sparkSession
    schema = parts(spark.createDataFrame([], stream.schema)).schema
    return BucketTable(spark, os.path.join(out, "result"), schema, day, merge)


def run_table_query(stream: DataFrame, parts: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                    day: Column, out: str) -> DataFrame:
    """Add what is available to the result table, micro-batch by micro-batch, and return the table.

    No state is kept between batches, so rows count however late they arrive: they
    change the buckets of their own day. A later call with the same ``out`` resumes.
    """
    table = result_table(stream, parts, merge, day, out)
    run_available(stream, os.path.join(out, "_checkpoint"), lambda rows, batch: table.update(parts(rows), batch))
    return table.read()


def run_append_query(stream: DataFrame, out: str, partition_by=("outcome",)) -> None:
    run_available(stream, os.path.join(out, "_checkpoint"),
                  batch_folder_writer(os.path.join(out, "result"), partition_by))


def streaming_hourly_rollup(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Hourly rollup after the readings table has streamed through; a named ``run_dir`` resumes an earlier run."""
    stream = read_table_stream(spark, folder, "detector_readings")
    out = run_dir or new_run_dir(spark, "streaming_hourly_rollup")
    table = run_table_query(stream, hourly_rollup_parts, merge_hourly_rollup, F.to_date("bucket_start"), out)
    return table.select("station_id", "bucket_start", "n_rows", "total_flow", harmonic_speed().alias("avg_speed"))


def streaming_daily_health(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Daily health after the lane reports have streamed through; a named ``run_dir`` resumes an earlier run."""
    stream = read_table_stream(spark, folder, "lane_health")
    out = run_dir or new_run_dir(spark, "streaming_daily_health")
    table = run_table_query(stream, daily_health_parts, merge_daily_health, F.col("report_date"), out)
    return table.withColumn("health", F.try_divide("n_good", "n_lanes"))


def streaming_feed_gaps(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Completeness per station-day after the readings have streamed through; a named ``run_dir`` resumes."""
    stream = read_table_stream(spark, folder, "detector_readings")
    out = run_dir or new_run_dir(spark, "streaming_feed_gaps")
    return feed_gaps(run_table_query(stream, feed_gaps_parts, merge_feed_gaps, F.col("day"), out))


STREAMING_HOURLY_ROLLUP_SQL = """
WITH r AS (SELECT * REPLACE (CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed)
           FROM detector_readings)
SELECT station_id, date_trunc('hour', ts) AS bucket_start, count(*) AS n_rows, sum(total_flow) AS total_flow,
       CASE WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0
            WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) = 0 THEN NULL
            ELSE sum(total_flow) / sum(CASE WHEN total_flow > 0 AND avg_speed > 0 THEN total_flow / avg_speed END)
       END AS avg_speed
FROM r GROUP BY ALL
"""

STREAMING_DAILY_HEALTH_SQL = """
SELECT station_id, report_date, count(*) AS n_lanes, count(*) FILTER (WHERE status = 0) AS n_good,
       count(*) FILTER (WHERE status = 0) / count(*) AS health
FROM lane_health GROUP BY ALL
"""

STREAMING_FEED_GAPS_SQL = """
SELECT station_id, CAST(ts AS DATE) AS day, count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS n_slots,
       288 - count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS missing_slots,
       count(DISTINCT hour(ts)) FILTER (WHERE total_flow IS NOT NULL) AS n_hours,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) = 288 AS complete
FROM detector_readings GROUP BY ALL
"""
