"""Loading the project's Parquet tables.

``table(spark, folder, name)`` reads ``{folder}/{name}.parquet``. Readings are
normalised once on read: NaN and infinite speeds become NULL, so every
operator sees missing speed as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import clean_speed

READING_FIELDS = ["station_id", "ts", "district", "fwy", "dir", "lane_type", "length",
                  "samples", "observed", "total_flow", "avg_occ", "avg_speed"]

SNAPSHOT_COLUMNS = ["station_id", "fwy", "dir", "district", "county", "city", "state_pm", "abs_pm",
                    "latitude", "longitude", "length", "lane_type", "lanes", "name", "snapshot_date"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Detector readings with NaN speed as NULL; all other columns unchanged."""
    df = table(spark, folder, "detector_readings")
    return df.withColumn("avg_speed", clean_speed("avg_speed"))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "station_snapshots")


def lane_health(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "lane_health")


def health_codes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "health_codes")


def link_map(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "link_map")


def study_areas(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "study_areas")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "listing_pages")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_station_lines")


def area(spark: SparkSession, folder: str, area_id: int) -> DataFrame:
    return study_areas(spark, folder).where(F.col("area_id") == area_id)
