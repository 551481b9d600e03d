"""Station catalogue: distinct locations, stable and moving stations, county sites.

A station's locations are its distinct (latitude, longitude) pairs, compared
exactly. A NULL coordinate counts as a location of its own, so a history A
then NULL moves while NULL then NULL does not. Snapshot metadata is a small
dimension (a few rows per station), so these are cheap aggregations keyed by
station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCATION = ["station_id", "latitude", "longitude"]


def station_locations(meta: DataFrame) -> DataFrame:
    """Distinct (station, latitude, longitude) with the date each was first seen."""
    return meta.groupBy(*LOCATION).agg(F.min("snapshot_date").alias("first_seen"))


def location_counts(meta: DataFrame) -> DataFrame:
    """``station_id, n_locations`` (NULL-aware distinct locations per station)."""
    return (meta.select(*LOCATION).distinct()
            .groupBy("station_id").agg(F.count("*").alias("n_locations")))


def stable_stations(meta: DataFrame) -> DataFrame:
    """Every snapshot row, repeats kept, of stations with exactly one location."""
    ids = location_counts(meta).where(F.col("n_locations") == 1).select("station_id")
    return meta.join(ids, "station_id", "left_semi")


def moving_stations(meta: DataFrame) -> DataFrame:
    """Every snapshot row, repeats kept, of stations with two or more locations."""
    ids = moving_station_ids(meta)
    return meta.join(ids, "station_id", "left_semi")


def moving_station_ids(meta: DataFrame) -> DataFrame:
    return location_counts(meta).where(F.col("n_locations") > 1).select("station_id")


def stable_station_ids(meta: DataFrame) -> DataFrame:
    return location_counts(meta).where(F.col("n_locations") == 1).select("station_id")


def stability_counts(meta: DataFrame) -> DataFrame:
    """One row: ``n_stable``, ``n_moving`` distinct stations."""
    return location_counts(meta).agg(
        F.count_if(F.col("n_locations") == 1).alias("n_stable"),
        F.count_if(F.col("n_locations") > 1).alias("n_moving"))


def station_catalogue(meta: DataFrame) -> DataFrame:
    """One row per station: locations, moving flag and snapshot span."""
    per_station = meta.groupBy("station_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("n_snapshots"))
    return (per_station.join(location_counts(meta), "station_id")
            .select("station_id", "n_locations", (F.col("n_locations") > 1).alias("moving"),
                    "first_snapshot", "last_snapshot", "n_snapshots"))


def snapshots_between(meta: DataFrame, start: str | dt.date | None = None,
                      end: str | dt.date | None = None) -> DataFrame:
    """Snapshot rows with ``start <= snapshot_date <= end``; each given bound applies alone."""
    df = meta
    if start is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(str(end)).cast("date"))
    return df


def county_sites(meta: DataFrame, county: int) -> DataFrame:
    """Distinct (latitude, longitude, dir, fwy, lane_type) among rows of one county."""
    return (meta.where(F.col("county") == county)
            .select("latitude", "longitude", "dir", "fwy", "lane_type").distinct())


def latest_locations(meta: DataFrame) -> DataFrame:
    """Each station's location in its latest snapshot (ties: any equal-date row)."""
    return (meta.groupBy("station_id")
            .agg(F.max_by(F.struct("latitude", "longitude"), "snapshot_date").alias("loc"))
            .select("station_id", F.col("loc.latitude").alias("latitude"),
                    F.col("loc.longitude").alias("longitude")))


def location_periods(meta: DataFrame) -> DataFrame:
    """The successive locations of every station that moved, each from its first snapshot to the next move.

    Snapshots without coordinates are skipped. A station that returns has a
    period for each stay. ``valid_to`` is NULL for the last one. Returns
    ``station_id, period_no, valid_from, valid_to, latitude, longitude``.
    """
    by_date = Window.partitionBy("station_id").orderBy("snapshot_date")
    here = F.struct("latitude", "longitude")
    known = (meta.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select(*LOCATION, "snapshot_date").distinct())
    starts = (known.withColumn("_before", F.lag(here).over(by_date))
              .where(F.col("_before").isNull() | (F.col("_before") != here)))
    return (starts.select("station_id", F.row_number().over(by_date).alias("period_no"),
                          F.col("snapshot_date").alias("valid_from"),
                          F.date_sub(F.lead("snapshot_date").over(by_date), 1).alias("valid_to"),
                          "latitude", "longitude", F.count("*").over(Window.partitionBy("station_id")).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))
