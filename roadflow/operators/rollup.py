"""Time rollups of readings with a flow-weighted harmonic mean speed.

Buckets are tumbling windows by time from an origin (default 1970-01-01
00:00), computed with exact integer arithmetic. Sums and the harmonic-mean
parts are partial aggregates, so a hot station is combined map-side before
the shuffle. Attributes (district, freeway, direction, lane type, length)
come from the earliest row of the bucket (see :func:`earliest_row_key`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.speed import harmonic_parts, harmonic_speed, merge_harmonic_parts
from roadflow.functions.time import EPOCH, bucket_start, ntz

ATTRIBUTES = ["district", "fwy", "dir", "lane_type", "length"]


def earliest_row_key():
    """Ordering that picks a bucket's earliest row; among equal timestamps, a row with a
    known length, then the smallest attribute values, so the choice is deterministic."""
    return F.struct(F.col("ts"), F.col("length").isNull(), F.coalesce(F.col("length"), F.lit(0.0)),
                    F.col("district"), F.col("fwy"), F.col("dir"), F.col("lane_type"))


def rollup_parts(readings: DataFrame, width_minutes: int, origin: str = EPOCH,
                 keys: tuple[str, ...] = ("station_id",), paired: bool = False,
                 with_attributes: bool = False) -> DataFrame:
    """Mergeable per-bucket parts: counts, sums and the harmonic-mean parts."""
    aggs = [F.count("*").alias("n_rows"),
            F.sum("samples").alias("samples"),
            F.sum("total_flow").alias("total_flow"),
            *harmonic_parts(paired=paired)]
    bucket = bucket_start("ts", width_minutes, origin).alias("bucket_start")
    if not with_attributes:
        return readings.groupBy(*keys, bucket).agg(*aggs)
    # Attributes hardly vary within a bucket. Grouping by them keeps the pass over the readings
    # to sums, which are hashed; only its small result is searched for the earliest row.
    by_attributes = readings.groupBy(*keys, bucket, *ATTRIBUTES).agg(*aggs, F.min("ts").alias("ts"))
    return by_attributes.groupBy(*keys, "bucket_start").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "samples", "total_flow")], *merge_harmonic_parts(),
        F.min_by(F.struct(*ATTRIBUTES), earliest_row_key()).alias("_attrs"))


def finish(parts: DataFrame, paired: bool = False) -> DataFrame:
    """Replace harmonic-mean parts with ``avg_speed`` and unpack attributes."""
    out = parts.withColumn("avg_speed", harmonic_speed(paired))
    if "_attrs" in parts.columns:
        out = out.select("*", *[F.col(f"_attrs.{a}").alias(a) for a in ATTRIBUTES]).drop("_attrs")
    return out.drop("hm_num", "hm_den", "hm_zero")


def rollup(readings: DataFrame, width_minutes: int = 60, origin: str = EPOCH,
           paired: bool = False, with_attributes: bool = True) -> DataFrame:
    """Per station and bucket: ``n_rows, samples, total_flow, avg_speed`` (+ attributes)."""
    return finish(rollup_parts(readings, width_minutes, origin, paired=paired,
                               with_attributes=with_attributes), paired)


def bucket_grid(stations: DataFrame, start: str | dt.datetime, end: str | dt.datetime,
                width_minutes: int) -> DataFrame:
    """``station_id, bucket_start`` for every bucket from ``start`` to ``end`` inclusive."""
    a, b = ntz(start), ntz(end)
    n = F.timestamp_diff("MINUTE", a, b) / width_minutes
    idx = F.explode(F.sequence(F.lit(0), F.floor(n).cast("int")))
    return stations.select("station_id", idx.alias("_i")).select(
        "station_id", F.timestamp_add("MINUTE", F.col("_i") * width_minutes, a).alias("bucket_start"))


def dense_rollup(readings: DataFrame, width_minutes: int, grid_start: str, grid_end: str,
                 origin: str = EPOCH) -> DataFrame:
    """Rollup on a full bucket grid for every station with readings.

    Readings are aggregated first; only the aggregate is joined to the grid,
    so the empty buckets cost grid rows, not reading rows. Empty buckets have
    NULL measures and ``n_rows`` 0.
    """
    agg = rollup(readings, width_minutes, origin, with_attributes=False)
    stations = readings.select("station_id").distinct()
    grid = bucket_grid(stations, grid_start, grid_end, width_minutes)
    return (grid.join(agg, ["station_id", "bucket_start"], "left")
            .select("station_id", "bucket_start", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "samples", "total_flow", "avg_speed"))
