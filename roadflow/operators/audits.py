"""Feed audits: late rows, repeated and conflicting readings, coverage, volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadflow.functions.time import file_date
from roadflow.session import station_keys


def late_rows_audit(readings: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows dated before the file date, and how late they are."""
    df = readings.withColumns({"file_date": file_date("source_file"), "_day": F.to_date("ts")})
    late = F.col("_day") < F.col("file_date")
    return df.groupBy("source_file", "file_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.date_diff("file_date", "_day"))), F.lit(0)).cast("int")
        .alias("max_days_late"),
        F.count_distinct(F.when(late, F.col("station_id"))).alias("n_late_stations"))


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of all columns, which may be arrays of plain values.

    Spark's hash skips NULLs, so each value goes in with a flag, and each array with its size.
    """
    parts = []
    for field in df.schema:
        c = F.col(field.name)
        if isinstance(field.dataType, ArrayType):
            parts += [F.size(c), F.transform(c, lambda x: F.struct(x.isNull(), x))]
        else:
            parts += [c.isNull(), c]
    return F.xxhash64(*parts)


def duplicate_readings_audit(readings: DataFrame) -> DataFrame:
    """Per station with repeats: exact repeated rows and timestamps with conflicting rows.

    A 64-bit hash of the whole row stands for it (NULL differs from any value,
    NaN equals NaN), so the shuffle carries a key and a hash instead of every
    lane array; groups hash on (station, ts), so a hot station spreads across
    partitions. Only rows of one station and timestamp are ever compared.
    """
    rows = readings.select("station_id", "ts", row_hash(readings).alias("_row"))
    distinct_rows = rows.groupBy("station_id", "ts", "_row").agg(F.count("*").alias("_copies"))
    per_ts = distinct_rows.groupBy("station_id", "ts").agg(
        F.count("*").alias("_variants"), F.sum(F.col("_copies") - 1).alias("_repeats"))
    out = per_ts.groupBy("station_id").agg(
        F.sum("_repeats").cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("_variants") >= 2).alias("n_conflicting_ts"))
    return out.where((F.col("n_exact_repeats") > 0) | (F.col("n_conflicting_ts") > 0))


def readings_without_metadata(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Stations with readings but no snapshot row, with their volume and time span."""
    return (readings.join(station_keys(meta), "station_id", "left_anti")
            .groupBy("station_id")
            .agg(F.count("*").alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def daily_volume(readings: DataFrame) -> DataFrame:
    """Per station and date: readings and total flow."""
    return readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_rows"), F.sum("total_flow").alias("total_flow"))


def daily_observed_means(readings: DataFrame) -> DataFrame:
    """Per station and date: mean of non-null observed, rows, and rows with NULL observed."""
    return readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.avg("observed").alias("mean_observed"), F.count("*").alias("n_rows"),
        F.count_if(F.col("observed").isNull()).alias("n_null"))


def approx_speed_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact count and approximate 5th, 50th and 95th speed percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot station is summarised map-side; returned values are actual speeds,
    with rank error about 1 / ``accuracy`` of the count.
    """
    s = F.col("avg_speed")
    pct = F.percentile_approx(s, [0.05, 0.5, 0.95], accuracy)
    return (readings.where(s.isNotNull()).groupBy("station_id")
            .agg(F.count("*").alias("n"), pct.alias("_p"))
            .select("station_id", "n", F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"),
                    F.col("_p")[2].alias("p95")))


def approx_daily_active_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date and freeway: exact readings and approximate distinct stations (HyperLogLog++)."""
    return readings.groupBy(F.to_date("ts").alias("day"), "fwy").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("station_id", rsd).alias("n_stations"))


def coverage_calendar(readings: DataFrame, health: DataFrame) -> DataFrame:
    """Per station and week (starting Sunday): reading coverage next to detector health.

    Returns ``station_id, week_start, n_reading_days, n_complete_days,
    n_health_days, mean_health, n_fault_days``. A reading day has at least one
    reading; it is complete when every hour of the day has a flow value. A
    health day has at least one lane report; its health is the share of good
    reports, and it is a fault day when any report carries a fault code.

    Both inputs are first reduced to station-days (readings through the
    hourly bitmask, with map-side partial aggregation for hot stations). The
    two station-day tables are hash-partitioned on the same keys, so the full
    outer join between them adds no shuffle; only the small weekly totals do.
    """
    from roadflow.operators.screening import station_day_facts
    all_hours = (1 << 24) - 1
    reading_days = station_day_facts(readings).select(
        "station_id", "day", (F.col("hours_mask") == all_hours).alias("complete"))
    status = F.col("status")
    health_days = health.groupBy("station_id", F.col("report_date").alias("day")).agg(
        F.try_divide(F.count_if(status == 0), F.count("*")).alias("health"),
        (F.count_if(status.between(1, 9)) > 0).alias("fault"))
    days = reading_days.join(health_days, ["station_id", "day"], "full")
    week_start = F.date_sub("day", F.dayofweek("day") - 1)
    return days.groupBy("station_id", week_start.alias("week_start")).agg(
        F.count("complete").alias("n_reading_days"),
        F.count_if("complete").alias("n_complete_days"),
        F.count("health").alias("n_health_days"),
        F.avg("health").alias("mean_health"),
        F.count_if("fault").alias("n_fault_days"))
