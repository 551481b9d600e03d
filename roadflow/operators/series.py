"""Per-station series: selections, summaries, gap filling, hourly profiles, day vectors.

Readings are the fact table (one row per station and 5-minute slot, with a
hot station that may hold a large share of all rows). Every aggregation
here is keyed by station *and* a time part, or is a mergeable aggregate, so
map-side partial aggregation absorbs the skew before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.time import SLOT_MINUTES, on_dates
from roadflow.session import station_keys
from roadflow.sources.tables import READING_FIELDS


def station_series(readings: DataFrame, station_ids: DataFrame) -> DataFrame:
    """The 12 station-level fields of the stations in ``station_ids`` (a one-column frame)."""
    return readings.join(station_keys(station_ids), "station_id", "left_semi") \
        .select(*READING_FIELDS)


def readings_on_dates(readings: DataFrame, start, end, weekdays: Iterable[int] | None = None,
                      step: int = 1) -> DataFrame:
    """Readings whose date is in the inclusive range, on ``weekdays`` (Sunday 0), every ``step`` days."""
    return readings.where(on_dates("ts", start, end, weekdays, step))


def target_readings(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Readings of the stations listed in ``targets`` (semi-join on ``station_id``)."""
    return readings.join(station_keys(targets), "station_id", "left_semi")


def station_summary(readings: DataFrame) -> DataFrame:
    """First day, last day, row count and population std of length (2 places, half-even)."""
    return readings.groupBy("station_id").agg(
        F.min(F.to_date("ts")).alias("first_day"),
        F.max(F.to_date("ts")).alias("last_day"),
        F.count("*").alias("total_observations"),
        F.bround(F.stddev_pop("length"), 2).alias("length_std"))


def slot_grid(spans: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """``station_id, ts`` for every slot of every day from ``first_day`` to ``last_day``.

    Days are exploded first and slots second, so the grid is generated in
    parallel across station-days rather than per station.
    """
    per_day = 24 * 60 // slot_minutes
    days = spans.select("station_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    slots = days.select("station_id", "day",
                        F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("slot"))
    return slots.select(
        "station_id",
        F.timestamp_add("MINUTE", F.col("slot") * slot_minutes, F.col("day").cast("timestamp_ntz")).alias("ts"))


def fill_gaps(readings: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Readings on a full 5-minute grid over each station's active days.

    The grid spans each station's first to last reading date. Readings whose
    ``ts`` equals a slot are joined to it (several equal-ts readings give
    several rows); readings off the grid are dropped; missing slots get NULL
    measures. The join is keyed on (station, ts), so a hot station spreads
    over all shuffle partitions.
    """
    measures = measures or ["total_flow", "avg_speed", "samples", "observed"]
    spans = readings.groupBy("station_id").agg(F.min(F.to_date("ts")).alias("first_day"),
                                               F.max(F.to_date("ts")).alias("last_day"))
    grid = slot_grid(spans)
    return grid.join(readings.select("station_id", "ts", *measures), ["station_id", "ts"], "left")


def hourly_flow_sums(readings: DataFrame) -> DataFrame:
    """``station_id, day, hour, flow_sum`` (sum of non-null flow; NULL when the hour has none)."""
    return readings.groupBy("station_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")) \
        .agg(F.sum("total_flow").alias("flow_sum"))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Average hourly flow per station over the dates present in ``readings``."""
    return (hourly_flow_sums(readings).where(F.col("flow_sum").isNotNull())
            .groupBy("station_id", "hour")
            .agg(F.avg("flow_sum").alias("avg_flow"), F.count("*").alias("n_days")))


def peak_hours(profile: DataFrame) -> DataFrame:
    """Busiest hour per station from :func:`hourly_profile`; ties go to the lowest hour."""
    best = F.max(F.struct(F.col("avg_flow"), (-F.col("hour")).alias("neg_hour")))
    return (profile.groupBy("station_id")
            .agg(best.alias("best"), F.count("avg_flow").alias("n_hours"))
            .select("station_id", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("best.avg_flow").alias("peak_flow"), "n_hours"))


def flow_by_hour() -> Column:
    """Aggregate: the 24 hourly flow sums of a day, NULL for an hour without flow."""
    h = F.hour("ts")
    return F.array(*[F.sum(F.when(h == i, F.col("total_flow"))).cast("double") for i in range(24)])


def day_vectors(readings: DataFrame) -> DataFrame:
    """Per station and day with all 24 hourly flow sums: ``raw`` and ``z`` (within-day z-score)."""
    return scaled_day_vectors(readings.groupBy("station_id", F.to_date("ts").alias("day"))
                              .agg(flow_by_hour().alias("raw")))


def scaled_day_vectors(days: DataFrame) -> DataFrame:
    """Add ``z`` to station-days whose ``raw`` has all 24 sums; other days are left out.

    The z-score uses the population std of the day's values, and a flat day
    becomes 24 zeros.
    """
    days = days.where(F.forall("raw", lambda x: x.isNotNull()))
    mean = F.aggregate("raw", F.lit(0.0), lambda a, x: a + x) / 24.0
    days = days.withColumn("_mean", mean)
    var = F.aggregate("raw", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean"))) / 24.0
    days = days.withColumn("_std", F.sqrt(var))
    z = F.transform("raw", lambda x: F.when(F.col("_std") == 0, F.lit(0.0))
                    .otherwise(F.try_divide(x - F.col("_mean"), F.col("_std"))))
    return days.select("station_id", "day", "raw", z.alias("z"))


def daily_series(readings: DataFrame, field: str = "total_flow") -> DataFrame:
    """One field as a (ts, value) array per station and day, ordered by ts then value (NULL first).

    A group is one station-day, bounded by the slots of a day however many
    rows the station reports in total.
    """
    pts = F.array_sort(F.collect_list(F.struct(F.col("ts").alias("ts"), F.col(field).alias("value"))))
    return readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(pts.alias("points"))
