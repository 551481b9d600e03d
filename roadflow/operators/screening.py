"""Station screening: composable quality rules and their verdicts.

A rule is a pass condition where NULL means "no verdict". What the rules
look at is left-joined to the full list of stations once, so a station
without readings is still judged. :func:`verdicts` applies rules in the order
given and records every failure (or only the first).

The readings-based rules (date range, missing data, observed share) all
derive from one per-station facts table built in a single pass over the
readings: readings -> station-day (hour bitmask, observed sums) -> station.
That pass is the only one that touches the fact table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.geo import KM_TO_DEG, near_outline

ALL_HOURS = 24


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d).replace("/", "-"))


def listed_day(day: str | Column, start, end, weekdays: Iterable[int] | None = None) -> Column:
    """Predicate on a date column: inside the inclusive range and on ``weekdays`` (Sunday 0)."""
    d = F.col(day) if isinstance(day, str) else day
    pred = (d >= F.lit(_date(start))) & (d <= F.lit(_date(end)))
    if weekdays is not None:
        pred = pred & (F.dayofweek(d) - 1).isin(sorted({int(w) for w in weekdays}))
    return pred


def station_day_facts(readings: DataFrame, *more: Column) -> DataFrame:
    """Per station and date: a bitmask of hours with non-null flow, observed sums, and any ``more`` aggregates."""
    hour_bit = F.when(F.col("total_flow").isNotNull(), F.pow(F.lit(2), F.hour("ts")).cast("int"))
    return readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.coalesce(F.bit_or(hour_bit), F.lit(0)).alias("hours_mask"),
        F.sum("observed").alias("obs_sum"),
        F.count("observed").alias("obs_n"), *more)


def station_facts(readings: DataFrame, start, end, weekdays: Iterable[int] | None,
                  observed_threshold: float) -> DataFrame:
    """Per station, everything the readings-based rules need (see :func:`facts_of_days`)."""
    return facts_of_days(station_day_facts(readings), start, end, weekdays, observed_threshold)


def facts_of_days(days: DataFrame, start, end, weekdays: Iterable[int] | None,
                  observed_threshold: float) -> DataFrame:
    """Per station: first/last reading date and dates with readings; on listed dates, the hours
    with flow, the low-observed dates, the dates with readings and those with flow in every hour."""
    listed = listed_day("day", start, end, weekdays)
    mean_obs = F.try_divide(F.col("obs_sum"), F.col("obs_n"))
    return days.groupBy("station_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.bit_count(F.coalesce(F.bit_or(F.when(listed, F.col("hours_mask"))), F.lit(0))).cast("bigint")
        .alias("n_hours"),
        F.count_if(listed & (F.col("obs_n") > 0) & (mean_obs < observed_threshold)).alias("n_low_days"),
        F.count_if(listed).alias("n_listed_days"),
        F.count_if(listed & (F.bit_count("hours_mask") == ALL_HOURS)).alias("n_full_days"))


def spans_period(start, end) -> Column:
    """First reading date before ``start`` and last one after ``end``; false without readings."""
    return F.coalesce((F.col("first_day") < F.lit(_date(start))) & (F.lit(_date(end)) < F.col("last_day")),
                      F.lit(False))


def has_every_hour() -> Column:
    """Each hour of the day has flow on some listed date; false without readings."""
    return F.coalesce("n_hours", F.lit(0)) == ALL_HOURS


def well_observed() -> Column:
    """No listed date is below the observed threshold; true without readings."""
    return F.coalesce("n_low_days", F.lit(0)) == 0


def with_link_flag(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``mapped``: the station has at least one road-network link."""
    mapped = links.select("station_id").distinct().withColumn("mapped", F.lit(True))
    return stations.join(mapped, "station_id", "left").withColumn("mapped", F.coalesce("mapped", F.lit(False)))


def with_boundary_flag(stations: DataFrame, meta: DataFrame, areas: DataFrame, buffer_km: float = 10.0) -> DataFrame:
    """Add ``near_boundary``: a known location lies within ``buffer_km`` of an area outline, on either side.

    Distance is planar in degrees with 1 km taken as 0.01 degree.
    """
    locs = meta.select("station_id", "latitude", "longitude").distinct()
    near = near_outline(locs, areas, buffer_km * KM_TO_DEG).select("station_id").distinct() \
        .withColumn("near_boundary", F.lit(True))
    return (stations.join(near, "station_id", "left")
            .withColumn("near_boundary", F.coalesce("near_boundary", F.lit(False))))


def rule_date_range(stations: DataFrame, facts: DataFrame, start, end) -> DataFrame:
    """Passes when the first reading date is before ``start`` and the last after ``end`` (strict)."""
    f = stations.join(facts.select("station_id", "first_day", "last_day"), "station_id", "left")
    return f.select("station_id", "first_day", "last_day", spans_period(start, end).alias("passed"))


def rule_link_mapping(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Passes when the station maps to at least one road-network link."""
    return with_link_flag(stations, links).select("station_id", F.col("mapped").alias("passed"))


def rule_missing_data(stations: DataFrame, facts: DataFrame) -> DataFrame:
    """Passes when all 24 hours have non-null flow on some listed date; no readings fails."""
    f = stations.join(facts.select("station_id", "n_hours"), "station_id", "left")
    return f.select("station_id", F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
                    has_every_hour().alias("passed"))


def rule_observed(stations: DataFrame, facts: DataFrame) -> DataFrame:
    """Fails when the daily mean observed share is below the threshold on any listed date."""
    f = stations.join(facts.select("station_id", "n_low_days"), "station_id", "left")
    return f.select("station_id", F.coalesce("n_low_days", F.lit(0)).cast("bigint").alias("n_low_days"),
                    well_observed().alias("passed"))


def rule_boundary(stations: DataFrame, meta: DataFrame, areas: DataFrame, buffer_km: float = 10.0) -> DataFrame:
    """Fails near an area outline; stations far away, or with no coordinates, pass."""
    return with_boundary_flag(stations, meta, areas, buffer_km) \
        .select("station_id", (~F.col("near_boundary")).alias("passed"))


def verdicts(judged: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str] = ()) -> DataFrame:
    """Apply named pass conditions over the columns of ``judged``, one row per station, in order.

    Returns ``station_id, verdict, reasons, first_reason`` and the columns
    ``keep``: ``removed`` if any rule fails; otherwise ``kept`` if any rule
    passes; otherwise ``undecided``. ``reasons`` lists failing rules in rule order.
    """
    reasons = F.array_compact(F.array(*[F.when(~passed, F.lit(name)) for name, passed in rules]))
    any_pass = F.greatest(F.lit(False), *[passed for _, passed in rules])
    verdict = (F.when(F.size("reasons") > 0, F.lit("removed"))
               .when(F.col("_any_pass"), F.lit("kept")).otherwise(F.lit("undecided")))
    df = judged.select("station_id", *keep, reasons.alias("reasons"), any_pass.alias("_any_pass"))
    return df.select("station_id", verdict.alias("verdict"), "reasons", F.get("reasons", F.lit(0)).alias("first_reason"),
                     *keep)


def screen(stations: DataFrame, rules: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Verdicts from rules given as tables ``(station_id, passed)``, each made by its own query.

    Rules that share their inputs are cheaper as conditions over one joined table: see :func:`verdicts`.
    """
    df = stations.select("station_id").distinct()
    for i, (_, rule) in enumerate(rules):
        df = df.join(rule.select("station_id", F.col("passed").alias(f"_p{i}")), "station_id", "left")
    return verdicts(df, [(name, F.col(f"_p{i}")) for i, (name, _) in enumerate(rules)])


def area_stations(members: DataFrame, facts: DataFrame, links: DataFrame, meta: DataFrame, areas: DataFrame,
                  buffer_km: float = 10.0) -> DataFrame:
    """What the rules look at, for each ``(area_id, station_id)`` of ``members``.

    ``near_boundary`` is about the outline of the row's own area; a station chosen for two areas has a row for each.
    """
    locs = meta.select("station_id", "latitude", "longitude").distinct().join(members.select("station_id").distinct(), "station_id", "left_semi")
    near = near_outline(locs, areas, buffer_km * KM_TO_DEG).withColumn("near_boundary", F.lit(True))
    chosen = members.join(near, ["area_id", "station_id"], "left").withColumn("near_boundary", F.coalesce("near_boundary", F.lit(False)))
    return with_link_flag(chosen.join(facts, "station_id", "left"), links)


def reasons_log_by_order(screened: DataFrame, rule_order: Sequence[str], keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """One row per removed station (``keys``) and failed rule, with the rule's 1-based position in ``rule_order``."""
    pos = F.array_position(F.array(*[F.lit(r) for r in rule_order]), F.col("rule")).cast("int")
    return (screened.select(*keys, F.explode("reasons").alias("rule"))
            .select(*keys, pos.alias("rule_pos"), "rule"))
