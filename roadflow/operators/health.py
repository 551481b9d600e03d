"""Detector health: the share of good lanes per station and day, and views of it.

A lane report with status 0 is good; statuses 1-9 are fault codes; a NULL
status counts as not good. Repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAULT_CODES = list(range(1, 10))


def daily_health(health: DataFrame) -> DataFrame:
    """``station_id, report_date, n_lanes, n_good, health``."""
    return (health.groupBy("station_id", "report_date")
            .agg(F.count("*").alias("n_lanes"), F.count_if(F.col("status") == 0).alias("n_good"))
            .withColumn("health", F.try_divide(F.col("n_good"), F.col("n_lanes"))))


def health_with_year_average(health: DataFrame) -> DataFrame:
    """Daily health plus the station's plain mean over its reported days of the same year.

    The window is keyed by station and year over already-aggregated daily
    rows, so a group holds at most 366 rows.
    """
    from pyspark.sql import Window
    d = daily_health(health)
    w = Window.partitionBy("station_id", F.year("report_date"))
    return d.select("station_id", "report_date", "health", F.avg("health").over(w).alias("year_avg"))


def health_matrix(health: DataFrame, year: int) -> DataFrame:
    """Per station: ``days`` (one value per date of ``year``, NULL when unreported) and ``year_avg``."""
    first = dt.date(year, 1, 1)
    n_days = (dt.date(year + 1, 1, 1) - first).days
    d = daily_health(health.where(F.year("report_date") == year))
    per_station = d.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.date_diff("report_date", F.lit(first)).alias("k"), F.col("health")))).alias("_m"),
        F.avg("health").alias("year_avg"))
    days = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)), lambda i: F.col("_m")[i])
    return per_station.select("station_id", days.alias("days"), "year_avg")


def health_series(health: DataFrame) -> DataFrame:
    """Per station and year, date-ordered ``(report_date, health)`` points."""
    d = daily_health(health)
    pts = F.array_sort(F.collect_list(F.struct("report_date", "health")))
    return d.groupBy("station_id", F.year("report_date").alias("year")).agg(pts.alias("points"))


def fault_code_counts(health: DataFrame, codes: DataFrame) -> DataFrame:
    """Lane-days and stations per report date and status, labelled from the status dictionary."""
    counts = health.groupBy("report_date", "status").agg(
        F.count("*").alias("n_lanes"), F.count_distinct("station_id").alias("n_stations"))
    labels = codes.select(F.col("code").alias("status"), "label")
    return counts.join(labels, "status", "left").select("report_date", "status", "label", "n_lanes", "n_stations")


def station_fault_days(health: DataFrame, codes: DataFrame) -> DataFrame:
    """Per station: reported days, days with a fault, and the most frequent fault code.

    One aggregation per station carries a count per fault code; the top code
    (ties to the lowest) is picked inside the row.
    """
    st = F.col("status")
    fault = st.between(1, 9)
    per_code = F.array(*[F.struct(F.count_if(st == c).alias("n"), F.lit(-c).alias("neg"))
                         for c in FAULT_CODES])
    agg = health.groupBy("station_id").agg(
        F.count_distinct("report_date").alias("n_days"),
        F.count_distinct(F.when(fault, F.col("report_date"))).alias("n_fault_days"),
        F.array_max(per_code).alias("_top"))
    agg = agg.withColumn("top_code", F.when(F.col("_top.n") > 0, (-F.col("_top.neg")).cast("int")))
    labels = codes.select(F.col("code").alias("top_code"), F.col("label").alias("top_label"))
    return agg.join(labels, "top_code", "left").select("station_id", "n_days", "n_fault_days", "top_code",
                                                       "top_label")


def completeness(readings: DataFrame) -> DataFrame:
    """Per station and date: distinct 5-minute slots with a reading / 288."""
    from roadflow.functions.time import slot_start
    return (readings.groupBy("station_id", F.to_date("ts").alias("day"))
            .agg((F.count_distinct(slot_start("ts")) / 288.0).alias("completeness")))


def health_vs_completeness(health: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily health and reading completeness per station-day, full outer join."""
    h = daily_health(health).select("station_id", F.col("report_date").alias("day"), "health")
    return h.join(completeness(readings), ["station_id", "day"], "full_outer")


def area_daily_health(health: DataFrame, members: DataFrame) -> DataFrame:
    """Per area and report date: reporting members and the plain mean of their daily health."""
    d = daily_health(health)
    return (d.join(members, "station_id")
            .groupBy("area_id", "report_date")
            .agg(F.count("*").alias("n_stations"), F.avg("health").alias("mean_health")))


def _code_bit(code):
    """The bit that stands for one fault code in a set of codes kept as an int."""
    return F.pow(F.lit(2), code).cast("int")


def fault_streaks(health: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of consecutive calendar days on which a lane detector reported a fault.

    A detector-day is a fault day when any of its reports carries a fault code
    (1-9). A good or NULL status, or a day without a report, ends the run.
    Returns ``station_id, detector_id, lane, start_date, end_date, n_days,
    codes`` (the distinct fault codes seen in the run, ascending) for runs of
    at least ``min_days`` days.

    Rows are hash-partitioned once by detector; the day reduction, the
    gaps-and-islands window and the run aggregation all reuse that layout, so
    the job shuffles once. A detector has at most one row per day after the
    reduction, so no group grows beyond the number of days covered.
    """
    from pyspark.sql import Window
    detector = ["station_id", "detector_id"]
    days = (health.where(F.col("status").between(1, 9))
            .repartition(*detector)
            .groupBy(*detector, "report_date")
            .agg(F.min("lane").alias("lane"),
                 F.bit_or(_code_bit(F.col("status"))).alias("mask")))
    order = Window.partitionBy(*detector).orderBy("report_date")
    island = F.date_diff("report_date", F.lit(dt.date(1970, 1, 1))) - F.row_number().over(order)
    runs = (days.withColumn("_island", island)
            .groupBy(*detector, "_island")
            .agg(F.min("lane").alias("lane"), F.min("report_date").alias("start_date"),
                 F.max("report_date").alias("end_date"), F.count("*").alias("n_days"),
                 F.bit_or("mask").alias("mask")))
    codes = F.filter(F.array(*[F.lit(c) for c in FAULT_CODES]),
                     lambda c: F.col("mask").bitwiseAND(_code_bit(c)) != 0)
    return (runs.where(F.col("n_days") >= min_days)
            .select(*detector, "lane", "start_date", "end_date", "n_days", codes.alias("codes")))


def incident_summary(drops: DataFrame, streaks: DataFrame) -> DataFrame:
    """Per station and month, flow-drop hours that a detector fault explains and those that it does not.

    ``drops`` has ``station_id, hour_start`` (see :func:`~roadflow.operators.flows.flow_drops`),
    ``streaks`` comes from :func:`fault_streaks`. A streak overlaps its
    station's drops on any of its dates. Returns ``station_id, month, n_drops,
    n_fault_drops, n_incident_drops, n_streaks, longest_streak``.

    Streaks are spread over their dates, so the overlap is an equality join on
    station and date. The streaks of one station-day are at most its lanes.
    """
    drop_days = drops.groupBy("station_id", F.to_date("hour_start").alias("day")).agg(F.count("*").alias("n"))
    faults = streaks.select("station_id", "detector_id", "start_date", "n_days",
                            F.explode(F.sequence("start_date", "end_date")).alias("day"))
    fault_days = faults.groupBy("station_id", "day").agg(
        F.collect_list(F.struct("n_days", "detector_id", "start_date")).alias("streaks"))
    months = drop_days.join(fault_days, ["station_id", "day"], "left").groupBy(
        "station_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("n").alias("n_drops"),
        F.sum(F.when(F.col("streaks").isNotNull(), F.col("n")).otherwise(0)).alias("n_fault_drops"),
        F.array_distinct(F.flatten(F.collect_list("streaks"))).alias("_streaks"))
    return months.select("station_id", "month", "n_drops", "n_fault_drops",
                         (F.col("n_drops") - F.col("n_fault_drops")).alias("n_incident_drops"),
                         F.size("_streaks").cast("bigint").alias("n_streaks"),
                         F.coalesce(F.array_max("_streaks")["n_days"], F.lit(0)).cast("int").alias("longest_streak"))


def lane_fault_audit(health: DataFrame, readings: DataFrame) -> DataFrame:
    """Each lane detector's reported status beside the flow its lane recorded that day.

    ``mismatch`` marks a fault report for a lane that counted vehicles, and a
    good report for a lane that counted none while its station reported.

    Readings are added up per station, date and lane with map-side partial
    sums; position 0 stands for the reading itself, so one pass counts the
    readings too. The sums of one station-day then fit one row.
    """
    lanes = F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce("lane_flow", F.array().cast("array<bigint>")))
    by_lane = (readings.select("station_id", F.to_date("ts").alias("report_date"), F.posexplode(lanes).alias("lane", "flow"))
               .groupBy("station_id", "report_date", "lane").agg(F.count("*").alias("n"), F.sum("flow").alias("flow")))
    days = by_lane.groupBy("station_id", "report_date").agg(
        F.max(F.when(F.col("lane") == 0, F.col("n"))).alias("n_readings"),
        F.map_from_entries(F.collect_list(F.struct("lane", "flow"))).alias("_flows"))
    reports = health.select("detector_id", "report_date", "station_id", "lane", "status").distinct()
    flow, n = F.col("lane_flow"), F.col("n_readings")
    silent = (F.col("status") == 0) & (n > 0) & (F.coalesce(flow, F.lit(0)) == 0)
    wrong_fault = F.col("status").between(1, 9) & (F.coalesce(flow, F.lit(0)) > 0)
    return (reports.join(days, ["station_id", "report_date"], "left")
            .select("detector_id", "report_date", "station_id", "lane", "status",
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    F.when(F.col("lane") > 0, F.try_element_at("_flows", F.col("lane"))).alias("lane_flow"))
            .withColumn("mismatch", F.coalesce(silent | wrong_fault, F.lit(False))))
