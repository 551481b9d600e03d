"""Network flows: per link, per corridor and per study area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.speed import harmonic_parts, harmonic_speed
from roadflow.functions.time import hour_start
from roadflow.session import station_keys


def link_daily_flow(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Daily flow per road-network link; a station with two links counts fully on each.

    Readings are first reduced to station-days (partial aggregation absorbs
    hot stations), and only that small table meets the link map.
    """
    per_station_day = readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.sum("total_flow").alias("flow"), F.count("*").alias("rows"))
    return (per_station_day.join(links.select("station_id", "link_id"), "station_id")
            .groupBy("link_id", "day")
            .agg(F.sum("flow").alias("total_flow"), F.count_distinct("station_id").alias("n_stations"),
                 F.sum("rows").alias("n_rows")))


def corridor_daily_flow(readings: DataFrame) -> DataFrame:
    """Daily flow, stations and mainline flow per freeway and direction as recorded on readings."""
    return readings.groupBy("fwy", "dir", F.to_date("ts").alias("day")).agg(
        F.sum("total_flow").alias("total_flow"),
        F.count_distinct("station_id").alias("n_stations"),
        F.sum(F.when(F.col("lane_type") == "ML", F.col("total_flow"))).alias("mainline_flow"))


def area_hourly_flow(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Hourly flow and harmonic mean speed per area over member stations.

    Readings of other stations are dropped in the scan stage. The rest is rolled
    up per station and hour, then joined to the (area, station) membership.
    """
    inside = readings.join(station_keys(members), "station_id", "left_semi")
    per_station = inside.groupBy("station_id", hour_start("ts").alias("bucket_start")).agg(
        F.sum("total_flow").alias("flow"), *harmonic_parts())
    return (per_station.join(members.select("area_id", "station_id"), "station_id")
            .groupBy("area_id", "bucket_start")
            .agg(F.count_distinct("station_id").alias("n_stations"),
                 F.sum("flow").alias("total_flow"),
                 F.sum("hm_num").alias("hm_num"), F.sum("hm_den").alias("hm_den"),
                 F.coalesce(F.max("hm_zero"), F.lit(False)).alias("hm_zero"))
            .select("area_id", "bucket_start", "n_stations", "total_flow", harmonic_speed().alias("avg_speed")))


def flow_drops(readings: DataFrame, drop_ratio: float = 0.5, min_readings: int = 6,
               min_weeks: int = 4, min_expected: float = 20.0) -> DataFrame:
    """Station-hours whose flow falls far below the same hour of the week in the station's other weeks.

    The hourly rate is the mean reported 5-minute flow of the hour, so partly
    reported hours and stations that report more often than every five
    minutes compare fairly; hours with fewer than ``min_readings`` flow values
    are not judged. The expected rate is the mean rate of the same weekday and
    hour over the station's other weeks (the hour itself left out). An hour is
    a candidate incident when its rate is below ``drop_ratio`` times the
    expected rate, at least ``min_weeks`` other weeks back the expectation,
    and the expected rate is at least ``min_expected`` vehicles per 5 minutes.

    Readings are reduced to station-hours with partial aggregation first, so a
    hot station costs one row per hour after the map side; the profile window
    is keyed by station and hour of the week, so a group holds one row per week.
    """
    from pyspark.sql import Window
    from roadflow.functions.time import weekday
    hourly = (readings.where(F.col("total_flow").isNotNull())
              .groupBy("station_id", hour_start("ts").alias("hour_start"))
              .agg(F.avg("total_flow").alias("flow_rate"), F.count("*").alias("n_readings"))
              .where(F.col("n_readings") >= min_readings)
              .withColumn("hour_of_week", weekday("hour_start") * 24 + F.hour("hour_start")))
    w = Window.partitionBy("station_id", "hour_of_week")
    others = F.count("*").over(w) - 1
    expected = F.try_divide(F.sum("flow_rate").over(w) - F.col("flow_rate"), others)
    scored = hourly.select("station_id", "hour_start", F.col("hour_of_week").cast("int"), "flow_rate",
                           expected.alias("expected_rate"), others.alias("n_weeks"))
    return (scored.where((F.col("n_weeks") >= min_weeks) & (F.col("expected_rate") >= min_expected)
                         & (F.col("flow_rate") < F.col("expected_rate") * drop_ratio))
            .withColumn("ratio", F.col("flow_rate") / F.col("expected_rate")))


def corridor_travel_time(readings: DataFrame, lane_type: str = "ML") -> DataFrame:
    """Per freeway, direction and hour: minutes to traverse the detected segments of one lane type.

    Each station stands for a segment of ``length`` miles (the smallest known
    positive length in the hour). Its hour speed is the flow-weighted harmonic
    mean over readings with positive flow and speed, so a stopped reading does
    not make the segment infinitely slow. The corridor travel time is the sum
    of ``length / speed`` over stations with both known, in minutes; the sum
    needs no ordering along the road. ``n_stations`` and ``covered_miles`` say
    how much of the corridor an hour covers, and ``space_mean_speed`` is the
    covered distance over the travel time.

    Readings shrink to station-hours with map-side partial aggregation (a hot
    station becomes one row per hour) before the per-corridor totals, which
    run on that small table.
    """
    length = F.col("length")
    per_station = (readings.where(F.col("lane_type") == lane_type)
                   .groupBy("fwy", "dir", "station_id", hour_start("ts").alias("hour_start"))
                   .agg(F.min(F.when((length > 0) & ~F.isnan(length), length)).alias("length"),
                        *harmonic_parts(paired=True))
                   .where(F.col("length").isNotNull() & F.col("hm_den").isNotNull())
                   .withColumn("minutes", F.col("length") * F.col("hm_den") / F.col("hm_num") * 60))
    return (per_station.groupBy("fwy", "dir", "hour_start")
            .agg(F.count("*").alias("n_stations"), F.sum("length").alias("covered_miles"),
                 F.sum("minutes").alias("travel_minutes"))
            .withColumn("space_mean_speed", F.col("covered_miles") / (F.col("travel_minutes") / 60)))


FREE_FLOW_MPH = 60.0


def freeway_daily_delay(readings: DataFrame, lane_type: str = "ML") -> DataFrame:
    """Per freeway, direction and date: vehicle miles, vehicle hours and hours lost below 60 mph.

    A reading needs a length, a flow and a positive speed to be used. Faster
    traffic adds no delay and makes up for none. ``n_unused`` says how many
    readings of the same traffic the totals leave out.
    """
    df = readings.where(F.col("lane_type") == lane_type).select(
        "fwy", "dir", F.to_date("ts").alias("day"), F.nanvl("length", F.lit(None)).alias("length"), "total_flow", "avg_speed")
    usable = F.col("length").isNotNull() & F.col("total_flow").isNotNull() & (F.col("avg_speed") > 0)
    df = df.withColumn("_miles", F.when(usable, F.col("total_flow") * F.col("length")))
    df = df.withColumn("_hours", F.when(usable, F.col("_miles") / F.col("avg_speed")))
    lost = F.when(F.col("avg_speed") < FREE_FLOW_MPH, F.col("_hours") - F.col("_miles") / FREE_FLOW_MPH).otherwise(0.0)
    return (df.groupBy("fwy", "dir", "day")
            .agg(F.sum("_miles").alias("vehicle_miles"), F.sum("_hours").alias("vehicle_hours"),
                 F.sum(F.when(F.col("_miles").isNotNull(), lost)).alias("delay_hours"),
                 F.count("_miles").alias("n_used"), (F.count("*") - F.count("_miles")).alias("n_unused"))
            .where(F.col("n_used") > 0))


def split_by_location(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Readings of relocated stations with ``period_no``; ``periods`` comes from ``catalog.location_periods``.

    A station's period starts travel as one short array, so readings are
    matched by station alone and find their period within the row. Readings
    from before the first period belong to it.
    """
    starts = periods.groupBy("station_id").agg(F.collect_list("valid_from").alias("_starts"))
    begun = F.size(F.filter("_starts", lambda d: d <= F.to_date("ts")))
    return readings.join(starts, "station_id").withColumn("period_no", F.greatest(begun, F.lit(1))).drop("_starts")


def compare_locations(split: DataFrame, periods: DataFrame) -> DataFrame:
    """Each location period with its readings, mean flow and flow-weighted harmonic mean speed."""
    totals = split.groupBy("station_id", "period_no").agg(
        F.count("*").alias("n_readings"), F.avg("total_flow").alias("mean_flow"), *harmonic_parts(paired=True))
    return periods.join(totals, ["station_id", "period_no"], "left").select(
        *periods.columns, F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"), "mean_flow",
        F.try_divide("hm_num", "hm_den").alias("avg_speed"))


def average_daily_traffic(readings: DataFrame) -> DataFrame:
    """Average daily traffic per station and month, over the dates that have flow in all 24 hours.

    An hour's volume is twelve times its mean 5-minute count, so a missing count or a repeated row
    does not change the level. Each weekday weighs the same, however often the month has complete
    dates on it. ``peak_hour`` is the busiest hour on average (ties: the earliest) and ``peak_share`` its share
    of the day. Readings meet once per station and date; months are made from those few rows.
    """
    hour = F.hour("ts")
    volumes = F.array(*[12 * F.avg(F.when(hour == h, F.col("total_flow"))) for h in range(24)])
    days = (readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(volumes.alias("volumes"))
            .where(F.forall("volumes", lambda v: v.isNotNull()))
            .withColumn("volume", F.aggregate("volumes", F.lit(0.0), lambda total, v: total + v)))
    weekday = F.dayofweek("day")
    months = days.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.array(*[F.avg(F.when(weekday == d, F.col("volume"))) for d in range(1, 8)]).alias("weekday_volumes"),
        F.array(*[F.avg(F.col("volumes")[h]) for h in range(24)]).alias("hours"))
    known = F.array_compact("weekday_volumes")
    # Averages of equal volumes can differ in their last digits.
    peak = F.array_position(F.transform("hours", lambda v: v >= F.array_max("hours") * (1 - 1e-9)), True) - 1
    months = months.withColumns({"adt": F.aggregate(known, F.lit(0.0), lambda total, v: total + v) / F.size(known),
                                 "peak_hour": peak.cast("int")})
    total = F.aggregate("hours", F.lit(0.0), lambda total, v: total + v)
    return months.select("station_id", "month", "n_days", "adt", "weekday_volumes", "peak_hour",
                         F.try_divide(F.get("hours", F.col("peak_hour")), total).alias("peak_share"))
