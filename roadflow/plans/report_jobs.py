"""Batch jobs that produce written reports: catalogue, rollups, screening, health, distributions.

Each job writes below an output folder given as an argument; the
``(spark, folder)`` entry points pick a fresh folder under the session's
shared checkpoint folder and return the main result read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.bins import FLOW_EDGES, SPEED_EDGES
from roadflow.functions.time import DAY_LABELS
from roadflow.operators import catalog, distributions as dist, flows, geo, health, outliers, rollup, screening, series
from roadflow.plans import catalog_queries as cq
from roadflow.plans import distribution_queries as dq
from roadflow.plans import screening_queries as sq
from roadflow.plans import series_queries as rq
from roadflow.session import new_run_dir, partitions_for, station_keys, write_parallelism
from roadflow.sources import export, store, tables
from roadflow.sources.store import written


# ---------------------------------------------------------------- catalogue

def build_catalogue(meta: DataFrame, out: str) -> DataFrame:
    """Write the per-station catalogue, the stable and moving snapshot rows, and the counts; returns the catalogue."""
    cat = written(catalog.station_catalogue(meta), os.path.join(out, "catalogue"))
    flags = cat.select("station_id", "moving")
    rows = meta.join(flags, "station_id")
    rows.where(~F.col("moving")).drop("moving").write.mode("overwrite").parquet(os.path.join(out, "stable"))
    rows.where(F.col("moving")).drop("moving").write.mode("overwrite").parquet(os.path.join(out, "moving"))
    counts = cat.agg(F.count_if(~F.col("moving")).alias("n_stable"), F.count_if("moving").alias("n_moving"))
    counts.write.mode("overwrite").parquet(os.path.join(out, "counts"))
    return cat


def station_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station locations, moving flag and snapshot span."""
    out = new_run_dir(spark, "station_catalogue")
    return build_catalogue(tables.snapshots(spark, folder), out)


# ---------------------------------------------------------------- rollups

def stable_hourly_rollup(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Hourly rollup with attributes for every station whose location never changed."""
    r = series.target_readings(readings, catalog.stable_station_ids(meta))
    return rollup.rollup(r, 60).select("station_id", "bucket_start", *rollup.ATTRIBUTES, "samples",
                                       "total_flow", "avg_speed")


def hourly_rollup_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly flow and harmonic mean speed of never-moved stations (not written)."""
    return stable_hourly_rollup(tables.readings(spark, folder), tables.snapshots(spark, folder))


def build_stable_hourly_rollup(readings: DataFrame, meta: DataFrame, out: str) -> DataFrame:
    """Hourly rollup of never-moved stations: a Parquet table by station, which is returned, and a CSV export."""
    spark = readings.sparkSession
    order = ["station_id", "bucket_start"]
    hourly = (stable_hourly_rollup(readings, meta).repartitionByRange(write_parallelism(spark), *order)
              .sortWithinPartitions(*order))
    hourly = written(hourly, os.path.join(out, "rollup"), ["station_id"])
    export.write_csv(hourly, os.path.join(out, "rollup_csv"), order_by=order)
    return hourly


def hourly_rollup_stable_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly flow and harmonic mean speed of every station that never moved."""
    out = new_run_dir(spark, "hourly_rollup_stable")
    return build_stable_hourly_rollup(tables.readings(spark, folder), tables.snapshots(spark, folder), out)


def area_hourly_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly flow and harmonic mean speed per study area over stations whose latest snapshot is inside."""
    out = new_run_dir(spark, "area_hourly_flow")
    latest = catalog.latest_locations(tables.snapshots(spark, folder))
    members = geo.points_in_areas(latest, tables.study_areas(spark, folder)).select("area_id", "station_id")
    result = flows.area_hourly_flow(tables.readings(spark, folder), members)
    return written(result, os.path.join(out, "area_hourly"), ["area_id"]).select(
        "area_id", "bucket_start", "n_stations", "total_flow", "avg_speed")


def link_hourly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekday flow per road-network link and hour, as calibration targets for a traffic model.

    Only stations that never moved and have flow in every hour count. Links
    left out are written beside the counts with the reason.
    """
    out = new_run_dir(spark, "link_hourly_counts")
    links = tables.link_map(spark, folder).select("link_id", "station_id")
    profile = written(series.hourly_profile(rq.study_readings(spark, folder)), os.path.join(out, "profile"))
    hours = profile.groupBy("station_id").agg(F.count("*").alias("n_hours"))
    reason = (F.when(F.col("n_locations").isNull(), "no metadata").when(F.col("n_locations") > 1, "moved")
              .when(F.coalesce("n_hours", F.lit(0)) < 24, "hours without flow"))
    judged = (links.join(catalog.location_counts(tables.snapshots(spark, folder)), "station_id", "left")
              .join(hours, "station_id", "left").select("link_id", "station_id", reason.alias("reason")))
    judged.where(F.col("reason").isNotNull()).write.parquet(os.path.join(out, "left_out"))
    counts = judged.where(F.col("reason").isNull()).join(profile, "station_id")
    return written(counts.select("link_id", "hour", "station_id", "avg_flow", "n_days"), os.path.join(out, "counts"))


def average_daily_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily traffic per station and month, with weekday volumes and the share of the busiest hour."""
    out = new_run_dir(spark, "average_daily_traffic")
    return written(flows.average_daily_traffic(tables.readings(spark, folder)), os.path.join(out, "traffic"))


def relocation_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and speed of relocated stations at each location, to tell real moves from corrected coordinates."""
    out = new_run_dir(spark, "relocation_periods")
    periods = written(catalog.location_periods(tables.snapshots(spark, folder)), os.path.join(out, "periods"))
    moved = series.target_readings(tables.readings(spark, folder), periods).select(*tables.READING_FIELDS)
    order = ["station_id", "ts"]
    split = (flows.split_by_location(moved, periods).repartitionByRange(write_parallelism(spark), *order)
             .sortWithinPartitions(*order))
    return flows.compare_locations(written(split, os.path.join(out, "readings")), periods)


# ---------------------------------------------------------------- screening

SCREENING_RULES = ["date_range", "link_mapping", "missing_data", "boundary", "observed"]
ALL_SCREENING_RULES = ["date_range", "link_mapping", "missing_data", "boundary", "outlier_days", "observed"]


def write_screening_report(screened: DataFrame, rule_order: list[str], out: str) -> DataFrame:
    """Verdicts, which are returned, kept list, removed list, reasons log (one line per failed rule) and first-failure table."""
    v = written(screened, os.path.join(out, "verdicts"))
    export.write_csv(v.where(F.col("verdict") == "kept").select("station_id"), os.path.join(out, "kept"))
    export.write_csv(v.where(F.col("verdict") == "removed").select("station_id"), os.path.join(out, "removed"))
    export.write_csv(screening.reasons_log_by_order(v, rule_order), os.path.join(out, "reasons_log"), sep="\t")
    export.write_csv(v.where(F.col("verdict") == "removed").select("station_id", "first_reason"),
                     os.path.join(out, "first_failure"))
    return v


def screening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and failing rules per station under the five screening rules."""
    out = new_run_dir(spark, "screening")
    screened = screening.verdicts(sq.stations_with_boundary(spark, folder), sq.conditions(SCREENING_RULES))
    return write_screening_report(screened, SCREENING_RULES, out).select("station_id", "verdict", "reasons")


def build_area_screening(readings: DataFrame, meta: DataFrame, links: DataFrame, areas: DataFrame, out: str) -> DataFrame:
    """Screen the stations that were ever inside each area, and no others, against that area's own outline.

    Writes the kept and the removed stations in a folder per area, and a log with one line per
    failed rule; returns the verdicts. Readings of other stations are dropped in the scan.
    """
    members = written(geo.area_members(meta, areas), os.path.join(out, "members"))
    facts = screening.station_facts(readings.join(station_keys(members), "station_id", "left_semi"),
                                    sq.START, sq.END, sq.WORKDAYS, sq.OBSERVED_THRESHOLD)
    judged = screening.area_stations(members, facts, links, meta, areas, sq.BUFFER_KM)
    v = written(screening.verdicts(judged, sq.conditions(SCREENING_RULES), keep=["area_id"]), os.path.join(out, "verdicts"))
    for verdict in ("kept", "removed"):
        export.write_csv(v.where(F.col("verdict") == verdict).select("area_id", "station_id"), os.path.join(out, verdict),
                         partition_by=["area_id"], order_by=["station_id"])
    export.write_csv(screening.reasons_log_by_order(v, SCREENING_RULES, ["area_id", "station_id"]), os.path.join(out, "reasons_log"), sep="\t")
    return v.select("area_id", "station_id", "verdict", "reasons")


def area_screening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usable detectors of each study area: verdict and failing rules of every station ever inside it."""
    return build_area_screening(tables.readings(spark, folder), tables.snapshots(spark, folder), tables.link_map(spark, folder),
                                tables.study_areas(spark, folder), new_run_dir(spark, "area_screening"))


def screening_all_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and failing rules per station under all six rules, the outlier-day model included.

    A station is judged by its model only when every study date with readings
    has flow in all 24 hours; otherwise ``outlier_share`` is NULL and that
    rule gives no verdict. The readings are scanned once: the table of
    station-days written first feeds both the facts and the model.
    """
    out = new_run_dir(spark, "screening_all_rules")
    days = written(screening.station_day_facts(tables.readings(spark, folder), series.flow_by_hour().alias("raw")),
                   os.path.join(out, "station_days"))
    facts = screening.facts_of_days(days, sq.START, sq.END, sq.WORKDAYS, sq.OBSERVED_THRESHOLD)
    complete = facts.where(F.col("n_listed_days") == F.col("n_full_days")).select("station_id")
    listed = days.where(screening.listed_day("day", sq.START, sq.END, sq.WORKDAYS))
    scores = outliers.outlier_day_scores(series.scaled_day_vectors(listed.join(complete, "station_id", "left_semi")))
    judged = sq.stations_with_boundary(spark, folder, facts).join(
        outliers.outlier_shares(scores).select("station_id", "outlier_share"), "station_id", "left")
    screened = screening.verdicts(judged, sq.conditions(ALL_SCREENING_RULES), keep=["outlier_share"])
    return write_screening_report(screened, ALL_SCREENING_RULES, out).select("station_id", "verdict", "reasons", "outlier_share")


# ---------------------------------------------------------------- health

def write_health_reports(lane: DataFrame, out: str) -> DataFrame:
    """Daily health with yearly averages, which is returned, a station-by-date matrix per year, and per-station series."""
    daily = written(health.health_with_year_average(lane), os.path.join(out, "daily"))
    years = sorted(r["y"] for r in daily.select(F.year("report_date").alias("y")).distinct().collect())
    for year in years:
        first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
        dates = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
        rows = daily.where(F.year("report_date") == year).withColumn("_d", F.col("report_date").cast("string"))
        matrix = (rows.groupBy("station_id").pivot("_d", dates).agg(F.first("health"))
                  .join(rows.groupBy("station_id").agg(F.first("year_avg").alias("Year_Avg")), "station_id"))
        export.write_csv(matrix.orderBy("station_id"), os.path.join(out, "matrix", f"year={year}"))
    health.health_series(lane).write.mode("overwrite").partitionBy("year").parquet(os.path.join(out, "series"))
    return daily


def health_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of good lanes per station with the station's yearly average."""
    out = new_run_dir(spark, "health")
    return write_health_reports(tables.lane_health(spark, folder), out)


# ---------------------------------------------------------------- distributions

PERIOD = ("07:00", "09:00")
HISTOGRAM_EDGES = {"count": FLOW_EDGES, "speed": SPEED_EDGES}
HISTOGRAM_KEYS = ["station_id", "weekday", "minute_of_day"]
HISTOGRAM_PARTS = [store.Part(
    "histograms", ("metric", *HISTOGRAM_KEYS),
    lambda rows, keys: dist.histogram_table(dist.with_slot_keys(rows), keys=[*keys, *HISTOGRAM_KEYS]), dist.add_histograms,
    wide=True)]


def load_histograms(readings: DataFrame, out: str, per_file: bool = False) -> list[str]:
    """Add the readings of source files not loaded yet to the stored histograms; returns their names.

    A batch holds the count arrays of its own readings, for both metrics from one
    aggregation, so old files are never read again and late rows count in their own
    weekday and slot.
    """
    return store.load_new_files(readings, os.path.join(out, "histogram_store"), HISTOGRAM_PARTS, per_file)


def read_histograms(spark: SparkSession, out: str) -> DataFrame:
    """The :func:`~roadflow.operators.distributions.histogram_table` of all loaded readings."""
    return dist.add_histograms(store.read_loaded(spark, os.path.join(out, "histogram_store"), "histograms"))


def merge_histogram_batches(spark: SparkSession, out: str, below: int | None = None) -> list[str]:
    """Add up the stored batches, or those with fewer than ``below`` rows, into one."""
    return store.merge_batches(spark, os.path.join(out, "histogram_store"), HISTOGRAM_PARTS, below)


def write_distributions(readings: DataFrame, out: str) -> None:
    """Histograms (a table, plus wide CSV per station, weekday and metric), wide trendlines, period stats.

    The readings of new source files are added to the stored histograms below ``out``; all
    outputs are derived from these, so a daily run reads a day's readings.
    """
    spark = readings.sparkSession
    load_histograms(readings, out)
    table = written(read_histograms(spark, out), os.path.join(out, "histograms"))
    for metric, edges in HISTOGRAM_EDGES.items():
        export.write_wide_histograms(table.where(F.col("metric") == metric), edges,
                                     os.path.join(out, "wide", f"metric={metric}"))
    export.write_wide_trendlines(dist.table_trendlines(table), os.path.join(out, "trendlines"), ["metric", "weekday"])
    for metric in ("count", "speed"):
        stats = dist.table_period_stats(table, metric, *PERIOD)
        stats = stats.withColumn("counts", F.concat_ws(" ", F.col("counts").cast("array<string>")))
        export.write_csv(stats, os.path.join(out, "period_stats", f"metric={metric}"))


def read_written_histograms(spark: SparkSession, out: str) -> DataFrame:
    """The wide histogram files of :func:`write_distributions` as a table of count arrays."""
    weekday = F.array_position(F.array(*[F.lit(x) for x in DAY_LABELS]), F.col("day_label")) - 1
    parts = [export.read_wide_counts(spark, os.path.join(out, "wide", f"metric={metric}"), edges).select(
        "station_id", F.lit(metric).alias("metric"), weekday.cast("int").alias("weekday"), "minute_of_day", "counts")
        for metric, edges in HISTOGRAM_EDGES.items()]
    return parts[0].unionByName(parts[1])


def distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and speed histograms with proportions and variances, read back from the written files."""
    out = new_run_dir(spark, "distributions")
    write_distributions(tables.readings(spark, folder), out)
    return dist.table_to_long(read_written_histograms(spark, out)).select(
        "station_id", dist.published_metric(), "weekday", "minute_of_day", "bin_lo", "n", "p", "var_n", "var_p")


def histogram_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Flow histograms written as wide CSV per station and weekday, read back to the long form."""
    out = new_run_dir(spark, "histogram_export")
    hist = dist.histogram_table(tables.readings(spark, folder), ["count"])
    export.write_wide_histograms(hist, FLOW_EDGES, os.path.join(out, "wide"))
    return export.read_wide_histograms(spark, os.path.join(out, "wide"), FLOW_EDGES)


def day_group_distributions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and speed histograms of weekend and working week, with bin shares and trendlines.

    Counts and shares are a table in folders by metric and day group, ordered
    by station; trendlines are CSV with a row per station and a column per slot.
    """
    out = new_run_dir(spark, "day_group_distributions")
    readings = tables.readings(spark, folder)
    table = dist.day_group_table(readings, dq.DAY_GROUPS)
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    shares = F.when(total > 0, F.transform("counts", lambda n: n / total))
    order = ["metric", "day_group", "station_id", "minute_of_day"]
    # Shares and trends follow from the counts, so they are added to sorted rows and neither shuffled nor sorted.
    table = (table.select(*order, "counts").repartitionByRange(partitions_for(spark, readings.count()), *order)
             .sortWithinPartitions(*order).select("*", shares.alias("shares"), dist.trend_column().alias("trend")))
    table = written(table, os.path.join(out, "histograms"), ["metric", "day_group"])
    export.write_wide_trendlines(table.where(F.col("trend").isNotNull()), os.path.join(out, "trendlines"),
                                 ["metric", "day_group"])
    return table.select("station_id", dist.published_metric(), "day_group", "minute_of_day", "counts", "shares", "trend")


STATION_CATALOGUE_JOB_SQL = """
WITH locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots),
n AS (SELECT station_id, count(*) AS n_locations FROM locs GROUP BY station_id)
SELECT station_id, n.n_locations, n.n_locations > 1 AS moving, min(snapshot_date) AS first_snapshot,
       max(snapshot_date) AS last_snapshot, count(DISTINCT snapshot_date) AS n_snapshots
FROM station_snapshots JOIN n USING (station_id) GROUP BY station_id, n.n_locations
"""

HOURLY_ROLLUP_STABLE_JOB_SQL = """
WITH locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots),
n AS (SELECT station_id, count(*) AS n_locations FROM locs GROUP BY station_id),
r AS (SELECT * REPLACE (CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END AS avg_speed)
      FROM detector_readings WHERE station_id IN (SELECT station_id FROM n WHERE n_locations = 1)),
a AS (SELECT station_id, date_trunc('hour', ts) AS bucket_start,
             arg_min({'district': district, 'fwy': fwy, 'dir': dir, 'lane_type': lane_type, 'length': length},
                     (ts, length IS NULL, coalesce(length, 0.0), district, fwy, dir, lane_type)) AS attrs,
             sum(samples) AS samples, sum(total_flow) AS total_flow,
             CASE WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0
                  WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) = 0 THEN NULL
                  ELSE sum(total_flow) / sum(CASE WHEN total_flow > 0 AND avg_speed > 0 THEN total_flow / avg_speed END)
             END AS avg_speed
      FROM r GROUP BY ALL)
SELECT station_id, bucket_start, attrs.district, attrs.fwy, attrs.dir, attrs.lane_type, attrs.length,
       samples, total_flow, avg_speed FROM a
"""

HEALTH_JOB_SQL = """
WITH d AS (SELECT station_id, report_date, count(*) FILTER (WHERE status = 0) / count(*) AS health
           FROM lane_health GROUP BY ALL)
SELECT station_id, report_date, health,
       avg(health) OVER (PARTITION BY station_id, year(report_date)) AS year_avg FROM d
"""

AREA_HOURLY_FLOW_JOB_SQL = """
WITH latest AS (SELECT station_id, arg_max({'lat': latitude, 'lon': longitude}, snapshot_date) AS loc
                FROM station_snapshots GROUP BY station_id),
pts AS (SELECT station_id, loc.lat AS latitude, loc.lon AS longitude FROM latest
        WHERE loc.lat IS NOT NULL AND loc.lon IS NOT NULL),
edges AS (
  SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i) WHERE i <= len(ring)),
tests AS (
  SELECT e.area_id, p.station_id,
         sum(CASE WHEN ((y1 > latitude) <> (y2 > latitude))
                   AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) = 0
                 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts p, edges e GROUP BY ALL),
m AS (SELECT area_id, station_id FROM tests WHERE crossings % 2 = 1 AND NOT on_edge),
r AS (SELECT m.area_id, x.* REPLACE (CASE WHEN isnan(x.avg_speed) THEN NULL ELSE x.avg_speed END AS avg_speed)
      FROM detector_readings x JOIN m USING (station_id))
SELECT area_id, date_trunc('hour', ts) AS bucket_start, count(DISTINCT station_id) AS n_stations,
       sum(total_flow) AS total_flow,
       CASE WHEN bool_or(total_flow > 0 AND avg_speed = 0) THEN 0.0
            WHEN count(*) FILTER (WHERE total_flow > 0 AND avg_speed > 0) = 0 THEN NULL
            ELSE sum(total_flow) / sum(CASE WHEN total_flow > 0 AND avg_speed > 0 THEN total_flow / avg_speed END)
       END AS avg_speed
FROM r GROUP BY ALL
"""

_FLOW_HIST_SQL = dq._histogram_sql("total_flow", 20, 20)
_SPEED_HIST_SQL = dq._histogram_sql("avg_speed", 5, 18)


def _hist_with_stats_sql(metric: str, value: str, width: int, n_bins: int) -> str:
    return dq._histogram_sql(value, width, n_bins) + f"""
SELECT station_id, '{metric}' AS metric, weekday, minute_of_day, bin_lo, n,
       CASE WHEN total_n > 0 THEN n / total_n END AS p,
       CASE WHEN total_n > 1 THEN power(total_n, 3) / (total_n - 1) * (n / total_n) * (1 - n / total_n) END AS var_n,
       CASE WHEN total_n > 0 THEN (n / total_n) * (1 - n / total_n) END AS var_p
FROM hn"""


DISTRIBUTION_JOB_SQL = ("SELECT * FROM (" + _hist_with_stats_sql("flow", "total_flow", 20, 20) + ") "
                        "UNION ALL SELECT * FROM (" + _hist_with_stats_sql("speed", "avg_speed", 5, 18) + ")")

LINK_HOURLY_COUNTS_JOB_SQL = rq.HOURLY_PROFILE_SQL.replace("SELECT * FROM p", """,
s AS (SELECT station_id FROM (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots)
      GROUP BY station_id HAVING count(*) = 1),
f AS (SELECT station_id FROM p GROUP BY station_id HAVING count(*) = 24)
SELECT link_id, hour, station_id, avg_flow, n_days
FROM link_map JOIN p USING (station_id) SEMI JOIN s USING (station_id) SEMI JOIN f USING (station_id)
""")

RELOCATION_PERIODS_JOB_SQL = """
WITH k AS (SELECT DISTINCT station_id, snapshot_date, latitude, longitude FROM station_snapshots
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
b AS (SELECT *, lag((latitude, longitude)) OVER (PARTITION BY station_id ORDER BY snapshot_date) AS before FROM k),
p AS (SELECT station_id, snapshot_date AS valid_from, latitude, longitude,
             CAST(row_number() OVER w AS INTEGER) AS period_no, lead(snapshot_date) OVER w AS next_from
      FROM b WHERE before IS NULL OR before <> (latitude, longitude)
      WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_date)),
m AS (SELECT * FROM p WHERE station_id IN (SELECT station_id FROM p WHERE period_no = 2)),
r AS (SELECT station_id, CAST(ts AS DATE) AS day, total_flow,
             CASE WHEN total_flow > 0 AND avg_speed > 0 AND NOT isnan(avg_speed) THEN avg_speed END AS speed
      FROM detector_readings)
SELECT m.station_id, period_no, valid_from, CAST(next_from - 1 AS DATE) AS valid_to, latitude, longitude,
       count(r.station_id) AS n_readings, avg(total_flow) AS mean_flow,
       sum(total_flow) FILTER (WHERE speed IS NOT NULL) / sum(total_flow / speed) AS avg_speed
FROM m LEFT JOIN r ON r.station_id = m.station_id AND (day >= valid_from OR period_no = 1)
                  AND (day < next_from OR next_from IS NULL)
GROUP BY ALL
"""

DAY_GROUP_DISTRIBUTIONS_JOB_SQL = f"""
SELECT * FROM ({dq.day_group_sql("flow")}) UNION ALL SELECT * FROM ({dq.day_group_sql("speed")})
"""

HISTOGRAM_EXPORT_ROUNDTRIP_SQL = _FLOW_HIST_SQL + """
SELECT station_id, ['0_Sun', '1_Mon', '2_Tue', '3_Wed', '4_Thur', '5_Fri', '6_Sat'][weekday + 1] AS day_label,
       minute_of_day, bin_lo, n FROM hn
"""

SCREENING_JOB_SQL = sq._RULES_SQL + """,
edges AS (
  SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i)
  WHERE i <= len(ring) AND area_id = 1),
locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
seg AS (
  SELECT l.station_id, l.latitude, l.longitude, e.*,
         CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
              ELSE greatest(0.0, least(1.0, ((l.longitude - x1) * (x2 - x1) + (l.latitude - y1) * (y2 - y1))
                   / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS t
  FROM locs l, edges e),
near AS (SELECT DISTINCT station_id FROM seg
         WHERE sqrt((longitude - (x1 + t * (x2 - x1))) ** 2 + (latitude - (y1 + t * (y2 - y1))) ** 2) < 0.1),
screened AS (
  SELECT station_id,
         (CASE WHEN p_date_range THEN CAST([] AS VARCHAR[]) ELSE ['date_range'] END)
         || (CASE WHEN p_link_mapping THEN CAST([] AS VARCHAR[]) ELSE ['link_mapping'] END)
         || (CASE WHEN p_missing_data THEN CAST([] AS VARCHAR[]) ELSE ['missing_data'] END)
         || (CASE WHEN station_id NOT IN (SELECT station_id FROM near) THEN CAST([] AS VARCHAR[])
                  ELSE ['boundary'] END)
         || (CASE WHEN p_observed THEN CAST([] AS VARCHAR[]) ELSE ['observed'] END) AS reasons
  FROM rules)
SELECT station_id, CASE WHEN len(reasons) > 0 THEN 'removed' ELSE 'kept' END AS verdict, reasons FROM screened
"""

HOURLY_ROLLUP_STABLE_SQL = HOURLY_ROLLUP_STABLE_JOB_SQL

AREA_SCREENING_JOB_SQL = cq._INSIDE_SQL + ", members AS (SELECT DISTINCT area_id, station_id FROM inside), " \
    + sq._RULES_SQL.strip().removeprefix("WITH") + """,
locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
seg AS (
  SELECT l.station_id, l.latitude, l.longitude, e.*,
         CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
              ELSE greatest(0.0, least(1.0, ((l.longitude - x1) * (x2 - x1) + (l.latitude - y1) * (y2 - y1))
                   / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS t
  FROM locs l, edges e),
near AS (SELECT DISTINCT area_id, station_id, true AS near FROM seg
         WHERE sqrt((longitude - (x1 + t * (x2 - x1))) ** 2 + (latitude - (y1 + t * (y2 - y1))) ** 2) < 0.1),
screened AS (
  SELECT area_id, station_id,
         list_filter([CASE WHEN NOT p_date_range THEN 'date_range' END, CASE WHEN NOT p_link_mapping THEN 'link_mapping' END,
                      CASE WHEN NOT p_missing_data THEN 'missing_data' END, CASE WHEN near THEN 'boundary' END,
                      CASE WHEN NOT p_observed THEN 'observed' END], lambda r: r IS NOT NULL) AS reasons
  FROM members JOIN rules USING (station_id) LEFT JOIN near USING (area_id, station_id))
SELECT area_id, station_id, CASE WHEN len(reasons) > 0 THEN 'removed' ELSE 'kept' END AS verdict, reasons FROM screened
"""

AVERAGE_DAILY_TRAFFIC_JOB_SQL = """
WITH hours AS (SELECT station_id, CAST(ts AS DATE) AS day, hour(ts) AS h, 12 * avg(total_flow) AS volume
               FROM detector_readings WHERE total_flow IS NOT NULL GROUP BY ALL),
days AS (SELECT station_id, day, sum(volume) AS volume FROM hours GROUP BY ALL HAVING count(*) = 24),
weekdays AS (SELECT station_id, date_trunc('month', day) AS month, dayofweek(day) AS d, count(*) AS n, avg(volume) AS volume
             FROM days GROUP BY ALL),
months AS (SELECT station_id, month, sum(n) AS n_days, avg(volume) AS adt,
                  [max(volume) FILTER (WHERE d = 0), max(volume) FILTER (WHERE d = 1), max(volume) FILTER (WHERE d = 2),
                   max(volume) FILTER (WHERE d = 3), max(volume) FILTER (WHERE d = 4), max(volume) FILTER (WHERE d = 5),
                   max(volume) FILTER (WHERE d = 6)] AS weekday_volumes
           FROM weekdays GROUP BY ALL),
profile AS (SELECT station_id, date_trunc('month', day) AS month, h, avg(hours.volume) AS volume
            FROM hours JOIN days USING (station_id, day) GROUP BY ALL),
top AS (SELECT station_id, month, max(volume) AS most, sum(volume) AS total FROM profile GROUP BY ALL),
peak AS (SELECT station_id, month, min(h) AS peak_hour, arg_min(volume, h) / nullif(any_value(total), 0) AS peak_share
         FROM profile JOIN top USING (station_id, month) WHERE volume >= most * (1 - 1e-9) GROUP BY ALL)
SELECT station_id, CAST(month AS DATE) AS month, CAST(n_days AS BIGINT) AS n_days, adt, weekday_volumes,
       CAST(peak_hour AS INTEGER) AS peak_hour, peak_share
FROM months JOIN peak USING (station_id, month)
"""
