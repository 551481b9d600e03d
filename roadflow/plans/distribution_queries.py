"""Time-of-day distribution queries: histograms and the statistics built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import distributions as dist
from roadflow.sources import tables

WEEKEND_GROUP = [6, 0]
WORKWEEK_GROUP = [1, 2, 3, 4, 5]
DAY_GROUPS = [WEEKEND_GROUP, WORKWEEK_GROUP]


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Speed histogram per station, weekday and 5-minute slot (edges 0, 5, ..., 90)."""
    return dist.histogram(tables.readings(spark, folder), "speed") \
        .select("station_id", "weekday", "minute_of_day", "bin_lo", "n")


def _histogram_sql(value: str, width: int, n_bins: int) -> str:
    top = width * n_bins
    return f"""
WITH r AS (SELECT station_id, CAST(dayofweek(ts) AS INTEGER) AS weekday,
                  CAST((hour(ts) * 60 + minute(ts)) // 5 * 5 AS INTEGER) AS minute_of_day,
                  CASE WHEN isnan(CAST({value} AS DOUBLE)) THEN NULL ELSE CAST({value} AS DOUBLE) END AS v
           FROM detector_readings),
b AS (SELECT r.*, CASE WHEN v >= 0 AND v <= {top} THEN least(CAST(floor(v / {width}) AS INTEGER), {n_bins - 1})
                  END AS idx FROM r),
keys AS (SELECT DISTINCT station_id, weekday, minute_of_day FROM r),
counts AS (SELECT station_id, weekday, minute_of_day, idx, count(*) AS c FROM b WHERE idx IS NOT NULL GROUP BY ALL),
h AS (SELECT k.station_id, k.weekday, k.minute_of_day, CAST(i * {width} AS DOUBLE) AS bin_lo,
             coalesce(c.c, 0) AS n
      FROM keys k CROSS JOIN range({n_bins}) t(i)
      LEFT JOIN counts c ON c.station_id = k.station_id AND c.weekday = k.weekday
                        AND c.minute_of_day = k.minute_of_day AND c.idx = t.i),
hn AS (SELECT *, sum(n) OVER (PARTITION BY station_id, weekday, minute_of_day) AS total_n FROM h)
"""


HISTOGRAM_SQL = _histogram_sql("avg_speed", 5, 18) + "SELECT station_id, weekday, minute_of_day, bin_lo, n FROM hn"


def histogram_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each flow bin in its station, weekday and slot."""
    return dist.histogram(tables.readings(spark, folder), "count").withColumn("p", dist.proportion()) \
        .select("station_id", "weekday", "minute_of_day", "bin_lo", "n", "total_n", "p")


HISTOGRAM_PROPORTIONS_SQL = _histogram_sql("total_flow", 20, 20) + """
SELECT station_id, weekday, minute_of_day, bin_lo, n, CAST(total_n AS BIGINT) AS total_n,
       CASE WHEN total_n > 0 THEN n / total_n END AS p FROM hn
"""


def histogram_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Variance of flow bin counts and proportions."""
    return dist.histogram_with_stats(tables.readings(spark, folder), "count") \
        .select("station_id", "weekday", "minute_of_day", "bin_lo", "var_n", "var_p")


HISTOGRAM_VARIANCES_SQL = _histogram_sql("total_flow", 20, 20) + """,
hp AS (SELECT *, CASE WHEN total_n > 0 THEN n / total_n END AS p FROM hn)
SELECT station_id, weekday, minute_of_day, bin_lo,
       CASE WHEN total_n > 1 THEN power(total_n, 3) / (total_n - 1) * p * (1 - p) END AS var_n,
       p * (1 - p) AS var_p FROM hp
"""


def group_days(spark: SparkSession, folder: str) -> DataFrame:
    """Flow histograms added over the weekend and the working week."""
    return dist.group_days(tables.readings(spark, folder), DAY_GROUPS, "count") \
        .select("station_id", "day_group", "minute_of_day", "bin_lo", "n", "p")


GROUP_DAYS_SQL = _histogram_sql("total_flow", 20, 20) + """,
g AS (SELECT station_id, CASE WHEN weekday IN (6, 0) THEN '6_Sat_0_Sun'
                              ELSE '1_Mon_2_Tue_3_Wed_4_Thur_5_Fri' END AS day_group,
             minute_of_day, bin_lo, sum(n) AS n
      FROM hn GROUP BY ALL),
gt AS (SELECT *, sum(n) OVER (PARTITION BY station_id, day_group, minute_of_day) AS total_n FROM g)
SELECT station_id, day_group, minute_of_day, bin_lo, CAST(n AS BIGINT) AS n,
       CASE WHEN total_n > 0 THEN n / total_n END AS p FROM gt
"""


def trendlines(spark: SparkSession, folder: str) -> DataFrame:
    """Count-weighted mean of speed bin midpoints per station, weekday and slot."""
    return dist.trendlines(tables.readings(spark, folder), "speed")


TRENDLINES_SQL = _histogram_sql("avg_speed", 5, 18) + """
SELECT station_id, weekday, minute_of_day, sum(n * (bin_lo + 2.5)) / sum(n) AS trend
FROM hn GROUP BY ALL HAVING sum(n) > 0
"""


def period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Speed percentiles, mean and spread from 07:00 to 09:00 per station and weekday."""
    return dist.period_stats(tables.readings(spark, folder), "07:00", "09:00", "speed")


def day_group_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and speed percentiles, mean and spread from 07:00 to 09:00 for weekend and working week."""
    table = dist.day_group_table(tables.readings(spark, folder), DAY_GROUPS)
    stats = [dist.table_period_stats(table, metric, "07:00", "09:00").withColumn("metric", F.lit(metric))
             for metric in ("count", "speed")]
    return stats[0].unionByName(stats[1]).select(
        "station_id", dist.published_metric(), "day_group", *dist.STAT_COLUMNS, "counts")


def weekday_weekend_trend_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between working-week and weekend flow trendlines per station and slot."""
    return dist.weekday_weekend_gap(tables.readings(spark, folder), "count")


WEEKDAY_WEEKEND_TREND_GAP_SQL = _histogram_sql("total_flow", 20, 20) + """,
g AS (SELECT station_id, minute_of_day,
             sum(n * (bin_lo + 10)) FILTER (WHERE weekday BETWEEN 1 AND 5)
               / sum(n) FILTER (WHERE weekday BETWEEN 1 AND 5) AS weekday_trend,
             sum(n * (bin_lo + 10)) FILTER (WHERE weekday IN (0, 6))
               / sum(n) FILTER (WHERE weekday IN (0, 6)) AS weekend_trend,
             sum(n) FILTER (WHERE weekday BETWEEN 1 AND 5) AS nw, sum(n) FILTER (WHERE weekday IN (0, 6)) AS ne
      FROM hn GROUP BY ALL)
SELECT station_id, minute_of_day, weekday_trend, weekend_trend, weekday_trend - weekend_trend AS gap
FROM g WHERE nw > 0 AND ne > 0
"""


PERIOD_STATS_SQL = _histogram_sql("avg_speed", 5, 18) + """,
s AS (SELECT station_id, weekday, bin_lo, CAST(sum(n) AS BIGINT) AS n FROM hn
      WHERE minute_of_day BETWEEN 420 AND 540 GROUP BY ALL),
e AS (SELECT s.station_id, s.weekday, s.bin_lo + 2.5 AS mid FROM s, range(s.n) t(k))
SELECT q.station_id, q.weekday, q.qs[1] AS p5, q.qs[2] AS p15, q.qs[3] AS p25, q.qs[4] AS p50, q.qs[5] AS p75,
       q.qs[6] AS p85, q.qs[7] AS p95, q.mean, q.std, c.counts
FROM (SELECT station_id, weekday, quantile_cont(mid, [0.05, 0.15, 0.25, 0.5, 0.75, 0.85, 0.95]) AS qs,
             avg(mid) AS mean, stddev_pop(mid) AS std FROM e GROUP BY ALL) q
JOIN (SELECT station_id, weekday, list(n ORDER BY bin_lo) AS counts FROM s GROUP BY ALL) c USING (station_id, weekday)
"""


def day_group_sql(metric: str) -> str:
    """Counts, shares and trend per station, day group and slot for ``flow`` or ``speed``."""
    value, width, n_bins = ("total_flow", 20, 20) if metric == "flow" else ("avg_speed", 5, 18)
    return _histogram_sql(value, width, n_bins) + f""",
g AS (SELECT station_id, CASE WHEN weekday IN (6, 0) THEN '6_Sat_0_Sun'
                              ELSE '1_Mon_2_Tue_3_Wed_4_Thur_5_Fri' END AS day_group,
             minute_of_day, bin_lo, CAST(sum(n) AS BIGINT) AS n FROM hn GROUP BY ALL),
gt AS (SELECT *, sum(n) OVER (PARTITION BY station_id, day_group, minute_of_day) AS total FROM g)
SELECT station_id, '{metric}' AS metric, day_group, minute_of_day, list(n ORDER BY bin_lo) AS counts,
       CASE WHEN total > 0 THEN list(n / total ORDER BY bin_lo) END AS shares,
       CASE WHEN total > 0 THEN sum(n * (bin_lo + {width / 2})) / total END AS trend
FROM gt GROUP BY station_id, day_group, minute_of_day, total"""


DAY_GROUP_PERIOD_STATS_SQL = f"""
WITH h AS (SELECT * FROM ({day_group_sql("flow")}) UNION ALL SELECT * FROM ({day_group_sql("speed")})),
b AS (SELECT station_id, metric, day_group, unnest(counts) AS n, unnest(range(len(counts))) AS i
      FROM h WHERE minute_of_day BETWEEN 420 AND 540),
s AS (SELECT station_id, metric, day_group, i, CAST(sum(n) AS BIGINT) AS n FROM b GROUP BY ALL),
e AS (SELECT station_id, metric, day_group, (i + 0.5) * CASE metric WHEN 'flow' THEN 20 ELSE 5 END::DOUBLE AS mid
      FROM s, range(s.n) t(k)),
q AS (SELECT station_id, metric, day_group,
             quantile_cont(mid, [0.05, 0.15, 0.25, 0.5, 0.75, 0.85, 0.95]) AS qs, avg(mid) AS mean,
             stddev_pop(mid) AS std FROM e GROUP BY ALL)
SELECT q.station_id, q.metric, q.day_group, qs[1] AS p5, qs[2] AS p15, qs[3] AS p25, qs[4] AS p50, qs[5] AS p75,
       qs[6] AS p85, qs[7] AS p95, mean, std, c.counts
FROM q JOIN (SELECT station_id, metric, day_group, list(n ORDER BY i) AS counts FROM s GROUP BY ALL) c
  USING (station_id, metric, day_group)
"""
