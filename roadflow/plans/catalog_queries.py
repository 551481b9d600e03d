"""Station catalogue and study-area queries over station snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import audits, catalog, geo
from roadflow.session import broadcast_if_small, station_keys
from roadflow.sources import tables

# Snapshot columns as stored, used for row-preserving outputs.
SNAPSHOT_COLUMNS = tables.SNAPSHOT_COLUMNS

COUNTY = 75
SNAPSHOT_START = "2024-03-11"
SNAPSHOT_END = "2024-04-08"


def station_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct station locations with the date each was first seen."""
    return catalog.station_locations(tables.snapshots(spark, folder))


STATION_LOCATIONS_SQL = """
SELECT station_id, latitude, longitude, min(snapshot_date) AS first_seen
FROM station_snapshots GROUP BY station_id, latitude, longitude
"""

_LOCATION_COUNTS_SQL = """
WITH locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots),
     n AS (SELECT station_id, count(*) AS n_locations FROM locs GROUP BY station_id)
"""


def stable_stations(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshot rows of stations with exactly one distinct location."""
    return catalog.stable_stations(tables.snapshots(spark, folder)).select(*SNAPSHOT_COLUMNS)


STABLE_STATIONS_SQL = _LOCATION_COUNTS_SQL + """
SELECT s.* FROM station_snapshots s JOIN n USING (station_id) WHERE n.n_locations = 1
"""


def moving_stations(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshot rows of stations with more than one distinct location."""
    return catalog.moving_stations(tables.snapshots(spark, folder)).select(*SNAPSHOT_COLUMNS)


MOVING_STATIONS_SQL = _LOCATION_COUNTS_SQL + """
SELECT s.* FROM station_snapshots s JOIN n USING (station_id) WHERE n.n_locations > 1
"""


def stability_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct stable and moving stations."""
    return catalog.stability_counts(tables.snapshots(spark, folder))


STABILITY_COUNTS_SQL = _LOCATION_COUNTS_SQL + """
SELECT count(*) FILTER (WHERE n_locations = 1) AS n_stable,
       count(*) FILTER (WHERE n_locations > 1) AS n_moving FROM n
"""


def snapshots_between(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows dated 2024-03-11 to 2024-04-08 inclusive."""
    return catalog.snapshots_between(tables.snapshots(spark, folder), SNAPSHOT_START, SNAPSHOT_END)


SNAPSHOTS_BETWEEN_SQL = """
SELECT * FROM station_snapshots
WHERE snapshot_date BETWEEN DATE '2024-03-11' AND DATE '2024-04-08'
"""


def county_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct detector sites of county 75."""
    return catalog.county_sites(tables.snapshots(spark, folder), COUNTY)


COUNTY_SITES_SQL = """
SELECT DISTINCT latitude, longitude, dir, fwy, lane_type FROM station_snapshots WHERE county = 75
"""


def stations_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows strictly inside each study area."""
    return geo.stations_in_area(tables.snapshots(spark, folder), tables.study_areas(spark, folder))


# Even-odd point-in-polygon with the outline excluded, in DuckDB list lambdas.
_EDGES_SQL = """
WITH edges AS (
  SELECT area_id, i, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM study_areas, range(1, 1 + (SELECT max(len(ring)) FROM study_areas)) t(i)
  WHERE i <= len(ring)
)
"""

_INSIDE_SQL = _EDGES_SQL + """,
pts AS (SELECT *, row_number() OVER () AS _rid FROM station_snapshots
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
tests AS (
  SELECT p._rid, e.area_id,
         sum(CASE WHEN ((e.y1 > p.latitude) <> (e.y2 > p.latitude))
                   AND p.longitude < (e.x2 - e.x1) * (p.latitude - e.y1) / (e.y2 - e.y1) + e.x1
              THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                 AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p, edges e GROUP BY p._rid, e.area_id
),
inside AS (SELECT t.area_id, p.* FROM tests t JOIN pts p USING (_rid)
           WHERE t.crossings % 2 = 1 AND NOT t.on_edge)
"""

STATIONS_IN_AREA_SQL = _INSIDE_SQL + """
SELECT area_id, station_id, snapshot_date, latitude, longitude FROM inside
"""


def stations_ever_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """Whole snapshot history of stations strictly inside area 2 at least once."""
    meta = tables.snapshots(spark, folder)
    return geo.stations_ever_in_area(meta, tables.area(spark, folder, 2)) \
        .select("station_id", "snapshot_date", "latitude", "longitude")


STATIONS_EVER_IN_AREA_SQL = _INSIDE_SQL + """
SELECT station_id, snapshot_date, latitude, longitude FROM station_snapshots
WHERE station_id IN (SELECT station_id FROM inside WHERE area_id = 2)
"""


def boundary_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each distinct station location to each area outline, and inside or not."""
    locs = tables.snapshots(spark, folder).select("station_id", "latitude", "longitude").distinct()
    areas = broadcast_if_small(tables.study_areas(spark, folder), 10_000)
    return geo.boundary_distance(locs, areas)


BOUNDARY_DISTANCE_SQL = _EDGES_SQL + """,
locs AS (SELECT DISTINCT station_id, latitude, longitude FROM station_snapshots
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
seg AS (
  SELECT l.station_id, l.latitude, l.longitude, e.*,
         CASE WHEN (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) = 0 THEN 0.0
              ELSE greatest(0.0, least(1.0, ((l.longitude - e.x1) * (e.x2 - e.x1) + (l.latitude - e.y1) * (e.y2 - e.y1))
                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) END AS t
  FROM locs l, edges e
),
d AS (
  SELECT area_id, station_id, latitude, longitude,
         min(sqrt((longitude - (x1 + t * (x2 - x1))) ** 2 + (latitude - (y1 + t * (y2 - y1))) ** 2)) AS distance,
         sum(CASE WHEN ((y1 > latitude) <> (y2 > latitude))
                   AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) = 0
                 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM seg GROUP BY area_id, station_id, latitude, longitude
)
SELECT area_id, station_id, latitude, longitude, distance,
       (crossings % 2 = 1 AND NOT on_edge) AS inside FROM d
"""


def readings_without_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with readings but no snapshot row, with their volume."""
    return audits.readings_without_metadata(tables.readings(spark, folder), tables.snapshots(spark, folder))


READINGS_WITHOUT_METADATA_SQL = """
SELECT station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM detector_readings WHERE station_id NOT IN (SELECT station_id FROM station_snapshots)
GROUP BY station_id
"""


def moving_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reading counts and flow of stations whose location changed."""
    ids = catalog.moving_station_ids(tables.snapshots(spark, folder))
    return audits.daily_volume(tables.readings(spark, folder).join(station_keys(ids), "station_id", "left_semi"))


MOVING_STATION_READINGS_SQL = _LOCATION_COUNTS_SQL + """
SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS n_rows, sum(total_flow) AS total_flow
FROM detector_readings WHERE station_id IN (SELECT station_id FROM n WHERE n_locations > 1)
GROUP BY station_id, CAST(ts AS DATE)
"""
