"""Study-area membership and boundary distances.

Whether a point lies inside an outline, or near it, depends only on the edges at
its own height. So each area is cut into strips, and a strip carries the edges that reach into it:
a detailed outline gets many thin strips with few edges each, and its ring is
never copied. A strip is cut into cells across its width, each point computes the cell it
lies in, and the two sides meet in an equi-join. The exact tests then run
on the point's few edges, and the work grows with the nearby pairs, not with points times areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geometry import distance_to_outline, ring_edges, strictly_inside

KM_TO_DEG = 0.01  # 1 km is taken as 0.01 degree for boundary buffers
EDGES_PER_STRIP = 8
CELLS_PER_STRIP = 4


def _level(size, pieces):
    """Smallest n for which cells of 2^-n degrees cut ``size`` into at least ``pieces``; within -8 and 30."""
    wanted = F.ceil(F.log2(pieces / F.greatest(size, F.lit(1e-9))))
    return F.least(F.greatest(wanted, F.lit(-8)), F.lit(30)).cast("int")


def _cell(value, level):
    return F.floor(value * F.pow(F.lit(2.0), level)).cast("bigint")


def area_cells(areas: DataFrame, pad: float = 0.0) -> DataFrame:
    """``area_id, edges`` and the cell ``level_x, level_y, cx, cy`` for all cells that an area, widened by ``pad``, touches."""
    edges = areas.select("area_id", F.size("ring").alias("n"), F.inline(ring_edges("ring"))).withColumns({
        "low": F.least("y1", "y2") - pad, "high": F.greatest("y1", "y2") + pad})
    boxes = edges.groupBy("area_id").agg(
        (F.min(F.least("x1", "x2")) - pad).alias("left"), (F.max(F.greatest("x1", "x2")) + pad).alias("right"),
        F.min("low").alias("bottom"), F.max("high").alias("top"), F.max("n").alias("n"))
    boxes = boxes.select("area_id", "left", "right", _level(F.col("right") - F.col("left"), F.lit(CELLS_PER_STRIP)).alias("level_x"),
                         _level(F.col("top") - F.col("bottom"), F.col("n") / EDGES_PER_STRIP).alias("level_y"))
    cut = edges.drop("n").join(boxes, "area_id")
    rows = F.sequence(_cell(F.col("low"), F.col("level_y")), _cell(F.col("high"), F.col("level_y")))
    strips = cut.withColumn("cy", F.explode(rows)).groupBy("area_id", "left", "right", "level_x", "level_y", "cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    across = F.sequence(_cell(F.col("left"), F.col("level_x")), _cell(F.col("right"), F.col("level_x")))
    return strips.select("area_id", "edges", "level_x", "level_y", "cy", F.explode(across).alias("cx"))


def _candidates(points: DataFrame, areas: DataFrame, pad: float = 0.0) -> DataFrame:
    """Each located point with the areas whose cells it lies in, and their ``edges`` there."""
    cells = area_cells(areas, pad)
    # The sizes of cells in use are at most a few dozen, whatever the number of areas.
    sizes = [tuple(r) for r in cells.select("level_x", "level_y").distinct().collect()]
    located = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    used = F.array(*[F.struct(F.lit(x).alias("level_x"), F.lit(y).alias("level_y")) for x, y in sizes]) if sizes else \
        F.array().cast("array<struct<level_x: int, level_y: int>>")
    placed = located.select("*", F.inline(used)).withColumns({
        "cx": _cell(F.col("longitude"), F.col("level_x")), "cy": _cell(F.col("latitude"), F.col("level_y"))})
    keys = ["level_x", "level_y", "cx", "cy"]
    return placed.join(cells, keys).drop(*keys)


def points_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows of ``points`` strictly inside each area, with ``area_id``; repeats kept.

    ``points`` needs ``latitude`` and ``longitude``; NULL coordinates never match.
    """
    return _candidates(points, areas).where(strictly_inside("longitude", "latitude", "edges")).drop("edges")


def stations_in_area(meta: DataFrame, areas: DataFrame) -> DataFrame:
    """Snapshot rows strictly inside each area."""
    return points_in_areas(meta, areas).select("area_id", "station_id", "snapshot_date", "latitude", "longitude")


def area_members(meta: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct ``(area_id, station_id)`` of stations inside an area in any snapshot."""
    return points_in_areas(meta.select("station_id", "latitude", "longitude"), areas) \
        .select("area_id", "station_id").distinct()


def stations_ever_in_area(meta: DataFrame, areas: DataFrame) -> DataFrame:
    """The whole snapshot history of stations inside the area(s) at least once."""
    ids = area_members(meta, areas).select("station_id").distinct()
    return meta.join(ids, "station_id", "left_semi")


def boundary_distance(locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Distance in degrees from each location to each area's outline, and whether it is inside.

    Every (area, location) pair is part of the answer, so the area table,
    a handful of polygons, is paired with each location. Callers pass the
    areas through :func:`roadflow.session.broadcast_if_small`, so the
    pairing is a map-side broadcast of a checked-size table.
    """
    pts = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = pts.crossJoin(areas.select("area_id", ring_edges("ring").alias("edges")))
    return pairs.select(
        "area_id", "station_id", "latitude", "longitude",
        distance_to_outline("longitude", "latitude", "edges").alias("distance"),
        strictly_inside("longitude", "latitude", "edges").alias("inside"))


def near_outline(locations: DataFrame, areas: DataFrame, limit_deg: float) -> DataFrame:
    """Distinct ``(area_id, station_id)`` with a location closer than ``limit_deg`` to an outline.

    Only edges within the limit above or below a point can be that close, so the strips are widened by it.
    """
    near = distance_to_outline("longitude", "latitude", "edges") < limit_deg
    return _candidates(locations, areas, limit_deg).where(near).select("area_id", "station_id").distinct()
