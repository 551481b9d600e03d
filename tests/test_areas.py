"""Areas with detailed outlines: results equal a test against the whole ring, and no cell carries the ring."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from roadflow.functions.geometry import distance_to_outline, ring_edges, strictly_inside
from roadflow.operators import geo


def star(n: int, lon: float, lat: float, size: float) -> list[tuple[float, float]]:
    """A closed outline of ``n`` points that winds in and out."""
    turns = [2 * math.pi * i / n for i in range(n)]
    return [(lon + size * (0.8 + 0.2 * math.sin(9 * t)) * math.cos(t), lat + size * (0.8 + 0.2 * math.sin(9 * t)) * math.sin(t))
            for t in turns]


def test_detailed_outlines_are_cut_into_strips(spark):
    areas = spark.createDataFrame(
        [(1, star(10_000, -122.0, 37.0, 0.5)), (2, star(5, -121.6, 37.2, 0.4)), (3, [(10.0, 0.0), (11.0, 0.0), (11.0, 1.0), (10.0, 1.0)])],
        "area_id int, ring array<struct<lon double, lat double>>")
    cells = geo.area_cells(areas).cache()
    assert cells.agg(F.max(F.size("edges"))).first()[0] < 200
    assert cells.agg(F.sum(F.size("edges"))).first()[0] < 500_000
    rng = random.Random(1)
    points = [(i, rng.uniform(-122.7, -121.1), rng.uniform(36.3, 37.8)) for i in range(500)]
    points += [(500, 10.0, 0.5), (501, 10.5, 0.5), (502, 11.0, 1.0), (503, None, 1.0), (504, 10.5, 1.0), (505, 10.004, 0.5)]
    stations = spark.createDataFrame(points, "station_id long, longitude double, latitude double")
    pairs = stations.crossJoin(areas.select("area_id", ring_edges("ring").alias("edges")))

    def ids(df):
        return sorted((r["area_id"], r["station_id"]) for r in df.collect())

    inside = ids(pairs.where(strictly_inside("longitude", "latitude", "edges")))
    assert ids(geo.points_in_areas(stations, areas)) == inside and {a for a, _ in inside} == {1, 2, 3}
    near = ids(pairs.where(distance_to_outline("longitude", "latitude", "edges") < 0.01))
    assert ids(geo.near_outline(stations, areas, 0.01)) == near and len(near) > 10


def test_without_areas_nothing_is_inside(spark):
    stations = spark.createDataFrame([(1, 10.0, 0.5)], "station_id long, longitude double, latitude double")
    none = spark.createDataFrame([], "area_id int, ring array<struct<lon double, lat double>>")
    assert geo.points_in_areas(stations, none).count() == 0
