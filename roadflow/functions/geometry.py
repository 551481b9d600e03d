"""Planar point-in-polygon and point-to-outline distance as array expressions.

A ring is ``array<struct<lon double, lat double>>``: one closed outline whose
first vertex is not repeated. Tests take its edges, or those of them that can matter. x is
longitude, y is latitude, and distances are in degrees. The expressions run inside whole-stage codegen; no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: str | Column) -> Column:
    """Array of (x1, y1, x2, y2) for every edge, including last vertex -> first."""
    ring = F.col(ring) if isinstance(ring, str) else ring
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i]["lon"].alias("x1"), ring[i]["lat"].alias("y1"),
            ring[F.pmod(i + 1, n)]["lon"].alias("x2"), ring[F.pmod(i + 1, n)]["lat"].alias("y2"),
        ),
    )


def on_outline(x: Column, y: Column, edges: Column) -> Column:
    """True when (x, y) lies on an edge or one of its ends (exact arithmetic)."""
    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        return ((cross == 0)
                & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
                & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, on_edge)


def crossings_odd(x: Column, y: Column, edges: Column) -> Column:
    """Even-odd ray casting: an odd number of edges cross the ray to +x."""
    def step(acc, e):
        straddles = (e["y1"] > y) != (e["y2"] > y)
        x_at = F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"]) + e["x1"]
        return F.when(straddles & (x < x_at), ~acc).otherwise(acc)
    return F.aggregate(edges, F.lit(False), step)


def strictly_inside(x: str | Column, y: str | Column, edges: str | Column) -> Column:
    """Point strictly inside the ring of ``edges``; the outline and NULL coordinates are outside.

    Edges that lie wholly above or below the point may be missing.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    edges = F.col(edges) if isinstance(edges, str) else edges
    inside = crossings_odd(x, y, edges) & ~on_outline(x, y, edges)
    return F.when(x.isNull() | y.isNull(), F.lit(False)).otherwise(F.coalesce(inside, F.lit(False)))


def distance_to_outline(x: str | Column, y: str | Column, edges: str | Column) -> Column:
    """Minimum Euclidean distance from (x, y) to any of the edges."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    edges = F.col(edges) if isinstance(edges, str) else edges

    def seg_dist(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        len2 = dx * dx + dy * dy
        t = F.coalesce(F.greatest(F.lit(0.0), F.least(
            F.lit(1.0), F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, len2))), F.lit(0.0))
        px, py = e["x1"] + t * dx, e["y1"] + t * dy
        return F.sqrt((x - px) * (x - px) + (y - py) * (y - py))

    return F.array_min(F.transform(edges, seg_dist))
