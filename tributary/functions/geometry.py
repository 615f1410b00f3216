"""Planar geometry on coordinate arrays, as JVM-side column expressions.

A ring is ``array<struct<x, y>>``; a polygon is ``array<ring>``. Rings may
be closed (last point equal to the first) or open: every edge runs from
point ``i`` to point ``(i + 1) mod n``, so a closing duplicate adds a
zero-length edge and changes nothing.

The expressions use Spark's higher-order array functions, so they run
per row inside the executors with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_fold(ring: str, init: str, acc_type_expr: str) -> str:
    """SQL fold over the edges (a = ring[i], b = ring[(i+1) % n]) of ``ring``."""
    return (
        f"if(size({ring}) < 2, {init}, aggregate(sequence(0, size({ring}) - 1), {init}, "
        f"(acc, i) -> {acc_type_expr}))"
    )


def _a(ring: str) -> str:
    return f"{ring}[i]"


def _b(ring: str) -> str:
    return f"{ring}[(i + 1) % size({ring})]"


def ring_signed_area_sql(ring: str, ox: str = "0D", oy: str = "0D") -> str:
    """Shoelace area, positive for anticlockwise rings; coordinates shifted by (ox, oy)."""
    a, b = _a(ring), _b(ring)
    term = f"acc + (({a}.x - {ox}) * ({b}.y - {oy}) - ({b}.x - {ox}) * ({a}.y - {oy}))"
    return f"({_edge_fold(ring, '0D', term)} / 2D)"


def _ring_moment_sql(ring: str, coord: str, ox: str, oy: str) -> str:
    """Sum of (c_i + c_{i+1}) * cross_i over edges, for the centroid numerator."""
    a, b = _a(ring), _b(ring)
    o = ox if coord == "x" else oy
    cross = f"(({a}.x - {ox}) * ({b}.y - {oy}) - ({b}.x - {ox}) * ({a}.y - {oy}))"
    term = f"acc + (({a}.{coord} - {o}) + ({b}.{coord} - {o})) * {cross}"
    return _edge_fold(ring, "0D", term)


def polygon_area(poly: str) -> Column:
    """Area enclosed by the first ring minus the areas of the other rings, whatever their orientation."""
    ox, oy = f"{poly}[0][0].x", f"{poly}[0][0].y"
    sql = (
        f"if(size({poly}) = 0, 0D, aggregate(transform({poly}, (r, k) -> "
        f"if(k = 0, 1D, -1D) * abs({ring_signed_area_sql('r', ox, oy)})), 0D, (s, v) -> s + v))"
    )
    return F.expr(sql)


def polygon_oriented_area(poly: str) -> Column:
    """Sum of signed ring areas: shells anticlockwise add, holes clockwise subtract.

    Suits multi-shell outlines where orientation, not position, marks holes.
    """
    ox, oy = f"{poly}[0][0].x", f"{poly}[0][0].y"
    sql = (
        f"if(size({poly}) = 0, 0D, aggregate(transform({poly}, r -> {ring_signed_area_sql('r', ox, oy)}), "
        f"0D, (s, v) -> s + v))"
    )
    return F.expr(sql)


def polygon_centroid(poly: str) -> tuple[Column, Column]:
    """Area-weighted centroid of the first ring minus the other rings.

    Each ring's centroid is weighted by its absolute area, negative for
    holes. Coordinates are shifted by the first vertex for precision.
    """
    ox, oy = f"{poly}[0][0].x", f"{poly}[0][0].y"
    area_r = ring_signed_area_sql("r", ox, oy)

    def weighted(coord: str) -> str:
        # |A| * c = sign(A) * moment / 6, with hole rings negated.
        moment = _ring_moment_sql("r", coord, ox, oy)
        return (
            f"aggregate(transform({poly}, (r, k) -> if(k = 0, 1D, -1D) * signum({area_r}) * {moment} / 6D), "
            f"0D, (s, v) -> s + v)"
        )

    area = (
        f"aggregate(transform({poly}, (r, k) -> if(k = 0, 1D, -1D) * abs({area_r})), 0D, (s, v) -> s + v)"
    )
    cx = F.expr(f"if(size({poly}) = 0, CAST(NULL AS DOUBLE), {ox} + try_divide({weighted('x')}, {area}))")
    cy = F.expr(f"if(size({poly}) = 0, CAST(NULL AS DOUBLE), {oy} + try_divide({weighted('y')}, {area}))")
    return cx, cy


def point_in_polygon(px: str, py: str, poly: str) -> Column:
    """Even-odd test of point (px, py) against every ring of ``poly``.

    Edges are half-open: a point on an edge belongs to the polygon whose
    interior lies above it, or to its right for a vertical edge, so a point
    on an edge shared by two tiles is in exactly one of them. The crossing
    test is written without division.
    """
    a, b = "r[i]", "r[(i + 1) % size(r)]"
    crosses = (
        f"((({a}.x > {px}) != ({b}.x > {px})) AND "
        f"if({b}.x > {a}.x, ({px} - {a}.x) * ({b}.y - {a}.y) > ({py} - {a}.y) * ({b}.x - {a}.x), "
        f"({px} - {a}.x) * ({b}.y - {a}.y) < ({py} - {a}.y) * ({b}.x - {a}.x)))"
    )
    ring_parity = f"if(size(r) < 2, false, aggregate(sequence(0, size(r) - 1), false, (acc, i) -> acc != {crosses}))"
    sql = f"coalesce(aggregate({poly}, false, (inside, r) -> inside != {ring_parity}), false)"
    return F.expr(sql)


def polygon_bbox(poly: str) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) over all vertices of a polygon."""
    pts = f"flatten({poly})"
    return (
        F.expr(f"array_min(transform({pts}, p -> p.x))"),
        F.expr(f"array_min(transform({pts}, p -> p.y))"),
        F.expr(f"array_max(transform({pts}, p -> p.x))"),
        F.expr(f"array_max(transform({pts}, p -> p.y))"),
    )


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance from a point to the closed segment a-b."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / F.when(len2 > 0, len2))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(t, F.lit(0.0))))
    qx, qy = ax + t * dx, ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
