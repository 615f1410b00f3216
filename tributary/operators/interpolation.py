"""Scattered interpolation of point values to target points, per group.

Used per month: the stations with a value that month span a surface, which is read at the zone centroids. Stations seldom
change, so most months share one layout of points. Each distinct layout is triangulated once, its triangles are spread over
a grid, and an equi-join on layout and cell finds the triangle around each target. The values of all months then follow by
column expressions.

Two methods:

* ``linear``: the piecewise-linear interpolant over the Delaunay triangulation (Bowyer-Watson).
* ``cubic``: a cubic radial basis function with a linear trend, exact at the stations and on planes.

Both give NULL outside the convex hull and where fewer than three points, not all on one line, have a value. Points without
coordinates or value take no part, and of several values at one place the least counts. Results below ``min_value`` are
raised to it. One row holds the points of one group, so their number is bounded by the station network, not by the length of
the record.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import cut_lineage

TRIANGLES = "array<struct<at: array<int>, xs: array<double>, ys: array<double>>>"
CUBIC = "struct<x0: double, y0: double, scale: double, terms: array<double>>"


def delaunay(points: np.ndarray) -> np.ndarray:
    """Delaunay triangles (k, 3) of distinct 2-D points by Bowyer-Watson.

    Points are centred and scaled first, so the empty-circumcircle tests
    are well conditioned in projected metres.
    """
    n = len(points)
    if n < 3:
        return np.zeros((0, 3), dtype=int)
    centre = points.mean(axis=0)
    scale = float(np.abs(points - centre).max()) or 1.0
    p = (points - centre) / scale
    big = 1e4
    pts = np.vstack([p, [[-big, -big], [big, -big], [0.0, big]]])
    tris = [(n, n + 1, n + 2)]

    def circum(t):
        (ax, ay), (bx, by), (cx, cy) = pts[t[0]], pts[t[1]], pts[t[2]]
        d = 2 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
        if d == 0:
            return None
        ux = ((ax * ax + ay * ay) * (by - cy) + (bx * bx + by * by) * (cy - ay) + (cx * cx + cy * cy) * (ay - by)) / d
        uy = ((ax * ax + ay * ay) * (cx - bx) + (bx * bx + by * by) * (ax - cx) + (cx * cx + cy * cy) * (bx - ax)) / d
        return ux, uy, (ax - ux) ** 2 + (ay - uy) ** 2

    cache = {tris[0]: circum(tris[0])}
    for i in range(n):
        x, y = pts[i]
        bad = []
        for t in tris:
            c = cache[t]
            if c is None or (x - c[0]) ** 2 + (y - c[1]) ** 2 < c[2] * (1 + 1e-12):
                bad.append(t)
        edges: dict[tuple[int, int], int] = {}
        for t in bad:
            for e in ((t[0], t[1]), (t[1], t[2]), (t[2], t[0])):
                k = (min(e), max(e))
                edges[k] = edges.get(k, 0) + 1
        bad_set = set(bad)
        tris = [t for t in tris if t not in bad_set]
        for (a, b), cnt in edges.items():
            if cnt == 1:
                t = (a, b, i)
                cache[t] = circum(t)
                tris.append(t)
    out = [t for t in tris if max(t) < n]
    return np.array(out, dtype=int).reshape(-1, 3)


def _triangles(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Every row's triangles, each with the numbers and coordinates of its corners; those without area are left out."""

    def of_layout(x: np.ndarray, y: np.ndarray) -> list[dict]:
        corners = delaunay(np.column_stack([x, y]))
        a, b, c = corners.T
        twice_area = (y[b] - y[c]) * (x[a] - x[c]) + (x[c] - x[b]) * (y[a] - y[c])
        return [{"at": t, "xs": x[t], "ys": y[t]} for t in corners[np.abs(twice_area) >= 1e-18]]

    return pd.Series([of_layout(x, y) for x, y in zip(xs, ys, strict=True)])


def _cubic_terms(xs: pd.Series, ys: pd.Series, values: pd.Series) -> pd.DataFrame:
    """Factors of r^3 around every point, then of 1, x and y, on centred and scaled coordinates."""

    def solve(x: np.ndarray, y: np.ndarray, value: np.ndarray) -> tuple:
        n, points = len(x), np.column_stack([x, y])
        centre = points.mean(axis=0)
        scale = float(np.abs(points - centre).max()) or 1.0
        points = (points - centre) / scale
        system = np.zeros((n + 3, n + 3))
        system[:n, :n] = np.square(points[:, None] - points[None]).sum(-1) ** 1.5
        system[:n, n:] = np.column_stack([np.ones(n), points])
        system[n:, :n] = system[:n, n:].T
        terms = np.linalg.lstsq(system, np.concatenate([value, np.zeros(3)]), rcond=None)[0]
        return *centre, scale, terms

    rows = [solve(*row) for row in zip(xs, ys, values, strict=True)]
    return pd.DataFrame(rows, columns=["x0", "y0", "scale", "terms"])


# Ship the solvers to Python workers by value, so they run whether or not the package is installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _surfaces(values: DataFrame) -> DataFrame:
    """One row per group with its points in order, their values and a digest that equal layouts share."""
    known = values.dropna(subset=["x", "y", "value"]).groupBy("grp", "x", "y").agg(F.min("value").alias("value"))
    points = known.groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("x", "y", "value"))).alias("p"))
    rows = points.where(F.size("p") >= 3).select("grp", F.col("p.x").alias("xs"), F.col("p.y").alias("ys"), F.col("p.value").alias("vs"))
    return rows.withColumn("layout", F.sha2(F.to_json(F.array("xs", "ys")), 256))


def _corner_shares(x: Column, y: Column) -> list[Column]:
    """Barycentric weights of a place for the corners in the arrays ``xs`` and ``ys``."""
    (ax, bx, cx), (ay, by, cy) = ([F.col(name)[k] for k in range(3)] for name in ("xs", "ys"))
    det = (by - cy) * (ax - cx) + (cx - bx) * (ay - cy)
    first = ((by - cy) * (x - cx) + (cx - bx) * (y - cy)) / det
    second = ((cy - ay) * (x - cx) + (ax - cx) * (y - cy)) / det
    return [first, second, 1 - first - second]


def _enclosing_triangles(surfaces: DataFrame, targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(layout, x, y, at, shares): the triangle of each layout that holds each target, and the weights of its corners."""
    side = lambda axis: F.array_max(axis) - F.array_min(axis)
    cell = F.greatest(side("xs"), side("ys")) / F.ceil(F.sqrt(F.size("xs")))
    layouts = surfaces.groupBy("layout").agg(F.first("xs").alias("xs"), F.first("ys").alias("ys")).withColumn("cell", cell)
    # A margin keeps targets that rounding puts just outside a triangle in one of its cells.
    cells = lambda axis: F.sequence(
        F.floor(F.array_min(axis) / F.col("cell") - 1e-6), F.floor(F.array_max(axis) / F.col("cell") + 1e-6)
    )
    triangulate = F.pandas_udf(_triangles, TRIANGLES)
    triangles = (
        layouts.select("layout", "cell", F.explode(triangulate("xs", "ys")).alias("t"))
        .select("layout", "cell", "t.*")
        .select("*", F.explode(cells("xs")).alias("column"))
        .select("*", F.explode(cells("ys")).alias("row"))
        .drop("cell")
    )
    places = (
        targets.dropna(subset=["x", "y"])
        .join(surfaces.select("grp", "layout"), "grp")
        .select("layout", "x", "y")
        .distinct()
        .join(layouts.select("layout", "cell"), "layout")
        .select("layout", "x", "y", F.floor(F.col("x") / F.col("cell")).alias("column"), F.floor(F.col("y") / F.col("cell")).alias("row"))
    )
    shares = _corner_shares(F.col("x"), F.col("y"))
    held = places.join(triangles, ["layout", "column", "row"]).where(F.least(*shares) >= -tolerance)
    first = held.groupBy("layout", "x", "y").agg(F.min(F.struct("at", F.array(*shares).alias("shares"))).alias("t"))
    return first.select("layout", "x", "y", "t.*")


def interpolate_points(
    values: DataFrame, targets: DataFrame, method: str = "linear", min_value: float | None = 0.0
) -> DataFrame:
    """Interpolate (grp, x, y, value) to (grp, key, x, y) within each group: (grp, key, value), one row per target."""
    if method not in ("linear", "cubic"):
        raise ValueError(f"unknown method {method!r}")
    surfaces = _surfaces(values)
    if method == "cubic":
        surfaces = surfaces.withColumn("cubic", F.pandas_udf(_cubic_terms, CUBIC)("xs", "ys", "vs"))
    surfaces = cut_lineage(surfaces)
    triangles = _enclosing_triangles(surfaces, targets)
    if method == "linear":
        value = F.expr("shares[0] * vs[at[0]] + shares[1] * vs[at[1]] + shares[2] * vs[at[2]]")
        surface = surfaces.select("grp", "layout", "vs")
    else:
        value = F.expr("""
            aggregate(sequence(0, size(xs) - 1), 0D, (sum, k) ->
                sum + cubic.terms[k] * power(power((xs[k] - x) / cubic.scale, 2) + power((ys[k] - y) / cubic.scale, 2), 1.5))
            + cubic.terms[size(xs)]
            + cubic.terms[size(xs) + 1] * (x - cubic.x0) / cubic.scale
            + cubic.terms[size(xs) + 2] * (y - cubic.y0) / cubic.scale
        """)
        triangles = triangles.select("layout", "x", "y", "at")
        surface = surfaces.select("grp", "layout", "xs", "ys", "cubic")
    placed = targets.select("grp", "key", "x", "y").join(surfaces.select("grp", "layout"), "grp", "left")
    placed = placed.join(triangles, ["layout", "x", "y"], "left").drop("layout").join(surface.drop("layout"), "grp", "left")
    found = placed.select("grp", "key", F.when(F.col("at").isNotNull(), value).alias("value"))
    if min_value is None:
        return found
    return found.withColumn("value", F.when(F.col("value") < min_value, F.lit(min_value)).otherwise(F.col("value")))
