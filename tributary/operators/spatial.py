"""Spatial joins on projected coordinates, expressed as grid equi-joins.

Spark has no spatial index, so each join hashes both sides to square grid
cells and equi-joins on the cell key; exact predicates run only on the
candidate pairs. This keeps every join a shuffle (or broadcast) join on an
ordinary column, with no Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.geometry import point_in_polygon, point_segment_distance, polygon_bbox
from tributary.session import cut_lineage


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """All pairs of left and right points at most ``radius`` apart, bound included.

    The right side is keyed by its grid cell of side ``radius``; each left
    point looks up the 3x3 block of cells around it, which holds every
    point within ``radius``. Adds ``distance`` in coordinate units.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    r = right.withColumn("_gx", _cell(F.col(rx), radius)).withColumn("_gy", _cell(F.col(ry), radius))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    lft = (
        left.withColumn("_gx", F.explode(F.transform(offsets, lambda o: _cell(F.col(lx), radius) + o)))
        .withColumn("_gy", F.explode(F.transform(offsets, lambda o: _cell(F.col(ly), radius) + o)))
    )
    return left_join_cells(lft, r)


def left_join_cells(lft: DataFrame, r: DataFrame) -> DataFrame:
    return lft.join(r, ["_gx", "_gy"]).drop("_gx", "_gy")


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    poly_col: str,
    cell_size: float,
    point_xy: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Pairs (point row, polygon row) where the polygon contains the point.

    Polygons are exploded to every grid cell their bounding box touches;
    each point looks up its own cell, then the bounding box and the
    even-odd edge test (half-open edges) decide. ``cell_size`` should be
    about the typical polygon width, so each polygon touches a few cells.
    """
    px, py = point_xy
    xmin, ymin, xmax, ymax = polygon_bbox(poly_col)
    polys = polygons.select(
        "*",
        xmin.alias("_xmin"),
        ymin.alias("_ymin"),
        xmax.alias("_xmax"),
        ymax.alias("_ymax"),
    )
    polys = polys.withColumn(
        "_gx", F.explode(F.sequence(_cell(F.col("_xmin"), cell_size), _cell(F.col("_xmax"), cell_size)))
    ).withColumn("_gy", F.explode(F.sequence(_cell(F.col("_ymin"), cell_size), _cell(F.col("_ymax"), cell_size))))
    pts = points.withColumn("_gx", _cell(F.col(px), cell_size)).withColumn("_gy", _cell(F.col(py), cell_size))
    cand = pts.join(polys, ["_gx", "_gy"])
    cand = cand.where(
        (F.col(px) >= F.col("_xmin"))
        & (F.col(px) <= F.col("_xmax"))
        & (F.col(py) >= F.col("_ymin"))
        & (F.col(py) <= F.col("_ymax"))
    )
    hit = cand.where(point_in_polygon(px, py, poly_col))
    return hit.drop("_gx", "_gy", "_xmin", "_ymin", "_xmax", "_ymax")


def line_segments(lines: DataFrame, id_col: str, line_col: str) -> DataFrame:
    """One row per straight segment of each line: (id, ax, ay, bx, by).

    A line of a single point gives one zero-length segment.
    """
    segs = lines.select(
        id_col,
        F.explode(
            F.expr(
                f"if(size({line_col}) = 1, array(struct({line_col}[0] as a, {line_col}[0] as b)), "
                f"transform(sequence(0, size({line_col}) - 2), i -> struct({line_col}[i] as a, {line_col}[i + 1] as b)))"
            )
        ).alias("_s"),
    )
    return segs.select(
        id_col,
        F.col("_s.a.x").alias("ax"),
        F.col("_s.a.y").alias("ay"),
        F.col("_s.b.x").alias("bx"),
        F.col("_s.b.y").alias("by"),
    )


def nearest_segments(
    points: DataFrame,
    point_key: str,
    segments: DataFrame,
    seg_id: str,
    cell_size: float,
    point_xy: tuple[str, str] = ("x", "y"),
    growth: float = 2.0,
) -> DataFrame:
    """For each point, the segment owner nearest to it, ties to the smaller id.

    Exact with no distance limit. Round ``k`` indexes segments by every grid
    cell their bounding box touches at cell side ``g``; a point looks at the
    3x3 block around its cell, and a best distance of at most ``g`` is
    final, because any closer segment must pass through that block. Points
    still unresolved go to the next round with a grid ``growth`` times
    coarser. Rounds stop when every point is resolved. Points without finite
    coordinates, and all points where there is no segment, have no row.
    Output: (point_key, seg_id, distance).
    """
    px, py = point_xy
    pts = points.select(point_key, F.col(px).alias("_px"), F.col(py).alias("_py"))
    resolved: DataFrame | None = None
    finite = [F.abs(c) < float("inf") for c in ("_px", "_py")]
    remaining = pts.where(finite[0] & finite[1])
    ends = [F.abs(c) < float("inf") for c in ("ax", "ay", "bx", "by")]
    segments = segments.where(ends[0] & ends[1] & ends[2] & ends[3])
    if segments.isEmpty():
        remaining = remaining.limit(0)
    g = float(cell_size)
    while True:
        segs = segments.select(
            seg_id,
            "ax",
            "ay",
            "bx",
            "by",
            F.explode(
                F.sequence(_cell(F.least("ax", "bx"), g), _cell(F.greatest("ax", "bx"), g))
            ).alias("_gx"),
        ).withColumn("_gy", F.explode(F.sequence(_cell(F.least("ay", "by"), g), _cell(F.greatest("ay", "by"), g))))
        offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        look = remaining.withColumn(
            "_gx", F.explode(F.transform(offsets, lambda o: _cell(F.col("_px"), g) + o))
        ).withColumn("_gy", F.explode(F.transform(offsets, lambda o: _cell(F.col("_py"), g) + o)))
        cand = look.join(segs, ["_gx", "_gy"])
        cand = cand.withColumn(
            "_dist",
            point_segment_distance(
                F.col("_px"), F.col("_py"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
            ),
        )
        best = cand.groupBy(point_key).agg(F.min(F.struct("_dist", seg_id)).alias("_best"))
        best = best.select(point_key, F.col(f"_best.{seg_id}").alias(seg_id), F.col("_best._dist").alias("distance"))
        done = best.where(F.col("distance") <= g)
        done = cut_lineage(done)
        resolved = done if resolved is None else resolved.unionByName(done)
        remaining = cut_lineage(remaining.join(done.select(point_key), point_key, "left_anti"))
        if remaining.isEmpty():
            break
        g *= growth
    return resolved
