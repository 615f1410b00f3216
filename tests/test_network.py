"""Network closure, validity and spatial predicates on small networks built here."""

import random

import pytest
from pyspark.sql import functions as F

from tributary.functions.geometry import point_in_polygon, polygon_area, polygon_centroid
from tributary.operators.network import accumulate_downstream, invalid_reaches, upstream_closure
from tributary.operators.spatial import line_segments, nearest_segments
from tributary.plans.catchments import catchment_outline


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "reach_id long, downstream_id long")


def _brute_upstream(pairs, stop):
    down = dict(pairs)
    out = {}
    for r in down:
        cur, steps, seen = r, 0, set()
        while cur is not None and cur not in seen:
            if cur == stop:
                out[r] = steps
                break
            seen.add(cur)
            cur, steps = down.get(cur), steps + 1
    return out


def test_small_tree_closure(spark):
    pairs = [(1, None), (2, 1), (3, 1), (4, 2), (5, 2)]
    stops = spark.createDataFrame([(1,), (2,)], "reach_id long")
    closure, _, tree = upstream_closure(_edges(spark, pairs), stops)
    got = {}
    for r in closure.collect():
        got.setdefault(r.stop, {})[r.reach_id] = r.depth
    assert got[1] == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2}
    assert got[2] == {2: 0, 4: 1, 5: 1}
    assert [(r.reach_id, r.parent, r.steps) for r in tree.collect()] == [(2, 1, 1)]


def test_deep_chain_closes_in_full(spark):
    pairs = [(0, None)] + [(k, k - 1) for k in range(1, 150)]
    stops = spark.createDataFrame([(0,), (70,)], "reach_id long")
    closure, _, _ = upstream_closure(_edges(spark, pairs), stops)
    got = {(r.stop, r.reach_id): r.depth for r in closure.collect()}
    assert sum(1 for s, _ in got if s == 0) == 150
    assert got[(0, 149)] == 149 and got[(70, 149)] == 79
    assert sum(1 for s, _ in got if s == 70) == 80


def test_random_forest_matches_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(0, None), (1, None)]
    for k in range(2, 300):
        pairs.append((k, rnd.randrange(0, k)))
    stops_ids = [0, 5, 17, 40, 41, 120]
    closure, _, _ = upstream_closure(_edges(spark, pairs), spark.createDataFrame([(s,) for s in stops_ids], "reach_id long"))
    got = {}
    for r in closure.collect():
        got.setdefault(r.stop, {})[r.reach_id] = r.depth
    for s in stops_ids:
        assert got.get(s, {}) == _brute_upstream(pairs, s)


def test_cycles_and_dangling_reaches_are_invalid(spark):
    pairs = [(1, None), (2, 1), (10, 11), (11, 12), (12, 10), (13, 10), (20, 99), (21, 20), (22, 21)]
    got = {r.reach_id: r.reason for r in invalid_reaches(_edges(spark, pairs)).collect()}
    assert got == {10: "cycle", 11: "cycle", 12: "cycle", 13: "cycle", 20: "dangling", 21: "dangling", 22: "dangling"}


def test_point_in_square_with_half_open_edges(spark):
    square = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]
    pts = [(1.0, 1.0, True), (0.0, 2.0, True), (4.0, 2.0, False), (5.0, 1.0, False), (2.0, 0.0, True), (2.0, 4.0, False)]
    df = spark.createDataFrame(
        [(x, y, square, want) for x, y, want in pts],
        "px double, py double, poly array<array<struct<x:double,y:double>>>, want boolean",
    )
    for r in df.select("want", point_in_polygon("px", "py", "poly").alias("got")).collect():
        assert r.want == r.got


def test_shared_edges_put_a_point_in_one_tile(spark):
    tiles = []
    for i in range(3):
        for j in range(3):
            x, y = float(i), float(j)
            tiles.append((i * 3 + j, [[(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]]))
    df = spark.createDataFrame(tiles, "id int, poly array<array<struct<x:double,y:double>>>")
    for px, py in [(1.0, 1.0), (1.0, 1.5), (1.5, 1.0), (2.0, 2.0), (0.5, 0.5)]:
        hits = df.where(point_in_polygon(str(px), str(py), "poly")).count()
        assert hits == 1, (px, py)


def test_area_and_centroid_of_an_l_shape(spark):
    ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (1.0, 1.0), (1.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    hole = [(0.2, 0.2), (0.2, 0.4), (0.4, 0.4), (0.4, 0.2), (0.2, 0.2)]
    df = spark.createDataFrame([([ring],), ([list(reversed(ring))],), ([ring, hole],)], "poly array<array<struct<x:double,y:double>>>")
    cx, cy = polygon_centroid("poly")
    rows = df.select(polygon_area("poly").alias("a"), cx.alias("x"), cy.alias("y")).collect()
    for r in rows[:2]:
        assert abs(r.a - 3.0) < 1e-12 and abs(r.x - 5 / 6) < 1e-12 and abs(r.y - 5 / 6) < 1e-12
    assert abs(rows[2].a - 2.96) < 1e-12
    assert abs(rows[2].x - (3 * 5 / 6 - 0.04 * 0.3) / 2.96) < 1e-12


def test_nearest_segment_with_no_distance_limit(spark):
    lines = spark.createDataFrame(
        [(1, [(0.0, 0.0), (10.0, 0.0)]), (2, [(0.0, 5.0), (10.0, 5.0)]), (3, [(100000.0, 0.0), (100001.0, 0.0)])],
        "reach_id long, geometry array<struct<x:double,y:double>>",
    )
    pts = spark.createDataFrame([("a", 5.0, 1.0), ("b", 5.0, 2.5), ("c", 90000.0, 30000.0)], "site string, x double, y double")
    got = {r.site: (r.reach_id, r.distance) for r in nearest_segments(pts, "site", line_segments(lines, "reach_id", "geometry"), "reach_id", 1.0).collect()}
    assert got["a"] == (1, 1.0)
    assert got["b"] == (1, 2.5)
    assert got["c"][0] == 3


def test_outline_of_tiles(spark):
    cells = []
    for i, (x, y) in enumerate([(0, 0), (1, 0), (2, 0), (0, 1), (2, 1), (0, 2), (1, 2), (2, 2), (5, 5)]):
        cells.append((i, [[(float(x), float(y)), (x + 1.0, float(y)), (x + 1.0, y + 1.0), (float(x), y + 1.0), (float(x), float(y))]]))
    reaches = spark.createDataFrame(cells, "reach_id long, cell array<array<struct<x:double,y:double>>>")
    upstream = reaches.select(F.lit("s").alias("site"), "reach_id")
    r = catchment_outline(upstream, reaches).collect()[0]
    assert abs(r.area_km2 * 1e6 - 9.0) < 1e-9
    assert len(r.geometry) == 3
    df = spark.createDataFrame([(r.geometry,)], "poly array<array<struct<x:double,y:double>>>")
    inside = lambda x, y: df.select(point_in_polygon(str(x), str(y), "poly")).first()[0]
    assert inside(0.5, 0.5) and not inside(1.5, 1.5) and inside(5.5, 5.5) and not inside(4.0, 4.0)


def _box(x, y, width, height, turn=0):
    ring = [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]
    ring = ring[turn:] + ring[:turn]
    return [[(float(a), float(b)) for a, b in [*ring, ring[0]]]]


def test_outline_is_the_union_of_cells_that_overlap_repeat_or_share_no_corner(spark):
    diamond = [[(5.0, 0.0), (10.0, 5.0), (5.0, 10.0), (0.0, 5.0), (5.0, 0.0)]]
    cases = {
        "overlap": ([_box(0, 0, 2, 2), _box(1, 1, 2, 2)], 7.0),
        "repeat": ([_box(0, 0, 2, 2), _box(0, 0, 2, 2, turn=2), [_box(0, 0, 2, 2)[0][::-1]]], 4.0),
        "unshared corner": ([_box(0, 0, 2, 2), _box(2, 0, 1, 1), _box(2, 1, 1, 1)], 6.0),
        "inside": ([_box(0, 0, 4, 4), _box(1, 1, 1, 1)], 16.0),
        "inside with shared edge": ([_box(0, 0, 4, 4), _box(0, 1, 2, 2)], 16.0),
        "hole filled in part": ([[_box(0, 0, 4, 4)[0], _box(1, 1, 2, 2)[0]], _box(1, 1, 1, 2)], 14.0),
        "cross": ([_box(0, 1, 3, 1), _box(1, 0, 1, 3)], 5.0),
        "sloped": ([diamond, _box(0, 0, 5, 5)], 50.0 + 12.5),
        "apart": ([_box(0, 0, 1, 1), _box(3, 3, 1, 1)], 2.0),
        "none": ([None, []], 0.0),
    }
    rows = [(f"{name}", 100 * k + n, cell) for k, (name, (cells, _)) in enumerate(cases.items()) for n, cell in enumerate(cells)]
    shift = lambda cell, k: cell and [[(x + 50.0 * k, y) for x, y in ring] for ring in cell]
    rows = [(name, reach, shift(cell, reach // 100)) for name, reach, cell in rows]
    table = spark.createDataFrame(rows, "site string, reach_id long, cell array<array<struct<x:double,y:double>>>")
    found = {r.site: r for r in catchment_outline(table.select("site", "reach_id"), table.select("reach_id", "cell"), grid=3.0).collect()}
    assert {site: round(r.area_km2 * 1e6, 6) for site, r in found.items()} == {name: area for name, (_, area) in cases.items()}
    assert found["none"].geometry == [] and len(found["apart"].geometry) == 2 and len(found["hole filled in part"].geometry) == 2
    points = [(name, k, x / 8 + 0.03 + 50 * k, y / 8 + 0.04) for k, name in enumerate(cases) for x in range(82) for y in range(82)]
    spots = spark.createDataFrame(points, "site string, k int, px double, py double")
    outlines = spark.createDataFrame([(r.site, r.geometry) for r in found.values()], "site string, poly array<array<struct<x:double,y:double>>>")
    within = spots.join(outlines, "site").select("site", "px", "py", point_in_polygon("px", "py", "poly").alias("got"))
    cells = table.where("size(cell) > 0").withColumnRenamed("cell", "poly")
    covered = spots.join(cells, "site").groupBy("site", "px", "py").agg(F.max(point_in_polygon("px", "py", "poly")).alias("want"))
    assert within.join(covered, ["site", "px", "py"], "left").where("got <> coalesce(want, false)").count() == 0


def test_points_on_sloped_edges_belong_to_the_polygon_above(spark):
    corners = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    cases = []
    for a, b, below, above in ((0, 2, 1, 3), (3, 1, 0, 2)):
        for third, want in ((below, False), (above, True)):
            ring = [corners[k] for k in (a, b, third, a)]
            cases.append((2.0, 2.0, [ring], want))
    df = spark.createDataFrame(cases, "px double, py double, poly array<array<struct<x:double,y:double>>>, want boolean")
    for r in df.select("want", point_in_polygon("px", "py", "poly").alias("got")).collect():
        assert r.want == r.got


def test_sums_flow_down_long_chains_and_bushes(spark):
    dice = random.Random(4)
    pairs = [(0, None)] + [(k, k - 1) for k in range(1, 1200)] + [(k, dice.randrange(0, k)) for k in range(1200, 1600)] + [(5000, None)]
    values = [(r, float(r % 7), 1) for r, _ in pairs if r % 3] + [(6, None, 2), (6, 1.5, 3)]
    table = spark.createDataFrame(values, "reach_id long, volume double, waps long")
    got = {r.reach_id: (r.volume, r.waps) for r in accumulate_downstream(_edges(spark, pairs), table, ["volume", "waps"]).collect()}
    want = {r: [0.0, 0] for r, _ in pairs}
    for reach, volume, waps in values:
        want[reach][0] += volume or 0.0
        want[reach][1] += waps
    for reach, down in sorted(pairs, reverse=True):  # every reach here drains into a smaller id
        if down is not None:
            want[down][0] += want[reach][0]
            want[down][1] += want[reach][1]
    assert got == {r: tuple(v) for r, v in want.items()}


def test_sums_refuse_a_loop(spark):
    with pytest.raises(ValueError, match="loop"):
        accumulate_downstream(_edges(spark, [(1, 2), (2, 1)]), spark.createDataFrame([(1, 1.0)], "reach_id long, v double"), ["v"])
