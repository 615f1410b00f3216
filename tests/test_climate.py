"""ETo, projection and interpolation on worked cases."""

import math

from pyspark.sql import functions as F

from tributary.functions import eto as E
from tributary.functions.projection import transverse_mercator
from tributary.operators.interpolation import delaunay, interpolate_points


def test_fao56_examples(spark):
    cases = [
        # place, tmax, tmin, ea, u2, sunshine hours, latitude, z, day, G, Ra, Rn, ETo
        ("Bangkok", 34.8, 25.6, 2.85, 2.0, 8.5, 13 + 44 / 60, 2.0, 105, 0.14, 38.058, 14.333, 5.716),
        ("Brussels", 21.5, 12.3, 1.409, 2.078, 9.25, 50 + 48 / 60, 100.0, 187, 0.0, 41.088, 13.284, 3.880),
    ]
    df = spark.createDataFrame(
        [c[:10] for c in cases],
        "place string, tmax double, tmin double, ea double, u2 double, n double, lat double, z double, j int, g double",
    )
    ra, daylight = E.extraterrestrial_radiation(F.col("lat"), F.col("j"))
    rs = E.solar_radiation(F.lit(None).cast("double"), F.col("n"), daylight, ra, F.col("tmax"), F.col("tmin"))
    eto, rn = E.penman_monteith(F.col("tmax"), F.col("tmin"), F.col("ea"), F.col("u2"), rs, ra, F.col("z"), F.col("g"))
    got = {r.place: r for r in df.select("place", ra.alias("ra"), rn.alias("rn"), eto.alias("eto")).collect()}
    for place, *_, want_ra, want_rn, want_eto in cases:
        assert abs(got[place].ra - want_ra) < 2e-3
        assert abs(got[place].rn - want_rn) < 2e-3
        assert abs(got[place].eto - want_eto) < 2e-3


def test_transverse_mercator_examples(spark):
    df = spark.createDataFrame([(-43.9, 171.75), (0.0, 173.0)], "lat double, lon double")
    x, y = transverse_mercator("lat", "lon")
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert abs(got[0].x - 1499613.87) < 0.01 and abs(got[0].y - 5138474.48) < 0.01
    assert abs(got[1].x - 1600000.0) < 1e-6 and abs(got[1].y - 10000000.0) < 1e-6


def test_delaunay_has_empty_circumcircles():
    import numpy as np

    rnd = np.random.default_rng(5)
    pts = rnd.uniform(0, 1000, size=(40, 2))
    tris = delaunay(pts)
    assert len(tris) > 0
    for t in tris:
        (ax, ay), (bx, by), (cx, cy) = pts[t]
        d = 2 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
        ux = ((ax**2 + ay**2) * (by - cy) + (bx**2 + by**2) * (cy - ay) + (cx**2 + cy**2) * (ay - by)) / d
        uy = ((ax**2 + ay**2) * (cx - bx) + (bx**2 + by**2) * (ax - cx) + (cx**2 + cy**2) * (bx - ax)) / d
        r2 = (ax - ux) ** 2 + (ay - uy) ** 2
        others = np.delete(np.arange(len(pts)), t)
        assert (((pts[others] - [ux, uy]) ** 2).sum(1) >= r2 * (1 - 1e-9)).all()


def test_interpolation_reproduces_planes_and_clamps(spark):
    plane = lambda x, y: 2.0 + 0.01 * x - 0.02 * y
    stations = [(x, y) for x, y in [(0, 0), (100, 0), (0, 100), (100, 100), (40, 60), (70, 20)]]
    vals = spark.createDataFrame([(1, float(x), float(y), plane(x, y)) for x, y in stations], "grp int, x double, y double, value double")
    targets = spark.createDataFrame(
        [(1, "in", 30.0, 30.0), (1, "edge", 50.0, 0.0), (1, "out", 150.0, 50.0)], "grp int, key string, x double, y double"
    )
    for method in ("linear", "cubic"):
        got = {r.key: r.value for r in interpolate_points(vals, targets, method, None).collect()}
        assert math.isclose(got["in"], plane(30, 30), abs_tol=1e-6)
        assert math.isclose(got["edge"], plane(50, 0), abs_tol=1e-6)
        assert got["out"] is None
    neg = vals.withColumn("value", F.col("value") - 100)
    got = {r.key: r.value for r in interpolate_points(neg, targets, "linear", 0.0).collect()}
    assert got["in"] == 0.0


def test_station_eto_fills_interior_months_and_uses_adjacent_months_for_g(spark):
    import datetime as dt

    from tributary.plans.climate import station_eto

    def me(y, m):
        return (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))

    months = [me(2010, 1), me(2010, 2), me(2010, 3), me(2011, 1)]
    rows = [("S", m, -44.0, 172.0, 20.0 + i, 10.0, None, 3.0, 6.0, None, 70.0) for i, m in enumerate(months)]
    mm = spark.createDataFrame(
        rows,
        "station string, month date, lat double, lon double, tmax double, tmin double, ea double, "
        "u10 double, n double, rs double, rh double",
    )
    out = {r.month: r for r in station_eto(mm).collect()}
    assert len(out) == 13
    known = [out[m] for m in months]
    assert not any(r.filled for r in known)
    for m in range(4, 13):
        r = out[me(2010, m)]
        assert r.filled
        d0, d1 = me(2010, 3), me(2011, 1)
        frac = (me(2010, m) - d0).days / (d1 - d0).days
        want = known[2].eto_day + (known[3].eto_day - known[2].eto_day) * frac
        assert abs(r.eto_day - want) < 1e-12
        assert abs(r.eto_month - r.eto_day * me(2010, m).day) < 1e-12
    # January 2011 has no adjacent months, so G is 0; February 2010 uses both neighbours.
    alone = station_eto(mm.where(F.col("month") == me(2011, 1))).collect()[0]
    assert abs(alone.eto_day - known[3].eto_day) < 1e-12
    feb_alone = station_eto(mm.where(F.col("month") == me(2010, 2))).collect()[0]
    assert feb_alone.eto_day != out[me(2010, 2)].eto_day


def test_linear_interpolation_matches_brute_force_delaunay(spark):
    import itertools

    import numpy as np

    rnd = np.random.default_rng(11)
    pts = rnd.uniform(0, 100, size=(12, 2))
    vals = rnd.uniform(0, 5, size=12)
    targets = rnd.uniform(10, 90, size=(25, 2))

    def brute(q):
        # The Delaunay triangle holding q is the containing triangle with the least sum of lambda * distance^2.
        best = None
        for t in itertools.combinations(range(len(pts)), 3):
            (ax, ay), (bx, by), (cx, cy) = pts[list(t)]
            det = (by - cy) * (ax - cx) + (cx - bx) * (ay - cy)
            if abs(det) < 1e-12:
                continue
            l1 = ((by - cy) * (q[0] - cx) + (cx - bx) * (q[1] - cy)) / det
            l2 = ((cy - ay) * (q[0] - cx) + (ax - cx) * (q[1] - cy)) / det
            lam = np.array([l1, l2, 1 - l1 - l2])
            if lam.min() < -1e-12:
                continue
            score = float(lam @ ((pts[list(t)] - q) ** 2).sum(1))
            if best is None or score < best[0]:
                best = (score, float(lam @ vals[list(t)]))
        return None if best is None else best[1]

    v = spark.createDataFrame([(1, float(x), float(y), float(z)) for (x, y), z in zip(pts, vals)], "grp int, x double, y double, value double")
    t = spark.createDataFrame([(1, i, float(x), float(y)) for i, (x, y) in enumerate(targets)], "grp int, key int, x double, y double")
    got = {r.key: r.value for r in interpolate_points(v, t, "linear", None).collect()}
    for i, q in enumerate(targets):
        want = brute(q)
        if want is None:
            assert got[i] is None
        else:
            assert abs(got[i] - want) < 1e-9, (i, got[i], want)


def test_groups_use_the_points_that_have_a_value_there(spark):
    corners = [(0.0, 0.0), (90.0, 0.0), (0.0, 90.0)]
    rows = [(group, x, y, value) for group, value in ((1, 1.0), (2, 2.0), (3, 3.0)) for x, y in corners]
    rows += [(1, 90.0, 90.0, 5.0), (1, 90.0, 90.0, 7.0), (2, 90.0, 90.0, float("nan")), (3, None, 90.0, 9.0), (4, 0.0, 0.0, 1.0), (4, 9.0, 9.0, 1.0)]
    rows += [(5, float(k), float(k), 1.0) for k in range(5)]
    values = spark.createDataFrame(rows, "grp int, x double, y double, value double")
    places = {"near": (30.0, 30.0), "far": (90.0, 90.0), "nowhere": (None, None)}
    targets = spark.createDataFrame([(g, key, *at) for g in range(1, 7) for key, at in places.items()], "grp int, key string, x double, y double")
    for method in ("linear", "cubic"):
        got = {(r.grp, r.key): r.value for r in interpolate_points(values, targets, method).collect()}
        assert len(got) == 18 and math.isclose(got.pop((1, "far")), 5.0)
        found = {key: round(value, 6) for key, value in got.items() if value is not None and key != (1, "near")}
        assert found == {(2, "near"): 2.0, (3, "near"): 3.0}
    assert interpolate_points(values.limit(0), targets).where("value is null").count() == 18
