"""Model fitting, choice and prediction on the worked regression cases."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tributary.operators.regression import leave_one_out
from tributary.operators.timeseries import observed_axis
from tributary.plans.flows import (
    best_flow_model, clean_values, fit_one_recorder, fit_two_recorders, predict_flows, recorder_gap_fill, recorders_in_range,
)

A = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
B = [5, 3, 8, 2, 7, 4, 9, 6, 1, 10]
G1 = [2.1, 3.4, 4.9, 6.0, 7.4, 8.3, 9.6, 10.5, 11.7, 12.5]
G2 = [2.3, 2.4, 4.9, 2.9, 5.9, 4.8, 8.0, 6.9, 3.0, 10.1]


def _pairs(spark, n=10):
    rows = []
    for site, g in (("G1", G1), ("G2", G2)):
        for rec, x in (("A", A), ("B", B)):
            for i in range(n):
                rows.append((site, rec, dt.date(2010, 1, 1) + dt.timedelta(days=i), g[i], float(x[i])))
    return spark.createDataFrame(rows, "site string, recorder string, date date, gauged double, recorded double")


def test_one_and_two_recorder_fits(spark):
    pairs = _pairs(spark)
    one = {(r.site, r.recorder): r for r in fit_one_recorder(pairs).collect()}
    assert math.isclose(one[("G1", "A")].intercept, 0.716745, abs_tol=1e-6)
    assert math.isclose(one[("G1", "A")].slope, 0.787548, abs_tol=1e-6)
    assert math.isclose(one[("G1", "A")].r2, 0.998918, abs_tol=1e-6)
    assert math.isclose(one[("G1", "A")].f, 7385.279, rel_tol=1e-6)
    assert math.isclose(one[("G2", "B")].f, 8.577, abs_tol=1e-3)
    two = {r.site: r for r in fit_two_recorders(pairs).collect()}
    assert math.isclose(two["G1"].intercept, 0.707354, abs_tol=1e-6)
    assert math.isclose(two["G1"].slope_1, 0.787401, abs_tol=1e-6)
    assert math.isclose(two["G1"].slope_2, 0.006364, abs_tol=1e-6)
    assert math.isclose(two["G1"].f, 3438.447, rel_tol=1e-6)
    assert math.isclose(two["G2"].f, 3838.833, rel_tol=1e-6)


def test_fits_agree_with_numpy_least_squares(spark):
    pairs = _pairs(spark)
    two = {r.site: r for r in fit_two_recorders(pairs).collect()}
    for site, g in (("G1", G1), ("G2", G2)):
        x = np.column_stack([np.ones(10), np.log(A), np.log(B)])
        coef, *_ = np.linalg.lstsq(x, np.log(g), rcond=None)
        assert np.allclose(coef, [two[site].intercept, two[site].slope_1, two[site].slope_2], atol=1e-9)


def test_all_pairs_of_recorders_are_fitted_without_shuffling_them(spark):
    dice = np.random.RandomState(3)
    x = np.exp(dice.normal(size=(14, 6)))
    x[:, 4] = 0.1
    x[:, 5] = x[:, 0] ** 2
    g = x[:, 0] * x[:, 2] ** 0.5 * np.exp(dice.normal(size=14) / 9)
    there = np.ones(x.shape, bool)
    there[:4, 1], there[2:6, 2], there[:7, 3] = False, False, False
    rows = [("s", f"r{j}", dt.date(2010, 1, 1 + i), float(g[i]), float(x[i, j])) for i, j in np.argwhere(there)]
    pairs = spark.createDataFrame(rows, "site string, recorder string, date date, gauged double, recorded double")
    fits = fit_two_recorders(pairs)
    assert fits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {(r.recorder_1, r.recorder_2): r for r in fits.collect()}
    want = {}
    for a in range(6):
        for b in range(a + 1, 6):
            both = there[:, a] & there[:, b]
            if both.sum() < 8 or 4 in (a, b) or (a, b) == (0, 5):
                continue
            design = np.column_stack([np.ones(both.sum()), np.log(x[both, a]), np.log(x[both, b])])
            want[f"r{a}", f"r{b}"] = both.sum(), *np.linalg.lstsq(design, np.log(g[both]), rcond=None)[0]
    assert got.keys() == want.keys() and len(want) > 3
    for pair, fit in want.items():
        assert np.allclose([got[pair].n, got[pair].intercept, got[pair].slope_1, got[pair].slope_2], fit, atol=1e-9)
    assert fit_two_recorders(pairs, best=True).collect() == [max(got.values(), key=lambda r: r.f)]


def test_model_choice_by_f_then_size(spark):
    pairs = _pairs(spark)
    best = {r.site: r for r in best_flow_model(fit_one_recorder(pairs), fit_two_recorders(pairs)).collect()}
    assert best["G1"].predictors == ["A"]
    assert best["G2"].predictors == ["A", "B"]


def test_too_few_gaugings_give_no_model(spark):
    pairs = _pairs(spark, n=7)
    assert fit_one_recorder(pairs).count() == 0
    assert fit_two_recorders(pairs).count() == 0


def test_search_radius_is_inclusive(spark):
    split = spark.createDataFrame([("g", "gauged")], "site string, role string")
    sites = spark.createDataFrame(
        [("g", 0.0, 0.0), ("r1", 30000.0, 40000.0), ("r2", 50001.0, 0.0), ("r3", None, 5.0)],
        "site string, x double, y double",
    )
    flows = spark.createDataFrame([(s, dt.date(2010, 1, 1), 1.0) for s in ("r1", "r2", "r3")], "site string, date date, flow double")
    got = recorders_in_range(split, sites, flows, 50000.0).collect()
    assert [(r.recorder, r.distance) for r in got] == [("r1", 50000.0)]


def test_prediction_replaces_nonpositive_predictors(spark):
    models = spark.createDataFrame(
        [("G1", ["A"], [0.787548], 0.716745)], "site string, predictors array<string>, slopes array<double>, intercept double"
    )
    flows = spark.createDataFrame(
        [("A", dt.date(2010, 1, d), v) for d, v in ((1, 4.0), (2, 0.0), (3, -1.0), (4, 0.0005))],
        "site string, date date, flow double",
    )
    got = {r.date.day: r.flow for r in predict_flows(models, flows).collect()}
    assert abs(got[1] - 6.1014) < 5e-5
    assert abs(got[2] - 0.008885) < 5e-7 and abs(got[3] - 0.008885) < 5e-7
    assert got[4] < got[2]


def test_errors_without_a_row_equal_real_refits(spark):
    dice = np.random.RandomState(2)
    rows = []
    for group, two in (("one", False), ("two", True), ("line", True), ("flat", False)):
        x = np.exp(dice.normal(size=(12, 2)))
        if group == "line":
            x[1:, 1] = x[1:, 0] ** 2
        if group == "flat":
            x[1:, 0] = 3.7
        y = x[:, 0] ** 0.8 * np.exp(dice.normal(size=12) / 5)
        rows += [(group, k, float(x[k, 0]), float(x[k, 1]) if two else None, float(y[k])) for k in range(12)]
    table = spark.createDataFrame(rows, "g string, k int, x1 double, x2 double, y double")
    got = {(r.g, r.k): r.error for r in leave_one_out(table, ["g"], "x1", "x2", "y").collect()}
    assert len(got) == 48
    for group, k, *_ in rows:
        mine = [r for r in rows if r[0] == group]
        logs = np.log([[v for v in r[2:] if v is not None] for r in mine])
        design = np.column_stack([np.ones(12), logs[:, :-1]])
        if (group, k) in (("line", 0), ("flat", 0)):
            assert got[group, k] is None
            continue
        others = np.arange(12) != k
        fit = np.linalg.lstsq(design[others], logs[others, -1], rcond=None)[0]
        assert abs(got[group, k] - (design[k] @ fit - logs[k, -1])) < 1e-9


def test_values_are_shuffled_once_to_drop_repeats_and_average(spark):
    day = dt.date(2010, 1, 1)
    rows = [("a", 5, day, 1.0), ("a", 5, day, 1.0), ("a", 5, day, 4.0), ("b", 5, day, math.nan), ("b", 5, day, None), ("b", 5, day, 7.0)]
    values = clean_values(spark.createDataFrame(rows, "site string, dataset_id int, date date, value double"), day, day)
    assert values._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.site, r.value) for r in values.collect()} == {("a", 2.5), ("b", 7.0)}


def test_recorder_values_are_shuffled_once_from_the_scan_through_gap_filling(spark):
    days = [dt.date(2010, 1, d) for d in (1, 2, 3, 4)]
    rows = [("a", 5, days[0], 1.0), ("a", 5, days[0], 1.0), ("a", 5, days[3], 4.0), *[("b", 5, d, 2.0) for d in days]]
    values = spark.createDataFrame(rows, "site string, dataset_id int, date date, value double")
    scan = clean_values(values, days[0], days[3]).withColumn("kind", F.lit("recorder"))
    filled = recorder_gap_fill(scan, axis=observed_axis(values))
    assert filled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(site") == 1
    assert [r.flow for r in filled.where("site = 'a'").orderBy("date").collect()] == [1.0, 2.0, 3.0, 4.0]


def test_prediction_leaves_recorder_series_in_place(spark):
    day = dt.date(2010, 1, 1)
    models = spark.createDataFrame([("s", ["a", "b"], [1.0, 1.0], 0.0)], "site string, predictors array<string>, slopes array<double>, intercept double")
    flows = spark.createDataFrame([("a", day, 2.0), ("b", day, 3.0), ("a", day + dt.timedelta(1), 2.0)], "site string, date date, flow double")
    predicted = predict_flows(models, flows)
    assert "Exchange hashpartitioning(recorder" not in predicted._jdf.queryExecution().executedPlan().toString()
    assert [(r.site, r.date, round(r.flow, 9)) for r in predicted.collect()] == [("s", day, 6.0)]
