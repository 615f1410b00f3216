"""Gap filling and PCHIP resampling on small series built here."""

import datetime as dt

from tributary.functions.calendar import mid_month
from tributary.operators.timeseries import fill_gaps, fill_monthly_gaps, keep_complete, observed_axis, pchip_daily

D0 = dt.date(2010, 1, 1)


def _day(i):
    return D0 + dt.timedelta(days=i)


def test_gap_filling_cases(spark):
    missing = {"A": range(3, 6), "B": range(2, 12), "C": range(2, 13), "D": range(0, 1), "E": range(17, 20)}
    rows = [(k, _day(i), float(i)) for k, miss in missing.items() for i in range(20) if i not in miss]
    # An extra recorder with every day keeps all 20 dates on the shared axis.
    rows += [("F", _day(i), float(i)) for i in range(20)]
    known = spark.createDataFrame(rows, "site string, date date, value double")
    filled = fill_gaps(known, ["site"], observed_axis(known), limit=10)
    got = {(r.site, (r.date - D0).days): (r.value, r.filled) for r in filled.collect()}
    assert len(got) == 6 * 20
    for i in range(3, 6):
        assert got[("A", i)] == (float(i), True)
    for i in range(2, 12):
        assert abs(got[("B", i)][0] - i) < 1e-12 and got[("B", i)][1]
    assert got[("C", 12)] == (None, False)
    assert got[("D", 0)] == (None, False)
    for i in range(17, 20):
        assert got[("E", i)] == (16.0, True)
    kept = {r.site for r in keep_complete(filled, ["site"]).select("site").distinct().collect()}
    assert kept == {"A", "B", "E", "F"}


def test_gap_fill_is_linear_in_days_on_the_observed_axis(spark):
    # Day 1 is missing everywhere, so it is not on the axis; day 2 lies between.
    rows = [("A", _day(0), 0.0), ("A", _day(4), 4.0), ("B", _day(0), 1.0), ("B", _day(2), 1.0), ("B", _day(4), 1.0)]
    known = spark.createDataFrame(rows, "site string, date date, value double")
    filled = fill_gaps(known, ["site"], observed_axis(known), limit=10)
    a = {(r.date - D0).days: r.value for r in filled.where("site = 'A'").collect()}
    assert a == {0: 0.0, 2: 2.0, 4: 4.0}


def test_monthly_gaps_fill_from_both_sides(spark):
    months = [dt.date(2010, 1, 31), dt.date(2011, 4, 30), dt.date(2013, 3, 31)]
    known = spark.createDataFrame([("s", m, float(i)) for i, m in enumerate(months)], "station string, month date, v double")
    out = fill_monthly_gaps(known, ["station"], "month", "v", limit=10).orderBy("month").collect()
    assert len(out) == 39
    assert [r.month for r in out if r.v is None] == [dt.date(2012, 3, 31), dt.date(2012, 4, 30)]
    assert [r.filled for r in out].count(True) == 34
    assert out[-1].v == 2.0


def test_mid_month_knots_dates(spark):
    df = spark.createDataFrame([(dt.date(2010, 2, 28),), (dt.date(2008, 2, 29),), (dt.date(2010, 1, 31),), (dt.date(2010, 4, 30),)], "m date")
    got = [r[0] for r in df.select(mid_month("m")).collect()]
    assert got == [dt.date(2010, 2, 14), dt.date(2008, 2, 15), dt.date(2010, 1, 15), dt.date(2010, 4, 15)]


def test_pchip_worked_case(spark):
    knots = [
        (dt.date(2010, 1, 1), 0.1),
        (dt.date(2010, 1, 15), 0.1),
        (dt.date(2010, 2, 14), 0.2),
        (dt.date(2010, 3, 15), 0.4),
        (dt.date(2010, 3, 31), 0.4),
    ]
    k = spark.createDataFrame([("w", d, y) for d, y in knots], "wap string, date date, rate double")
    out = {r.date: r.rate for r in pchip_daily(k, ["wap"], "date", "rate").collect()}
    assert len(out) == 90
    expect = {
        dt.date(2010, 1, 10): 0.1,
        dt.date(2010, 1, 30): 0.133113,
        dt.date(2010, 2, 14): 0.2,
        dt.date(2010, 3, 1): 0.320913,
        dt.date(2010, 3, 20): 0.4,
    }
    for d, v in expect.items():
        assert abs(out[d] - v) < 5e-7, (d, out[d], v)
    jan = [v for d, v in out.items() if d.month == 1]
    assert abs(sum(jan) / len(jan) - 0.107408) < 5e-7


def test_pchip_hits_knots_and_stays_between_them(spark):
    import random

    rnd = random.Random(7)
    ys = [rnd.uniform(0, 5) for _ in range(12)]
    dates = [dt.date(2012, m, 15) for m in range(1, 13)]
    k = spark.createDataFrame([("w", d, y) for d, y in zip(dates, ys)], "wap string, date date, rate double")
    out = {r.date: r.rate for r in pchip_daily(k, ["wap"], "date", "rate").collect()}
    for d, y in zip(dates, ys):
        assert abs(out[d] - y) < 1e-12
    for (d0, y0), (d1, y1) in zip(zip(dates, ys), zip(dates[1:], ys[1:])):
        lo, hi = min(y0, y1) - 1e-12, max(y0, y1) + 1e-12
        for d, v in out.items():
            if d0 <= d <= d1:
                assert lo <= v <= hi


def test_single_month_gives_a_constant(spark):
    k = spark.createDataFrame(
        [("w", dt.date(2010, 6, 1), 0.5), ("w", dt.date(2010, 6, 15), 0.5), ("w", dt.date(2010, 6, 30), 0.5)],
        "wap string, date date, rate double",
    )
    vals = [r.rate for r in pchip_daily(k, ["wap"], "date", "rate").collect()]
    assert len(vals) == 30 and all(v == 0.5 for v in vals)
