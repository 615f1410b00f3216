"""Usage imputation on the worked peer-ratio case."""

import datetime as dt

from tributary.plans.usage import (
    impute_usage,
    monthly_allocation_usage,
    monthly_usage_rate,
    peer_ratios,
    readings_as_known,
    usage_ratios,
    water_year_totals,
)

JAN = dt.date(2010, 1, 31)
CASE = [
    ("w1", "G1", "Z1", "irrigation", 1000.0, 400.0, 400.0),
    ("w2", "G1", "Z1", "irrigation", 2000.0, 1200.0, 1200.0),
    ("w3", "G1", "Z1", "irrigation", 1000.0, None, 500.0),
    ("w4", "G1", "Z2", "irrigation", 1000.0, 800.0, 800.0),
    ("w5", "G1", "Z3", "irrigation", 1000.0, 3000.0, 600.0),
    ("w6", "G2", "Z4", "irrigation", 1000.0, 40.0, 40.0),
    ("w7", "G3", "Z5", "irrigation", 1000.0, 10.0, 460.0),
    ("w8", "G1", "Z1", "stockwater", 1000.0, None, None),
    ("w9", "G1", "Z1", "irrigation", 0.0, 50.0, "no row"),
]


def test_peer_ratio_imputation(spark):
    mau = spark.createDataFrame(
        [(w, use, JAN, a, a, u) for w, _, _, use, a, u, _ in CASE],
        "wap string, water_use string, month date, allo double, restr_allo double, usage double",
    )
    sites = spark.createDataFrame([(w, g, z) for w, g, z, *_ in CASE], "site string, zone_group string, zone string")
    ratios = usage_ratios(water_year_totals(mau), sites)
    imputed = impute_usage(ratios, peer_ratios(ratios))
    got = {r.wap: r for r in imputed.collect()}
    assert "w9" not in got
    for w, *_, expect in CASE[:-1]:
        if expect is None:
            assert got[w].usage_filled is None and got[w].source == "none"
        else:
            assert abs(got[w].usage_filled - expect) < 1e-9, (w, got[w].usage_filled)
    assert got["w3"].source == "zone" and got["w5"].source == "group" and got["w7"].source == "overall"
    assert got["w6"].source == "meter"
    rates = {r.wap: r.usage_rate for r in monthly_usage_rate(imputed).collect()}
    assert rates["w8"] == 0.0
    assert abs(rates["w1"] - 400.0 / (31 * 86400)) < 1e-15


def test_monthly_allocation_from_consents_and_restrictions(spark):
    # Made-up consent: 100 m3/day shared by two WAPs, in season September to April.
    consents = spark.createDataFrame(
        [
            ("C1", "a", "Issued - Active", "irrigation", dt.date(2010, 1, 10), None, 9, 4, 100.0),
            ("C1", "b", "Issued - Active", "irrigation", dt.date(2010, 1, 10), None, 9, 4, 100.0),
            ("C1", "b", "Issued - Active", "irrigation", dt.date(2010, 1, 10), None, 9, 4, 100.0),
        ],
        "consent_id string, wap string, status string, water_use string, from_date date, to_date date, "
        "from_month int, to_month int, daily_volume double",
    )
    restrictions = spark.createDataFrame(
        [("C1", dt.date(2010, 1, 20), 0.5), ("C1", dt.date(2010, 1, 20), 0.25), ("C1", dt.date(2010, 1, 21), None)],
        "consent_id string, date date, allowed_fraction double",
    )
    meters = spark.createDataFrame([("a", JAN, 1100.0)], "wap string, month date, volume double")
    out = monthly_allocation_usage(consents, restrictions, meters, dt.date(2009, 7, 31), dt.date(2010, 6, 30))
    got = {(r.wap, r.month): r for r in out.collect()}
    jan = got[("a", JAN)]
    assert jan.allo == 22 * 50.0
    assert jan.restr_allo == 22 * 50.0 - 50.0 * 0.75
    assert jan.usage == 1100.0
    assert got[("b", JAN)].usage is None
    assert ("a", dt.date(2010, 5, 31)) not in got
    assert got[("a", dt.date(2010, 4, 30))].allo == 30 * 50.0


def test_wholly_restricted_month_allocates_exactly_nothing(spark):
    start, end = dt.date(2010, 1, 1), dt.date(2010, 2, 28)
    consents = spark.createDataFrame(
        [("c", "w", "Issued - Active", "irrigation", start, None, 1, 12, 0.1 + k / 7) for k in range(3)],
        "consent_id string, wap string, status string, water_use string, from_date date, to_date date, "
        "from_month int, to_month int, daily_volume double",
    )
    days = [(("c", start + dt.timedelta(days=k), 0.0)) for k in range(31)]
    restrictions = spark.createDataFrame(days, "consent_id string, date date, allowed_fraction double")
    meter = spark.createDataFrame([("w", dt.date(2010, 1, 31), 5.0)], "wap string, month date, volume double")
    rows = monthly_allocation_usage(consents, restrictions, meter, start, end).orderBy("month").collect()
    assert [r.restr_allo for r in rows] == [0.0, rows[1].allo] and rows[0].allo > 0


def test_readings_as_known_at_several_dates_are_shuffled_once(spark):
    at = dt.datetime(2017, 5, 1, 1)
    rows = [("w", 1, at, 5.0, dt.datetime(2017, 5, 2)), ("w", 1, at, 7.0, dt.datetime(2017, 8, 1)), ("w", 2, at, 1.0, dt.datetime(2018, 8, 1))]
    readings = spark.createDataFrame(rows, "wap string, meter_id long, reading_time timestamp_ntz, volume double, loaded_at timestamp_ntz")
    known = {"early": dt.date(2017, 7, 1), "late": dt.date(2018, 7, 1), "all": None}
    found = readings_as_known(readings, known)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.name, r.meter_id, r.volume) for r in found.collect()} == {("early", 1, 5.0), ("late", 1, 7.0), ("all", 1, 7.0), ("all", 2, 1.0)}
