"""Published runs, runs as known on a date, and statistics of natural flow on worked cases."""

import datetime as dt

import pytest
from compare import assert_same_rows, rows_of

from tributary.params import Settings
from tributary.plans import usage
from tributary.plans.flow_statistics import flow_duration_curves, low_flow_statistics, low_flow_takes
from tributary.plans.naturalise import site_daily_usage, with_idle_months
from tributary.plans.publish import REPORTS, TABLES, publish_results
from tributary.plans.revisions import compare_latest_runs
from tributary.plans.scenarios import SCENARIOS, ScenarioRun
from tributary.sources.tables import Tables

FLOWS = "site string, date date, flow double, nat_flow double"


def test_publishing_again_replaces_its_run_date_only(spark, data_root, scratch):
    t, first, second = Tables(spark, f"{data_root}/sf0.01"), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    columns = ["output", "rows", "first_date", "last_date"]
    before = rows_of(publish_results(t, f"{scratch}/out", first, saved=f"{scratch}/run").toPandas(), columns)
    assert {row[0] for row in before} == {*TABLES, *REPORTS}
    natural = spark.read.parquet(f"{scratch}/run/natural_flow/run_date=20200102")
    stats = natural.selectExpr("count(distinct date)", "min(date)", "max(date)").first()
    assert next(row for row in before if row[0] == "nat_flow")[1] == stats[0] > 0

    def texts(day):
        return sorted(row.value for name in REPORTS for row in spark.read.text(f"{scratch}/out/{name}/run_date={day}").collect())

    was = texts("20200102")
    publish_results(t, f"{scratch}/out", second, Settings(start=dt.date(2012, 7, 1), end=dt.date(2013, 6, 30)))
    assert texts("20200102") == was != texts("20200103")
    again = rows_of(publish_results(t, f"{scratch}/out", first, saved=f"{scratch}/run").toPandas(), columns)
    assert_same_rows(again, before, "manifest")
    assert texts("20200102") == was
    for output, stage in TABLES.items():
        assert spark.read.parquet(f"{scratch}/out/{output}/run_date=20200102").count() == spark.read.parquet(f"{scratch}/run/{stage}/run_date=20200102").count()


def test_low_flows_need_whole_weeks(spark):
    days = [dt.date(2010, 7, 1) + dt.timedelta(days=k) for k in range(730)]
    low = {dt.date(2011, 1, k) for k in range(5, 12)}
    rows = [("a", day, 1.0 if day in low else 3.0, 4.0) for day in days]
    rows += [("b", day, 1.0 if day in low else 3.0, 4.0) for day in days if day != dt.date(2011, 1, 8)]
    rows += [("c", day, 1.0, 1.0) for day in days[:6]]
    got = {r.site: (r.years, r.flow_low, r.nat_flow_low) for r in low_flow_statistics(spark.createDataFrame(rows, FLOWS)).collect()}
    assert got["a"] == (2, 2.0, 4.0) and "c" not in got
    # without 8 January, the lowest whole week holds three low days
    assert got["b"][0] == 2 and abs(got["b"][1] - ((3 * 1 + 4 * 3) / 7 + 3) / 2) < 1e-12


def test_duration_curves_give_exact_values_with_ties(spark):
    day = dt.date(2010, 7, 1)
    series = {"ten": list(range(1, 11)), "one": [0.5], "ties": [2.0] * 150 + [0.001, 7.25, -1.0], "fine": [k / 997 for k in range(333)]}
    rows = [(site, day + dt.timedelta(days=k), float(v), float(v) + 1) for site, values in series.items() for k, v in enumerate(values)]
    got = {(r.site, r.percent): (r.flow, r.nat_flow) for r in flow_duration_curves(spark.createDataFrame(rows, FLOWS)).collect()}
    assert len(got) == 4 * 99 and got["ten", 25] == (8.0, 9.0)
    for (site, percent), (flow, natural) in got.items():
        ranked = sorted(series[site], reverse=True)
        assert flow == ranked[-(-percent * len(ranked) // 100) - 1] and natural == flow + 1


def test_takes_on_the_lowest_days(spark):
    days = [dt.date(2010, 7, 1) + dt.timedelta(days=k) for k in range(20)]
    natural = spark.createDataFrame([(site, day, float(k), float(k)) for site in "ab" for k, day in enumerate(days)], FLOWS)
    takes = spark.createDataFrame([("a", "v"), ("a", "w"), ("a", "w"), ("a", "idle"), ("b", "idle"), ("gone", "w")], "site string, wap string")
    rates = [("v", days[0], 1.0), ("w", days[0], 3.0), ("w", days[1], 3.0), ("w", days[9], 50.0)]
    daily = spark.createDataFrame(rates, "wap string, date date, rate double")
    got = {(r.site, r.wap): (r.days, r.rate, r.share) for r in low_flow_takes(natural, takes, daily).collect()}
    assert got == {("a", "v"): (2, 0.5, 1 / 7), ("a", "w"): (2, 3.0, 6 / 7), ("a", "idle"): (2, 0.0, 0.0), ("b", "idle"): (2, 0.0, None)}


def test_idle_months_count_nothing(spark):
    rows = [("w", dt.date(2010, 1, 31), 1.0), ("w", dt.date(2010, 4, 30), 2.0), ("v", dt.date(2011, 2, 28), 3.0)]
    filled = with_idle_months(spark.createDataFrame(rows, "wap string, month date, usage_rate double")).collect()
    assert {(r.wap, r.month): r.usage_rate for r in filled} == {
        ("w", dt.date(2010, 1, 31)): 1.0, ("w", dt.date(2010, 2, 28)): 0.0, ("w", dt.date(2010, 3, 31)): 0.0,
        ("w", dt.date(2010, 4, 30)): 2.0, ("v", dt.date(2011, 2, 28)): 3.0,
    }


def test_settings_refuse_unknown_options():
    with pytest.raises(ValueError, match="observed, calendar"):
        Settings(axis="weekly")


def test_daily_rates_are_never_broadcast(spark):
    takes = spark.createDataFrame([("a", "w")], "site string, wap string")
    daily = spark.createDataFrame([("w", dt.date(2010, 7, 1), 2.0)], "wap string, date date, rate double")
    flows = spark.createDataFrame([("a", dt.date(2010, 7, 1), 1.0, 3.0)], FLOWS)
    for result in (site_daily_usage(takes, daily), low_flow_takes(flows, takes, daily)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert [line for line in plan.splitlines() if "ShuffledHashJoin [wap" in line]
        assert result.first()[-1] in (2.0, 1.0)


def test_scenarios_share_the_metered_volumes(spark, data_root, monkeypatch):
    made = []
    monkeypatch.setattr(usage, "meter_monthly_usage", lambda current, make=usage.meter_monthly_usage: made.append(1) or make(current))
    runs = ScenarioRun(Tables(spark, f"{data_root}/sf0.001"))
    for changes in SCENARIOS.values():
        runs.natural(changes)
    assert len(made) == 1
