"""Incremental loads, streams, restarts and the restartable naturalisation job."""

import datetime as dt
import os
import random

import pytest
from compare import assert_same_rows, rows_of

from tributary.params import Settings
from tributary.plans import queries
from tributary.plans.climate import monthly_first, standardise_met, stations_in_box
from tributary.plans.naturalise import NaturalisationStage, catchment_usage_rollup, site_daily_usage
from tributary.plans.usage import current_readings, meter_monthly_usage
from tributary.plans.workflow import run_naturalisation
from tributary.sources.landing import land_consents, land_daily_values
from tributary.sources.meters import MeterReadingStore
from tributary.sources.schemas import SCHEMAS
from tributary.streaming import jobs

T0 = dt.datetime(2015, 1, 1, 0, 10)


def _readings(spark):
    # Made-up meter readings: daily reads, corrections, late rows, a NULL and a negative latest version.
    rows = []
    for m, wap in ((1, "A"), (2, "A"), (3, "B")):
        for d in range(60):
            t = T0 + dt.timedelta(days=d)
            rows.append((wap, m, t, float(10 * m + d), t + dt.timedelta(hours=2)))
    rows.append(("A", 1, T0 + dt.timedelta(days=3), 999.0, T0 + dt.timedelta(days=40)))
    rows.append(("A", 1, T0 + dt.timedelta(days=4), None, T0 + dt.timedelta(days=41)))
    rows.append(("B", 3, T0 + dt.timedelta(days=5), -5.0, T0 + dt.timedelta(days=42)))
    rows.append(("B", 3, T0 + dt.timedelta(days=6), 7.0, T0 + dt.timedelta(days=6, hours=2)))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["meter_readings"])


def test_meter_store_is_order_and_replay_independent(spark, scratch):
    rows = _readings(spark)
    want = rows_of(meter_monthly_usage(current_readings(_frame(spark, rows))).toPandas(), ["wap", "month", "volume", "readings"])
    rnd = random.Random(1)
    for trial in range(2):
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        store = MeterReadingStore(spark, f"{scratch}/store{trial}")
        chunks = [shuffled[i::3] for i in range(3)]
        for c in chunks + [chunks[0]]:
            store.merge(_frame(spark, c))
        got = rows_of(store.monthly().toPandas(), ["wap", "month", "volume", "readings"])
        assert_same_rows(got, want, "monthly")
    q = {r.meter_id: r.reason for r in store.quarantine().collect()}
    assert q == {1: "null_volume", 3: "negative_volume"}


def _write_batch(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    part = [f for f in os.listdir(f"{folder}/_stage_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_stage_{name}/{part}", f"{folder}/{name}")


# Made-up rows.
ARRIVING = {
    "daily_values": [("s", 5, dt.date(2010, 1, d), float(d)) for d in range(1, 9)],
    "meter_readings": [("w", 1, T0 + dt.timedelta(days=d), float(d), T0 + dt.timedelta(days=d)) for d in range(8)],
    "met_observations": [("m", "TMAX", T0 + dt.timedelta(days=31 * d), float(d)) for d in range(8)],
}


@pytest.mark.parametrize("table", sorted(ARRIVING))
def test_streams_read_tables_stored_as_folders(spark, scratch, table):
    rows = spark.createDataFrame(ARRIVING[table], SCHEMAS[table])
    rows.repartition(3).write.parquet(f"{scratch}/src/{table}.parquet")

    def arrive():
        stream = jobs.read_stream(spark, f"{scratch}/src", table).writeStream.option("checkpointLocation", f"{scratch}/ck")
        stream.trigger(availableNow=True).foreachBatch(lambda df, _: df.write.mode("append").parquet(f"{scratch}/out")).start().awaitTermination()
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))

    assert arrive() == sorted(map(tuple, rows.collect()))
    rows.limit(1).write.mode("append").parquet(f"{scratch}/src/{table}.parquet")
    assert len(arrive()) == len(ARRIVING[table]) + 1


def test_daily_values_stream_deduplicates_reloads_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    types = spark.createDataFrame([(5,), (6,)], "dataset_id int")
    b1 = [("s", 5, dt.date(2010, 1, d), float(d)) for d in range(1, 11)] + [("s", 5, dt.date(2010, 1, 1), None)]
    b2 = b1[:5] + [("s", 5, dt.date(2011, 1, 1), 3.0), ("s", 9, dt.date(2011, 1, 2), 1.0), ("s", 5, dt.date(2011, 1, 3), float("nan"))]
    schema = SCHEMAS["daily_values"]
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _write_batch(spark, b1, schema, src, "daily_values_1.parquet")
    jobs.start_daily_values_stream(spark, jobs.read_stream(spark, src, "daily_values"), types, out, ck).awaitTermination()
    _write_batch(spark, b2, schema, src, "daily_values_2.parquet")
    jobs.start_daily_values_stream(spark, jobs.read_stream(spark, src, "daily_values"), types, out, ck).awaitTermination()
    jobs.start_daily_values_stream(spark, jobs.read_stream(spark, src, "daily_values"), types, out, ck).awaitTermination()
    good, bad = land_daily_values(spark.createDataFrame(b1 + b2, schema), types)
    cols = ["site", "dataset_id", "date", "value", "year"]
    assert_same_rows(rows_of(spark.read.parquet(f"{out}/daily_values").select(*cols).toPandas(), cols), rows_of(good.toPandas(), cols))
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/daily_values_quarantine").collect())
    assert reasons == sorted(r.reason for r in bad.collect()) == ["nan_value", "null_value", "unknown_dataset"]


def test_late_values_revise_flows_already_reported(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    series = spark.createDataFrame([("r", 1, "recorded"), ("q", 2, None)], "site string, dataset_id int, role string")
    models = spark.createDataFrame([("g", 0.0, ["q", "r"], [1.0, 2.0])], "site string, intercept double, predictors array<string>, slopes array<double>")
    july, august = (lambda d: dt.date(2018, 7, d)), dt.date(2018, 8, 1)

    def arrive(number, rows):
        _write_batch(spark, rows, SCHEMAS["daily_values"], src, f"daily_values_{number}.parquet")
        source = jobs.read_stream(spark, src, "daily_values")
        jobs.start_flow_nowcast_stream(spark, source, models, series, dt.date(2018, 6, 30), out, f"{scratch}/ck").awaitTermination()
        return {(r.site, r.date): round(r.flow, 9) for r in jobs.flow_nowcast_table(spark, out).collect()}

    before = [("r", 1, dt.date(2018, 6, 30), 9.0), ("r", 7, july(1), 9.0), ("x", 1, july(1), 9.0), ("r", 1, july(1), None)]
    assert arrive(0, before) == {}
    seen = arrive(1, [("r", 1, july(1), 3.0), ("r", 1, july(2), 2.0), ("r", 1, august, 5.0), ("q", 2, july(1), 4.0)])
    assert seen == {("r", july(1)): 3.0, ("r", july(2)): 2.0, ("r", august): 5.0, ("g", july(1)): 36.0}
    late = [("q", 2, july(2), 1.5), ("r", 1, july(1), 5.0), ("r", 1, july(1), 3.0), ("r", 1, july(2), float("nan"))]
    revised = seen | {("r", july(1)): 4.0, ("g", july(1)): 64.0, ("g", july(2)): 6.0}
    assert arrive(2, late) == revised
    assert arrive(3, late) == revised


def test_met_stream_keeps_the_earliest_value(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    stations = spark.createDataFrame([("WS1", -44.0, 172.0, dt.date(2000, 1, 1))], SCHEMAS["met_stations"])
    box = stations_in_box(stations)
    t = dt.datetime(2010, 1, 31, 9, 0)
    b1 = [("WS1", "air_temperature_max_mean", t + dt.timedelta(hours=3), 20.0), ("WS1", "vapour_pressure_mean", t, 12.0)]
    b2 = [("WS1", "air_temperature_max_mean", t, 19.0), ("WS1", "air_temperature_max_mean", t + dt.timedelta(hours=5), 25.0)]
    schema = SCHEMAS["met_observations"]
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i, b in enumerate((b1, b2)):
        _write_batch(spark, b, schema, src, f"met_observations_{i}.parquet")
        jobs.start_met_monthly_stream(spark, jobs.read_stream(spark, src, "met_observations"), box, out, ck).awaitTermination()
    got = {r.variable: r.value for r in jobs.met_monthly_table(spark, out).collect()}
    want = {r.variable: r.value for r in monthly_first(standardise_met(spark.createDataFrame(b1 + b2, schema), box)).collect()}
    assert got == want == {"tmax": 19.0, "ea": 1.2000000000000002}


def test_consent_quarantine(spark):
    rows = [
        ("C1", "w", "Issued - Active", None, dt.date(2010, 1, 1), None, 9, 4, None),
        ("C1", "w", "Issued - Active", None, dt.date(2010, 1, 1), None, 9, 4, None),
        ("C2", "w", "Issued - Active", "irrigation", dt.date(2010, 1, 1), dt.date(2009, 1, 1), 9, 4, 5.0),
        ("C3", "w", "Issued - Active", "irrigation", dt.date(2010, 1, 1), None, 13, 4, 5.0),
    ]
    good, bad = land_consents(spark.createDataFrame(rows, SCHEMAS["consents"]))
    assert good.count() == 1
    assert {r.consent_id: r.reason for r in bad.collect()} == {"C2": "bad_dates", "C3": "bad_month"}


def test_naturalisation_settings_reach_every_stage(spark, data_root, scratch):
    """A shorter period keeps only its own days, and without consents nothing is added to the flow."""
    base, run = f"{data_root}/sf0.01", dt.date(2020, 1, 2)
    short = Settings(start=dt.date(2012, 7, 1), end=dt.date(2013, 6, 30), statuses=("no such status",))
    got = queries.naturalisation(spark, base, scratch, run, short)
    first, last, added, n = got.selectExpr("min(date)", "max(date)", "max(usage_rate)", "count(*)").first()
    assert n > 0 and short.start <= first <= last <= short.end and added == 0


def test_daily_usage_counts_a_take_at_every_site_below(spark):
    takes = spark.createDataFrame([("a", "w1"), ("b", "w1"), ("b", "w2"), ("b", "w2"), ("c", "w3")], "site string, wap string")
    daily = spark.createDataFrame([(w, dt.date(2020, 1, 1), r) for w, r in (("w1", 1.0), ("w2", 2.0), ("w3", 4.0))], "wap string, date date, rate double")
    assert {r.site: r.usage_rate for r in site_daily_usage(takes, daily).collect()} == {"a": 1.0, "b": 3.0, "c": 4.0}


def test_usage_splits_into_own_stretch_and_catchment(spark):
    # a drains into b; c lies on the same reach as b
    takes = spark.createDataFrame([("a", "w1"), ("b", "w1"), ("b", "w2"), ("c", "w1"), ("c", "w2")], "site string, wap string")
    tree = spark.createDataFrame([("a", "b", 3), ("a", "c", 3)], "site string, downstream_site string, steps int")
    days = [("w1", dt.date(2020, 1, 1), 1.0), ("w2", dt.date(2020, 1, 1), 2.0), ("w1", dt.date(2020, 1, 2), 5.0)]
    daily = spark.createDataFrame(days, "wap string, date date, rate double")
    rows = catchment_usage_rollup(site_daily_usage(takes, daily), takes, tree, daily).collect()
    assert {(r.site, r.date.day): (r.own_rate, r.total_rate) for r in rows} == {
        ("a", 1): (1.0, 1.0), ("a", 2): (5.0, 5.0), ("b", 1): (2.0, 3.0), ("b", 2): (0.0, 5.0), ("c", 1): (2.0, 3.0), ("c", 2): (0.0, 5.0),
    }
