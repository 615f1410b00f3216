"""Query entry points: each takes (spark, data folder) and returns a DataFrame.

The folder holds one Parquet table per input (``sites.parquet``,
``daily_values.parquet``, ...). These functions only wire tables to the
plan functions; all work is in :mod:`tributary.plans`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tributary.params import Settings
from tributary.plans import (
    catalogue, catchments, climate, flow_statistics, flows, naturalise, publish, revisions, scenarios, usage, workflow,
)
from tributary.session import cut_lineage, work_dir
from tributary.sources import landing
from tributary.sources.meters import MeterReadingStore
from tributary.sources.tables import Tables
from tributary.streaming import jobs


def _flow(spark: SparkSession, base: str) -> flows.FlowStage:
    return flows.FlowStage(Tables(spark, base))


def requested_sites(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return flows.requested_sites(t.site_list, t.sites)


def classify_datasets(spark: SparkSession, base: str) -> DataFrame:
    return flows.classify_datasets(Tables(spark, base).dataset_types)


def recorder_datasets(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).rec_datasets


def split_sites(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).split


def series_scan(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).scan


def fill_gaps(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).filled


def recorder_flows(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).rec_flows


def recorders_in_range(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).in_range


def pair_gaugings(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).pairs


def fit_one_recorder(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).fit1


def fit_two_recorders(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).fit2


def best_flow_model(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).models


def flow_model_validation(spark: SparkSession, base: str) -> DataFrame:
    stage = _flow(spark, base)
    return flows.flow_model_validation(stage.models, stage.pairs)


def predict_flows(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).predicted


def flow_status(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).status


def flow_report(spark: SparkSession, base: str) -> DataFrame:
    return flows.wide_report(cut_lineage(_flow(spark, base).estimation), ["flow"])


def _catch(spark: SparkSession, base: str) -> catchments.CatchmentStage:
    return catchments.CatchmentStage(Tables(spark, base))


def network_check(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).invalid


def snap_sites_to_reaches(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).snapped


def upstream_reaches(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).upstream


def site_tree(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).network.site_tree


def sites_in_cells(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).in_cells


def catchment_areas(spark: SparkSession, base: str) -> DataFrame:
    c = _catch(spark, base)
    return catchments.catchment_areas(c.upstream, c.t.reaches)


def consented_waps(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).consented


def network_abstraction(spark: SparkSession, base: str) -> DataFrame:
    c = _catch(spark, base)
    return catchments.network_abstraction(c.t.reaches, cut_lineage(c.invalid), c.in_cells, c.consented, _usage(spark, base).imputed)


def site_allocations(spark: SparkSession, base: str) -> DataFrame:
    return _catch(spark, base).allocations


def _usage(spark: SparkSession, base: str) -> usage.UsageStage:
    return usage.UsageStage(Tables(spark, base))


def meter_monthly_usage(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).meter_monthly


def monthly_allocation_usage(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).mau


def water_year_totals(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).wyt


def usage_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).ratios


def peer_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).peers


def usage_fill_validation(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_fill_validation(_usage(spark, base).ratios)


def impute_usage(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).imputed


def monthly_usage_rate(spark: SparkSession, base: str) -> DataFrame:
    return _usage(spark, base).rates


def imputation_levels(spark: SparkSession, base: str) -> DataFrame:
    return usage.imputation_levels(_usage(spark, base).imputed)


def usage_by_zone_water_year(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_by_zone_water_year(_usage(spark, base).imputed)


def catchment_outline(spark: SparkSession, base: str) -> DataFrame:
    c = _catch(spark, base)
    return catchments.catchment_outline(c.upstream, c.t.reaches)


def _nat(spark: SparkSession, base: str) -> naturalise.NaturalisationStage:
    return naturalise.NaturalisationStage(Tables(spark, base))


def site_monthly_allocation_usage(spark: SparkSession, base: str) -> DataFrame:
    n = _nat(spark, base)
    return naturalise.site_monthly_allocation_usage(n.takes, n.usage.imputed)


def mid_month_knots(spark: SparkSession, base: str) -> DataFrame:
    return _nat(spark, base).knots


def daily_usage_rate(spark: SparkSession, base: str) -> DataFrame:
    return _nat(spark, base).daily


def site_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return _nat(spark, base).site_usage


def catchment_usage_rollup(spark: SparkSession, base: str) -> DataFrame:
    n = _nat(spark, base)
    return naturalise.catchment_usage_rollup(n.site_usage, n.takes, n.catchments.network.site_tree, n.daily)


def full_allocation_flow(spark: SparkSession, base: str) -> DataFrame:
    n = _nat(spark, base)
    return naturalise.full_allocation_flow(n.natural, usage.site_allowance(n.takes, n.t.consents, n.t.restrictions))


def natural_flow_report(spark: SparkSession, base: str) -> DataFrame:
    return naturalise.natural_flow_report(cut_lineage(_nat(spark, base).natural))


def naturalisation(
    spark: SparkSession,
    base: str,
    results: str | None = None,
    run_date: datetime.date | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """The staged job; given the results folder and run date of a stopped run, it finishes that run."""
    root = results or work_dir(spark, "naturalisation")
    return workflow.run_naturalisation(Tables(spark, base), root, run_date or datetime.date.today(), settings=settings)


def naturalisation_rerun(
    spark: SparkSession, base: str, results: str | None = None, run_date: datetime.date | None = None
) -> DataFrame:
    """Resume the run saved in a results folder; without one, save a run without reports and resume that."""
    run_date = run_date or datetime.date.today()
    if results is None:
        results = work_dir(spark, "naturalisation")
        workflow.run_naturalisation(Tables(spark, base), results, run_date, write_reports=False)
    return naturalisation(spark, base, results, run_date)


def publish_results(
    spark: SparkSession,
    base: str,
    results: str | None = None,
    run_date: datetime.date | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish every output of a naturalisation run to a results folder and return the manifest."""
    results = results or work_dir(spark, "published")
    return publish.publish_results(Tables(spark, base), results, run_date or datetime.date.today(), settings)


def usage_revisions(spark: SparkSession, base: str, results: str | None = None) -> DataFrame:
    """Monthly abstraction above each site as known in July 2018 and in 2020, read back from saved runs."""
    tables, results = Tables(spark, base), results or work_dir(spark, "usage_revisions")
    known = {datetime.date(2020, 1, 1): None} | {day: day for day in (datetime.date(2017, 7, 1), datetime.date(2018, 7, 1))}
    revisions.save_usage_as_known(tables, results, known)
    return revisions.compare_latest_runs(tables, results)


def low_flow_statistics(spark: SparkSession, base: str) -> DataFrame:
    return flow_statistics.low_flow_statistics(_nat(spark, base).natural)


def flow_duration_curves(spark: SparkSession, base: str) -> DataFrame:
    return flow_statistics.flow_duration_curves(cut_lineage(_nat(spark, base).natural))


def low_flow_takes(spark: SparkSession, base: str) -> DataFrame:
    n = _nat(spark, base)
    return flow_statistics.low_flow_takes(cut_lineage(n.natural), n.takes, n.daily)


def scenario_comparison(spark: SparkSession, base: str) -> DataFrame:
    return scenarios.scenario_comparison(Tables(spark, base))


def _climate(spark: SparkSession, base: str) -> climate.ClimateStage:
    return climate.ClimateStage(Tables(spark, base))


def stations_in_box(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).stations


def met_availability(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).availability


def standardise_met(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).standardised


def monthly_first(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).first


def monthly_met(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).monthly


def project_stations(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).projected


def zone_centroids(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).centroids


def zone_eto_linear(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).zone_eto("linear")


def zone_eto(spark: SparkSession, base: str) -> DataFrame:
    return _climate(spark, base).zone_eto("cubic")


def catalogue_check(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalogue.catalogue_check(t.series_summary, t.daily_values)


def ingest_daily_values(spark: SparkSession, base: str) -> DataFrame:
    """Land the daily values into a fresh folder under the shared checkpoint folder."""
    t = Tables(spark, base)
    return landing.ingest_daily_values(spark, base, t.dataset_types, work_dir(spark, "ingest_daily_values"))


def load_consents(spark: SparkSession, base: str) -> DataFrame:
    return landing.load_consents(spark, base, work_dir(spark, "load_consents"))


def ingest_meter_readings(spark: SparkSession, base: str) -> DataFrame:
    """Merge the meter readings as one load into a fresh store."""
    store = MeterReadingStore(spark, work_dir(spark, "meter_readings"))
    store.merge(Tables(spark, base).meter_readings)
    return store.current()


def daily_values_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "daily_values_stream")
    t = Tables(spark, base)
    src = jobs.read_stream(spark, base, "daily_values")
    jobs.start_daily_values_stream(spark, src, t.dataset_types, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out/daily_values").select("site", "dataset_id", "date", "value", "year")


def meter_usage_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "meter_usage_stream")
    src = jobs.read_stream(spark, base, "meter_readings")
    jobs.start_meter_usage_stream(spark, src, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return MeterReadingStore(spark, f"{root}/store").monthly()


def met_monthly_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "met_monthly_stream")
    stations = _climate(spark, base).stations
    src = jobs.read_stream(spark, base, "met_observations")
    jobs.start_met_monthly_stream(spark, src, stations, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return jobs.met_monthly_table(spark, f"{root}/out")


def natural_flow(spark: SparkSession, base: str) -> DataFrame:
    """Natural flow without saved stage tables; steps that several others read are still checkpointed."""
    return _nat(spark, base).natural
