"""The saved jobs: stages written under a run date, restartable.

Each job writes its tables under the run date of a :class:`StageStore` and returns its main one. A restarted job reads
back the stages already complete for that run date and computes only the rest, so its result equals a clean run. A run
date stands for one choice of inputs and settings: use another date, or another folder, for other settings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from tributary.params import Settings
from tributary.plans import naturalise as N
from tributary.plans.catchments import CatchmentStage, catchment_outline
from tributary.plans.climate import ClimateStage, zone_eto
from tributary.plans.flows import FlowStage, flow_series, wide_report
from tributary.plans.usage import UsageStage, peer_waps
from tributary.sources.stages import StageStore
from tributary.sources.tables import Tables

NATURAL_COLUMNS = ["site", "date", "flow", "usage_rate", "nat_flow"]


def save_takes(t: Tables, store: StageStore, settings: Settings = Settings(), reports: bool = True) -> DataFrame:
    """Write requested_sites and upstream_takes, and as reports catchment_outline and site_allocations."""
    catch = CatchmentStage(t, settings.statuses, settings.start, settings.end)
    store.stage("requested_sites", lambda: catch.requested)
    takes = store.stage("upstream_takes", lambda: catch.takes)
    if reports:
        store.stage("catchment_outline", lambda: catchment_outline(catch.upstream, t.reaches))
        store.stage("site_allocations", lambda: catch.allocations)
    return takes


def save_flows(t: Tables, store: StageStore, settings: Settings = Settings(), reports: bool = True) -> DataFrame:
    """Write flow_estimation, flow_models and flow_status, and as report flow_report."""
    stage = FlowStage(t, settings.start, settings.end, settings.radius, settings.min_gaugings, axis=settings.axis)
    flows = store.stage("flow_estimation", lambda: stage.estimation)
    store.stage("flow_models", lambda: stage.models)
    store.stage("flow_status", lambda: stage.status)
    if reports:
        store.report("flow_report", lambda: wide_report(flows, ["flow"]))
    return flows


def save_flow_models(t: Tables, store: StageStore, settings: Settings = Settings()) -> tuple[DataFrame, DataFrame]:
    """Write flow_models and flow_series, all that later flows need; return them as read back."""
    stage = FlowStage(t, settings.start, settings.end, settings.radius, settings.min_gaugings, axis=settings.axis)
    models = store.stage("flow_models", lambda: stage.models)
    return models, store.stage("flow_series", lambda: flow_series(stage.rec_datasets, stage.rec_flows, stage.split))


def save_usage(t: Tables, store: StageStore, takes: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Write peer_ratios, usage_filled and usage_rates of the WAPs in zone groups that hold upstream takes."""
    stage = UsageStage(t, peer_waps(takes, t.sites), settings.start, settings.end)
    store.stage("peer_ratios", lambda: stage.peers)
    store.stage("usage_filled", lambda: stage.imputed)
    return store.stage("usage_rates", lambda: stage.rates)


def save_station_eto(t: Tables, store: StageStore) -> DataFrame:
    """Write monthly_met, the standardised monthly table of climate stations, and station_eto."""
    stage = ClimateStage(t)
    store.stage("monthly_met", lambda: stage.monthly)
    return store.stage("station_eto", lambda: stage.eto)


def save_zone_eto(t: Tables, store: StageStore, method: str = "cubic") -> DataFrame:
    """Write the tables of stations, then zone_eto with the centroid at which each zone's surface is read."""
    eto = save_station_eto(t, store)
    stage = ClimateStage(t)
    places = stage.centroids.select("zone", "x", "y")
    return store.stage("zone_eto", lambda: zone_eto(eto, stage.projected, stage.centroids, method=method).join(places, "zone"))


def run_naturalisation(
    t: Tables, out_root: str, run_date: _dt.date, write_reports: bool = True, settings: Settings = Settings()
) -> DataFrame:
    """Run every stage for ``run_date`` under ``out_root`` and return the natural-flow table.

    Beside the tables of takes, flows and usage it writes site_daily_usage and natural_flow, and as report
    natural_flow_report: date by site, rounded half to even.
    """
    store = StageStore(t.spark, out_root, run_date)
    takes = save_takes(t, store, settings, write_reports)
    flows = save_flows(t, store, settings, write_reports)
    rates = save_usage(t, store, takes, settings)

    def site_usage() -> DataFrame:
        return N.site_daily_usage(takes, N.daily_usage_rate(N.mid_month_knots(rates, takes, settings.missing_months)))

    su = store.stage("site_daily_usage", site_usage)
    natural = store.stage("natural_flow", lambda: N.naturalise(flows, su))
    if write_reports:
        store.report("natural_flow_report", lambda: N.natural_flow_report(natural))
    return natural.select(*NATURAL_COLUMNS)
