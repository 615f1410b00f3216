"""Naturalisation under several settings, to see how much a choice matters.

Each scenario changes one setting. It starts from the results that this setting leaves as they are, so a stage runs once for
all scenarios that share it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.params import Settings
from tributary.plans.naturalise import NaturalisationStage, naturalise
from tributary.session import cut_lineage
from tributary.sources.tables import Tables

SCENARIOS = {
    "base": {},
    "period": {"start": _dt.date(2010, 7, 1), "end": _dt.date(2015, 6, 30)},
    "radius": {"radius": 25_000.0},
    "gaugings": {"min_gaugings": 12},
    "active": {"statuses": ("Issued - Active",)},
    "zero": {"missing_months": "zero"},
    "calendar": {"axis": "calendar"},
}


class ScenarioRun:
    """Runs scenarios over one set of input tables."""

    def __init__(self, t: Tables, settings: Settings = Settings()) -> None:
        self.t, self.settings = t, settings
        self.base = NaturalisationStage(t, settings)
        self.base.catchments.in_cells = cut_lineage(self.base.catchments.in_cells)
        self.base.usage.meter_monthly = cut_lineage(self.base.usage.meter_monthly)
        self.base.site_usage = cut_lineage(self.base.site_usage)

    def natural(self, changes: dict) -> DataFrame:
        """Natural flow with some settings changed."""
        base, settings = self.base, replace(self.settings, **changes)
        run, names = NaturalisationStage(self.t, settings), set(changes)
        if not names & {"start", "end"}:
            run.flows = self._flows(settings, names)
        if "statuses" in names:
            run.catchments.network, run.catchments.in_cells = base.catchments.network, base.catchments.in_cells
        else:
            run.takes = base.takes
            if not names & {"start", "end"}:
                run.usage = base.usage
                if "missing_months" not in names:
                    run.site_usage = base.site_usage
        run.usage.meter_monthly = base.usage.meter_monthly
        return naturalise(run.flows.estimation, run.site_usage)

    def _flows(self, settings: Settings, names: set[str]):
        """The flow stage, with every result that comes before the first changed setting."""
        flows = self.base.flows
        if "axis" in names:
            keep = ["scan"]
        elif "radius" in names:
            keep = ["scan", "rec_flows"]
        elif "min_gaugings" in names:
            keep = ["scan", "rec_flows", "pairs"]
        else:
            return flows
        return flows.changed(["split", *keep], radius=settings.radius, min_obs=settings.min_gaugings, axis=settings.axis)


def scenario_comparison(t: Tables, scenarios: dict[str, dict] = SCENARIOS, settings: Settings = Settings()) -> DataFrame:
    """(scenario, site, days, flow, usage_rate, nat_flow): each site's means under each scenario.

    ``scenarios`` maps names to the fields of :class:`Settings` that they change.
    """
    runs = ScenarioRun(t, settings)
    means = [F.avg(c).alias(c) for c in ("flow", "usage_rate", "nat_flow")]
    found = [
        runs.natural(changes).groupBy(F.lit(name).alias("scenario"), "site").agg(F.count(F.lit(1)).alias("days"), *means)
        for name, changes in scenarios.items()
    ]
    return reduce(DataFrame.unionByName, found)
