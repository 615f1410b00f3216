"""Publishing a naturalisation run: every output under its run date in one folder, with a manifest that lists them.

Outputs lie at ``<results>/<output>/run_date=<yyyymmdd>``. The manifest is emptied first and written last, so whoever reads
it never takes a half-published run for a whole one. Publishing again under the same run date replaces its outputs; other
run dates stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.params import Settings
from tributary.plans.workflow import run_naturalisation
from tributary.session import work_dir
from tributary.sources.stages import StageStore
from tributary.sources.tables import Tables

#: Published name of each saved table. Sites and WAPs carry their coordinates, catchments their polygons.
TABLES = {
    "flow_sites": "requested_sites",
    "catch_del": "catchment_outline",
    "waps": "upstream_takes",
    "allo": "site_allocations",
    "reg_flow": "flow_models",
    "swaz_mon_ratio": "peer_ratios",
    "allo_usage_wap_swaz": "usage_filled",
    "wap_sw_monthly_usage_rate": "usage_rates",
    "flow_site_sw_usage_rate": "site_daily_usage",
}
#: Published as CSV, one row for each date with a column for each site and measure, rounded.
REPORTS = {"flow_data": "flow_report", "nat_flow": "natural_flow_report"}
MANIFEST = "manifest"
_MANIFEST_COLUMNS = "output string, rows bigint, first_date date, last_date date"


def describe(output: str, table: DataFrame) -> DataFrame:
    """One row: the number of records and the first and last ``date`` or ``month``, NULL if it has neither."""
    column = next((F.col(name).cast("date") for name in ("date", "month") if name in table.columns), F.lit(None).cast("date"))
    return table.agg(
        F.lit(output).alias("output"),
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
    )


def publish_results(
    t: Tables, results: str, run_date: _dt.date, settings: Settings = Settings(), saved: str | None = None
) -> DataFrame:
    """Run naturalisation, publish its outputs under ``results`` and return the manifest.

    ``saved`` names the folder of an earlier run with this run date, whose complete stages are then published as they are.
    """
    saved = saved or work_dir(t.spark, "publish_results")
    run_naturalisation(t, saved, run_date, settings=settings)
    stages, published = StageStore(t.spark, saved, run_date), StageStore(t.spark, results, run_date)
    published.write(MANIFEST, t.spark.createDataFrame([], _MANIFEST_COLUMNS))
    rows = []
    for output, stage in TABLES.items():
        published.write(output, stages.read(stage))
        rows.append(describe(output, published.read(output)))
    for output, stage in REPORTS.items():
        report = stages.read(stage)
        ordered = report.coalesce(1).sortWithinPartitions("date")
        ordered.write.mode("overwrite").csv(published.path(output), header=True)
        saved_rows = t.spark.read.schema(report.schema).csv(published.path(output), header=True)
        rows.append(describe(output, saved_rows))
    published.write(MANIFEST, reduce(DataFrame.unionByName, rows).coalesce(1))
    return published.read(MANIFEST)
