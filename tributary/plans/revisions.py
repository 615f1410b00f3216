"""How a site's upstream abstraction changed between saved runs, as late and corrected meter readings came in."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.params import Settings
from tributary.plans.naturalise import NaturalisationStage
from tributary.plans.usage import readings_as_known, reading_month, usable_readings
from tributary.session import cut_lineage
from tributary.sources.stages import StageStore, complete_runs
from tributary.sources.tables import Tables

STAGE = "site_daily_usage"


def save_usage_as_known(t: Tables, results: str, known: dict[_dt.date, _dt.date | None], settings: Settings = Settings()) -> None:
    """Save site_daily_usage for each run date, from the meter readings loaded before the date beside it (None: all).

    Catchments and allocations do not depend on readings, so all runs share them, and readings are resolved for all runs at once.
    """
    readings = readings_as_known(t.meter_readings, {run_date.isoformat(): before for run_date, before in known.items()})
    volumes = cut_lineage(usable_readings(readings).groupBy("name", "wap", reading_month().alias("month")).agg(F.sum("volume").alias("volume")))
    first = NaturalisationStage(t, settings)
    allocation = cut_lineage(first.usage.allocation)
    for run_date in known:
        run = NaturalisationStage(t, settings)
        run.takes = first.takes
        run.usage.allocation = allocation
        run.usage.meter_monthly = volumes.where(F.col("name") == run_date.isoformat()).drop("name")
        StageStore(t.spark, results, run_date).write(STAGE, run.site_usage)


def compare_latest_runs(t: Tables, results: str) -> DataFrame:
    """(site, month, previous_rate, latest_rate): mean rates of each month in the two newest saved runs.

    Runs count by their date, in whatever order they were written. With a single run, all of it is new.
    """
    rate = F.avg("usage_rate")
    month = F.last_day("date").alias("month")
    runs = [
        StageStore(t.spark, results, run).read(STAGE).groupBy("site", month).agg(rate.alias("rate"))
        for run in complete_runs(t.spark, results, STAGE)[-2:]
    ]
    if not runs:
        raise ValueError(f"no complete run of {STAGE} in {results}")
    latest = runs[-1].withColumnRenamed("rate", "latest_rate")
    previous = (runs[0] if len(runs) == 2 else runs[0].limit(0)).withColumnRenamed("rate", "previous_rate")
    return previous.join(latest, ["site", "month"], "full").select("site", "month", "previous_rate", "latest_rate")
