"""Naturalisation: estimated flow plus the abstraction upstream of each site.

Monthly usage rates of upstream WAPs become mid-month knots, are resampled
to days by PCHIP, summed per site over its upstream WAPs and added to the
site's estimated flow. Flow drives the result: usage on days without flow
is dropped and flow without usage gets 0.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.calendar import mid_month
from tributary.operators.timeseries import pchip_daily
from tributary.params import Settings
from tributary.plans.catchments import CatchmentStage
from tributary.plans.flows import FlowStage, wide_report
from tributary.plans.usage import UsageStage, peer_waps
from tributary.session import cut_lineage
from tributary.sources.tables import Tables


def with_idle_months(rates: DataFrame) -> DataFrame:
    """``rates`` with a rate of 0 in each month that is missing between a WAP's first and last one."""
    following = F.lead("month").over(Window.partitionBy("wap").orderBy("month"))
    last = F.coalesce(F.add_months(F.trunc(following, "month"), -1), F.trunc("month", "month"))
    spans = rates.select("wap", "month", "usage_rate", last.alias("last"))
    first = F.trunc("month", "month")
    months = spans.select("*", F.explode(F.sequence(first, "last", F.expr("INTERVAL 1 MONTH"))).alias("at"))
    rate = F.when(F.col("at") == first, F.col("usage_rate")).otherwise(0.0)
    return months.select("wap", F.last_day("at").alias("month"), rate.alias("usage_rate"))


def mid_month_knots(rates: DataFrame, takes: DataFrame, missing_months: str = "interpolate") -> DataFrame:
    """(wap, date, rate, kind) knots of each upstream WAP's monthly rates.

    A 'mid' knot per month at its mid-month, a 'start' knot on the first day
    of the earliest month and an 'end' knot on the latest month end, both
    repeating that month's rate.
    """
    if missing_months == "zero":
        rates = with_idle_months(rates)
    waps = takes.select("wap").distinct()
    r = rates.join(waps, "wap", "left_semi").select("wap", "month", F.col("usage_rate").alias("rate"))
    mids = r.select("wap", mid_month("month").alias("date"), "rate", F.lit("mid").alias("kind"))
    ends = r.groupBy("wap").agg(
        F.min_by(F.struct("month", "rate"), "month").alias("_first"),
        F.max_by(F.struct("month", "rate"), "month").alias("_last"),
    )
    starts = ends.select(
        "wap", F.trunc("_first.month", "month").alias("date"), F.col("_first.rate").alias("rate"), F.lit("start").alias("kind")
    )
    lasts = ends.select("wap", F.col("_last.month").alias("date"), F.col("_last.rate").alias("rate"), F.lit("end").alias("kind"))
    return mids.unionByName(starts).unionByName(lasts)


def daily_usage_rate(knots: DataFrame) -> DataFrame:
    """(wap, date, rate): PCHIP through each WAP's knots, one row per day from first to last knot."""
    return pchip_daily(knots.select("wap", "date", "rate"), ["wap"], "date", "rate")


def site_daily_usage(takes: DataFrame, daily: DataFrame) -> DataFrame:
    """(site, date, usage_rate): daily rates summed over each site's upstream WAPs, each counted once.

    WAPs above the same sites form one stretch of river. Days are summed per stretch first, and only these sums are
    repeated for every site below, so the rows to shuffle do not grow with how deep catchments nest. Days are many times
    as many as the knots by whose size Spark would choose to broadcast them, so the join hashes the stretches instead.
    """
    stretches = takes.groupBy("wap").agg(F.array_sort(F.collect_set("site")).alias("sites"))
    summed = stretches.hint("shuffle_hash").join(daily, "wap").groupBy("sites", "date").agg(F.sum("rate").alias("rate"))
    return summed.select(F.explode("sites").alias("site"), "date", "rate").groupBy("site", "date").agg(F.sum("rate").alias("usage_rate"))


def catchment_usage_rollup(site_usage: DataFrame, takes: DataFrame, site_tree: DataFrame, daily: DataFrame) -> DataFrame:
    """(site, date, own_rate, total_rate): abstraction on the site's own stretch beside that of its whole catchment.

    A WAP is on a site's own stretch if no requested site further up the river has it in its catchment too.
    """
    nested = site_tree.select("site", "downstream_site").join(takes.select("site", "wap"), "site")
    own = takes.select("site", "wap").distinct().join(nested.select(F.col("downstream_site").alias("site"), "wap"), ["site", "wap"], "left_anti")
    rates = site_daily_usage(own, daily).withColumnRenamed("usage_rate", "own_rate")
    rows = site_usage.join(rates, ["site", "date"], "left")
    return rows.select("site", "date", F.coalesce("own_rate", F.lit(0.0)).alias("own_rate"), F.col("usage_rate").alias("total_rate"))


def naturalise(flows: DataFrame, site_usage: DataFrame) -> DataFrame:
    """(site, date, flow, usage_rate, nat_flow) on every date with an estimated flow."""
    j = flows.select("site", "date", "flow").join(site_usage, ["site", "date"], "left")
    u = F.coalesce("usage_rate", F.lit(0.0))
    return j.select("site", "date", "flow", u.alias("usage_rate"), (F.col("flow") + u).alias("nat_flow"))


def full_allocation_flow(nat: DataFrame, allowance: DataFrame) -> DataFrame:
    """(site, date, flow, nat_flow, allo_rate, full_flow): flow left if every consent took all it was allowed to.

    ``full_flow`` is negative where more is allowed than flows.
    """
    rows = nat.select("site", "date", "flow", "nat_flow").join(allowance, ["site", "date"], "left")
    rows = rows.withColumn("allo_rate", F.coalesce("allo_rate", F.lit(0.0)))
    return rows.withColumn("full_flow", F.col("nat_flow") - F.col("allo_rate"))


def natural_flow_report(nat: DataFrame) -> DataFrame:
    """Date-by-site report of flow, usage_rate and nat_flow, rounded to 3 decimals half to even."""
    return wide_report(nat, ["flow", "usage_rate", "nat_flow"])


def site_monthly_allocation_usage(takes: DataFrame, imputed: DataFrame) -> DataFrame:
    """(site, month, waps, restr_allo, usage) summed over each site's upstream WAPs."""
    pairs = takes.select("site", "wap").distinct()
    per_wap = imputed.groupBy("wap", "month").agg(
        F.sum("restr_allo").alias("_ra"), F.coalesce(F.sum("usage_filled"), F.lit(0.0)).alias("_u")
    )
    return (
        pairs.join(per_wap, "wap")
        .groupBy("site", "month")
        .agg(
            F.countDistinct("wap").cast("long").alias("waps"),
            F.sum("_ra").alias("restr_allo"),
            F.sum("_u").alias("usage"),
        )
    )


class NaturalisationStage:
    """The whole workflow over one set of input tables, as lazy DataFrames."""

    def __init__(self, t: Tables, settings: Settings = Settings()):
        self.t, self.settings = t, settings
        self.catchments = CatchmentStage(t, settings.statuses, settings.start, settings.end)
        self.flows = FlowStage(t, settings.start, settings.end, settings.radius, settings.min_gaugings, axis=settings.axis)

    @cached_property
    def takes(self) -> DataFrame:
        return self.catchments.takes

    @cached_property
    def usage(self) -> UsageStage:
        return UsageStage(self.t, peer_waps(self.takes, self.t.sites), self.settings.start, self.settings.end)

    @cached_property
    def knots(self) -> DataFrame:
        return cut_lineage(mid_month_knots(self.usage.rates, self.takes, self.settings.missing_months))

    @cached_property
    def daily(self) -> DataFrame:
        return daily_usage_rate(self.knots)

    @cached_property
    def site_usage(self) -> DataFrame:
        return site_daily_usage(self.takes, self.daily)

    @cached_property
    def natural(self) -> DataFrame:
        return naturalise(self.flows.estimation, self.site_usage)
