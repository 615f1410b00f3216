"""Usage estimation: monthly abstraction per WAP, imputed from peers.

Meter readings are reduced to their current version and summed per WAP and
month; consents give monthly allocation and restricted allocation; usage
is shared among a WAP's uses by allocation. Readings whose monthly or
water-year ratio to allocation is implausible are replaced by restricted
allocation times a peer ratio (zone, then zone group, then overall).

Allocation is computed per month from date arithmetic: a consent's active
days in a month follow from its dates and season without expanding to
days; only days that carry a restriction row are visited individually.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tributary import params as P
from tributary.functions.calendar import in_season, seconds_in_month, water_year
from tributary.functions.numeric import nan_to_null, safe_divide
from tributary.session import cut_lineage
from tributary.sources.tables import Tables


def _by_reading(readings: DataFrame) -> GroupedData:
    """All versions of each reading, dealt by meter and month.

    A WAP with many meters and rows is so spread over many tasks, and monthly sums are nearly complete in each.
    """
    rows = readings.select("meter_id", "reading_time", "wap", "volume", "loaded_at", reading_month().alias("_month"))
    return rows.repartition("meter_id", "_month").groupBy("meter_id", "_month", "reading_time")


def _version() -> Column:
    """What decides between versions of a reading: the greatest wins."""
    return F.struct("loaded_at", nan_to_null("volume").alias("volume"), "wap")


def current_readings(readings: DataFrame) -> DataFrame:
    """Latest-loaded version of each (meter_id, reading_time); ties go to the greater volume.

    Output keeps every winner, NULL and negative volumes included:
    (meter_id, reading_time, wap, volume, loaded_at).
    """
    best = _by_reading(readings).agg(F.max(_version()).alias("_w"))
    return best.select(
        "meter_id",
        "reading_time",
        F.col("_w.wap").alias("wap"),
        F.col("_w.volume").alias("volume"),
        F.col("_w.loaded_at").alias("loaded_at"),
    )


def readings_as_known(readings: DataFrame, known: dict[str, _dt.date | None]) -> DataFrame:
    """(name, meter_id, reading_time, wap, volume, loaded_at): :func:`current_readings` of each name in ``known``.

    Each name counts only readings loaded before the date beside it (None: all). All are resolved where a reading's versions
    meet, so readings are shuffled once however many names there are.
    """
    winners = []
    for name, before in known.items():
        in_time = F.lit(True) if before is None else F.col("loaded_at") < F.lit(before).cast("timestamp_ntz")
        winners.append(F.struct(F.lit(name).alias("name"), F.max(F.when(in_time, _version())).alias("w")))
    best = _by_reading(readings).agg(F.array(*winners).alias("_all"))
    found = best.select("meter_id", "reading_time", F.explode("_all").alias("_a")).where(F.col("_a.w").isNotNull())
    return found.select("_a.name", "meter_id", "reading_time", "_a.w.wap", "_a.w.volume", "_a.w.loaded_at")


def reading_quarantine_reason():
    return F.when(F.col("volume").isNull(), "null_volume").when(F.col("volume") < 0, "negative_volume")


def usable_readings(current: DataFrame) -> DataFrame:
    return current.where(reading_quarantine_reason().isNull())


def reading_month(reading_time: str = "reading_time"):
    """Month end of the reading's day: the date of reading_time minus one hour."""
    return F.last_day(F.to_date(F.col(reading_time) - F.expr("INTERVAL 1 HOUR")))


def meter_monthly_usage(current: DataFrame) -> DataFrame:
    """(wap, month, volume, readings) from usable current readings."""
    return (
        usable_readings(current)
        .groupBy("wap", reading_month().alias("month"))
        .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("readings"))
    )


def _consent_rows(consents: DataFrame) -> DataFrame:
    """Distinct consent rows with a volume, and each WAP's share of the daily volume."""
    c = consents.select(
        "consent_id", "wap", "status", "water_use", "from_date", "to_date", "from_month", "to_month",
        nan_to_null("daily_volume").alias("daily_volume"),
    ).distinct()
    n_waps = c.groupBy("consent_id").agg(F.countDistinct("wap").alias("_n_waps"))
    c = c.where(F.col("daily_volume").isNotNull()).join(n_waps, "consent_id")
    return c.select(
        "consent_id",
        "wap",
        "status",
        F.coalesce("water_use", F.lit("other")).alias("water_use"),
        "from_date",
        "to_date",
        "from_month",
        "to_month",
        (F.col("daily_volume") / F.col("_n_waps")).alias("share"),
    )


def monthly_allocation(
    consents: DataFrame,
    restrictions: DataFrame,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
    waps: DataFrame | None = None,
) -> DataFrame:
    """(wap, water_use, month, allo, restr_allo) over the months ending in the period.

    ``waps`` (one column ``wap``) optionally limits the computation to those
    WAPs: other WAPs are ignored from the start, so a consent's volume is
    shared among its listed WAPs only.
    """
    if waps is not None:
        consents = consents.join(waps.select("wap").distinct(), "wap", "left_semi")
    c = _consent_rows(consents)
    p_start = F.trunc(F.lit(start), "month")
    p_end = F.lit(end)
    first = F.greatest(F.trunc("from_date", "month"), p_start)
    last = F.least(F.coalesce("to_date", p_end), p_end)
    months = c.where(first <= last).select(
        "*", F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("_ms")
    )
    months = months.withColumn("month", F.last_day("_ms")).where(
        (F.col("month") >= F.lit(start)) & (F.col("month") <= p_end) & in_season(F.month("_ms"), "from_month", "to_month")
    )
    lo = F.greatest("_ms", "from_date")
    hi = F.least("month", F.coalesce("to_date", F.col("month")))
    months = months.withColumn("_days", F.datediff(hi, lo) + 1).where(F.col("_days") > 0)

    # Restricted days: the least non-NULL fraction per consent and day.
    fr = (
        restrictions.where(F.col("allowed_fraction").isNotNull())
        .groupBy("consent_id", "date")
        .agg(F.min("allowed_fraction").alias("_f"))
        .where(F.col("date").between(F.trunc(F.lit(start), "month"), F.lit(end)))
    )
    # Restricted days are counted per consent row, so that a wholly restricted month is exactly 0.
    row = ["consent_id", "wap", "water_use", "status", "from_date", "_until", "from_month", "to_month", "share", "month"]
    until = F.coalesce("to_date", F.lit("9999-12-31").cast("date"))
    cut = (
        c.withColumn("_until", until)
        .join(fr, "consent_id")
        .where(
            (F.col("date") >= F.col("from_date"))
            & (F.col("to_date").isNull() | (F.col("date") <= F.col("to_date")))
            & in_season(F.month("date"), "from_month", "to_month")
        )
        .withColumn("month", F.last_day("date"))
        .where(F.col("month") >= F.lit(start))
        .groupBy(*row)
        .agg(F.count(F.lit(1)).alias("_cut_days"), F.sum(F.col("share") * F.col("_f")).alias("_allowed"))
    )
    free = F.col("share") * (F.col("_days") - F.coalesce("_cut_days", F.lit(0)))
    return (
        months.withColumn("_until", until)
        .join(cut, row, "left")
        .groupBy("wap", "water_use", "month")
        .agg(
            F.sum(F.col("share") * F.col("_days")).alias("allo"),
            F.sum(free + F.coalesce("_allowed", F.lit(0.0))).alias("restr_allo"),
        )
        .where(F.col("allo") > 0)
    )


def share_usage(allocation: DataFrame, monthly_meter: DataFrame) -> DataFrame:
    """The rows of :func:`monthly_allocation` with ``usage``: the WAP's metered volume, shared among its uses by their allocation."""
    wap_allo = F.sum("allo").over(Window.partitionBy("wap", "month"))
    a = allocation.withColumn("_wap_allo", wap_allo)
    mm = monthly_meter.select("wap", "month", F.col("volume").alias("_vol"))
    a = a.join(mm, ["wap", "month"], "left")
    usage = F.col("_vol") * F.col("allo") / F.col("_wap_allo")
    return a.select("wap", "water_use", "month", "allo", "restr_allo", usage.alias("usage"))


def monthly_allocation_usage(
    consents: DataFrame,
    restrictions: DataFrame,
    monthly_meter: DataFrame,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
    waps: DataFrame | None = None,
) -> DataFrame:
    """(wap, water_use, month, allo, restr_allo, usage) over the months ending in the period."""
    return share_usage(monthly_allocation(consents, restrictions, start, end, waps), monthly_meter)


def site_allowance(
    takes: DataFrame,
    consents: DataFrame,
    restrictions: DataFrame,
    statuses=P.CONSENT_STATUSES,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
) -> DataFrame:
    """(site, date, allo_rate): the most, in m3/s, that consents with a listed status let a site's upstream WAPs take.

    A consent's volume is shared among all its WAPs, those outside the catchment included. WAPs above the same sites are
    summed before days are listed, and sums are repeated for nested sites last.
    """
    stretches = takes.groupBy("wap").agg(F.array_sort(F.collect_set("site")).alias("sites"))
    terms = ["consent_id", "from_date", "to_date", "from_month", "to_month", "sites"]
    shares = _consent_rows(consents).where(F.col("status").isin(list(statuses)) & F.col("from_date").isNotNull())
    shares = shares.join(stretches, "wap").groupBy(*terms).agg(F.sum("share").alias("share"))
    first = F.greatest("from_date", F.lit(start))
    last = F.least(F.coalesce("to_date", F.lit(end)), F.lit(end))
    days = shares.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("date"))
    days = days.where(in_season(F.month("date"), "from_month", "to_month"))
    fractions = restrictions.groupBy("consent_id", "date").agg(F.min("allowed_fraction").alias("fraction"))
    allowed = F.col("share") * F.coalesce("fraction", F.lit(1.0))
    summed = days.join(fractions, ["consent_id", "date"], "left").groupBy("sites", "date").agg(F.sum(allowed).alias("volume"))
    per_site = summed.select(F.explode("sites").alias("site"), "date", "volume").groupBy("site", "date")
    return per_site.agg((F.sum("volume") / 86400).alias("allo_rate"))


def water_year_totals(mau: DataFrame, recoding: dict[str, str] = P.USE_RECODING) -> DataFrame:
    """Rows with restricted allocation, recoded uses and their water-year totals beside them."""
    m = F.create_map(*[F.lit(x) for kv in recoding.items() for x in kv])
    rows = mau.where(F.col("restr_allo") > 0).select(
        "wap",
        F.col("water_use").alias("source_use"),
        F.coalesce(m[F.col("water_use")], F.col("water_use")).alias("water_use"),
        "month",
        water_year("month").alias("water_year"),
        "restr_allo",
        "usage",
    )
    w = Window.partitionBy("wap", "water_use", "water_year")
    return rows.select(
        "*",
        F.sum("restr_allo").over(w).alias("restr_allo_yr"),
        F.coalesce(F.sum("usage").over(w), F.lit(0.0)).alias("usage_yr"),
    )


def usage_ratios(
    wyt: DataFrame,
    sites: DataFrame,
    yr_min: float = P.YEAR_RATIO_MIN,
    yr_max: float = P.YEAR_RATIO_MAX,
    mon_min: float = P.MONTH_RATIO_MIN,
) -> DataFrame:
    """Month and water-year usage ratios with the never-NULL ``trusted`` flag."""
    s = sites.select(F.col("site").alias("wap"), "zone_group", "zone")
    r = wyt.join(s, "wap").select(
        "wap",
        "source_use",
        "water_use",
        "month",
        "zone_group",
        "zone",
        F.month("month").alias("mon"),
        "restr_allo",
        "usage",
        safe_divide("usage", "restr_allo").alias("mon_ratio"),
        safe_divide("usage_yr", "restr_allo_yr").alias("yr_ratio"),
    )
    ok = F.col("yr_ratio").between(yr_min, yr_max) & (F.col("mon_ratio") >= mon_min)
    return r.withColumn("trusted", F.coalesce(ok, F.lit(False)))


def peer_ratios(ratios: DataFrame) -> DataFrame:
    """Mean trusted month ratio per (zone_group, zone, water_use, mon), falling back to group then overall."""
    trusted = ratios.where("trusted")
    means = trusted.groupingSets(
        [["zone_group", "zone", "water_use", "mon"], ["zone_group", "water_use", "mon"], ["water_use", "mon"]],
        "zone_group",
        "zone",
        "water_use",
        "mon",
    ).agg(F.avg("mon_ratio").alias("_r"), F.grouping("zone_group").alias("_gg"), F.grouping("zone").alias("_gz"))
    zone = means.where((F.col("_gg") == 0) & (F.col("_gz") == 0)).select(
        "zone_group", "zone", "water_use", "mon", F.col("_r").alias("_rz")
    )
    group = means.where((F.col("_gg") == 0) & (F.col("_gz") == 1)).select(
        "zone_group", "water_use", "mon", F.col("_r").alias("_rg")
    )
    overall = means.where(F.col("_gg") == 1).select("water_use", "mon", F.col("_r").alias("_ro"))
    keys = (
        ratios.where(F.col("zone_group").isNotNull() & F.col("zone").isNotNull())
        .select("zone_group", "zone", "water_use", "mon")
        .distinct()
    )
    k = (
        keys.join(zone, ["zone_group", "zone", "water_use", "mon"], "left")
        .join(group, ["zone_group", "water_use", "mon"], "left")
        .join(overall, ["water_use", "mon"], "left")
    )
    level = (
        F.when(F.col("_rz").isNotNull(), "zone")
        .when(F.col("_rg").isNotNull(), "group")
        .when(F.col("_ro").isNotNull(), "overall")
    )
    return k.select(
        "zone_group", "zone", "water_use", "mon", F.coalesce("_rz", "_rg", "_ro").alias("ratio"), level.alias("level")
    )


def impute_usage(ratios: DataFrame, peers: DataFrame) -> DataFrame:
    """Usage with untrusted or missing readings replaced by restricted allocation times the peer ratio."""
    j = ratios.join(peers, ["zone_group", "zone", "water_use", "mon"], "left")
    filled = F.when(F.col("trusted"), F.col("usage")).otherwise(F.col("restr_allo") * F.col("ratio"))
    source = F.when(F.col("trusted"), "meter").otherwise(
        F.when(F.col("ratio").isNull(), "none").otherwise(F.col("level"))
    )
    return j.select(
        "wap",
        "source_use",
        "water_use",
        "month",
        "zone_group",
        "zone",
        "restr_allo",
        "usage",
        "trusted",
        "ratio",
        filled.alias("usage_filled"),
        source.alias("source"),
    )


def usage_fill_validation(ratios: DataFrame) -> DataFrame:
    """(water_use, level, rows, usage, estimated, abs_error): trusted usage beside its estimate from peers alone.

    Each trusted row is estimated as if its WAP had no meter: by the mean ratio of the other WAPs in its zone, else its
    group, else overall. These means come from the totals of each level less the WAP's own sums.
    """
    month = ["water_use", "mon"]
    levels = {"zone": ["zone_group", "zone", *month], "group": ["zone_group", *month], "overall": month}
    trusted = ratios.where("trusted")
    own = Window.partitionBy("wap", *month)
    rows = trusted.select("*", F.sum("mon_ratio").over(own).alias("own_sum"), F.count("mon_ratio").over(own).alias("own_n"))
    placed = F.col("zone_group").isNotNull() & F.col("zone").isNotNull()
    ratio, level = F.lit(None).cast("double"), F.lit(None).cast("string")
    for name, keys in levels.items():
        totals = trusted.groupBy(*keys).agg(F.sum("mon_ratio").alias(f"{name}_sum"), F.count("mon_ratio").alias(f"{name}_n"))
        rows = rows.join(totals, keys, "left")
        others = F.col(f"{name}_n") - F.col("own_n")
        mean = F.when(placed & (others > 0), (F.col(f"{name}_sum") - F.col("own_sum")) / others)
        ratio, level = F.coalesce(ratio, mean), F.coalesce(level, F.when(mean.isNotNull(), name))
    rows = rows.select("water_use", F.coalesce(level, F.lit("none")).alias("level"), "usage", (F.col("restr_allo") * ratio).alias("estimate"))
    return rows.groupBy("water_use", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage").alias("usage"),
        F.sum("estimate").alias("estimated"),
        F.sum(F.abs(F.col("estimate") - F.col("usage"))).alias("abs_error"),
    )


def monthly_usage_rate(imputed: DataFrame) -> DataFrame:
    """(wap, month, usage_rate) in m^3/s, summed over uses; all-NULL months give 0."""
    return imputed.groupBy("wap", "month").agg(
        (F.coalesce(F.sum("usage_filled"), F.lit(0.0)) / seconds_in_month(F.col("month"))).alias("usage_rate")
    )


def imputation_levels(imputed: DataFrame) -> DataFrame:
    """How many rows were trusted, filled at each level, or left empty."""
    return imputed.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))


def usage_by_zone_water_year(imputed: DataFrame) -> DataFrame:
    """Water-year totals of restricted allocation and filled usage per zone, group and overall."""
    rows = imputed.withColumn("water_year", water_year("month"))
    agg = rows.groupingSets(
        [["zone_group", "zone", "water_year"], ["zone_group", "water_year"], ["water_year"]],
        "zone_group",
        "zone",
        "water_year",
    ).agg(
        F.countDistinct("wap").alias("waps"),
        F.sum("restr_allo").alias("restr_allo"),
        F.coalesce(F.sum("usage_filled"), F.lit(0.0)).alias("usage"),
        F.grouping("zone_group").alias("_gg"),
        F.grouping("zone").alias("_gz"),
    )
    level = F.when(F.col("_gg") == 1, "all").when(F.col("_gz") == 1, "group").otherwise("zone")
    return agg.select(
        level.alias("level"), "zone_group", "zone", F.col("water_year").cast("int"), F.col("waps").cast("long"),
        "restr_allo", "usage",
    )


def peer_waps(takes: DataFrame, sites: DataFrame) -> DataFrame:
    """WAPs whose zone group holds at least one upstream WAP: (wap)."""
    groups = takes.where(F.col("zone_group").isNotNull()).select("zone_group").distinct()
    return sites.join(groups, "zone_group", "left_semi").select(F.col("site").alias("wap"))


class UsageStage:
    """Usage intermediates for one set of input tables, optionally limited to peer WAPs.

    The ratio table (read by the peer means and the imputation) and the
    imputed table (read by every usage report) are materialised once in
    the shared checkpoint folder.
    """

    def __init__(
        self,
        t: Tables,
        waps: DataFrame | None = None,
        start: _dt.date = P.PERIOD_START,
        end: _dt.date = P.PERIOD_END,
    ):
        self.t, self.waps, self.start, self.end = t, waps, start, end

    @cached_property
    def current(self) -> DataFrame:
        return current_readings(self.t.meter_readings)

    @cached_property
    def meter_monthly(self) -> DataFrame:
        return meter_monthly_usage(self.current)

    @cached_property
    def allocation(self) -> DataFrame:
        return monthly_allocation(self.t.consents, self.t.restrictions, self.start, self.end, self.waps)

    @cached_property
    def mau(self) -> DataFrame:
        mm = self.meter_monthly
        if self.waps is not None:
            mm = mm.join(self.waps.select("wap").distinct(), "wap", "left_semi")
        return share_usage(self.allocation, mm)

    @cached_property
    def wyt(self) -> DataFrame:
        return water_year_totals(self.mau)

    @cached_property
    def ratios(self) -> DataFrame:
        return cut_lineage(usage_ratios(self.wyt, self.t.sites))

    @cached_property
    def peers(self) -> DataFrame:
        return peer_ratios(self.ratios)

    @cached_property
    def imputed(self) -> DataFrame:
        return cut_lineage(impute_usage(self.ratios, self.peers))

    @cached_property
    def rates(self) -> DataFrame:
        return monthly_usage_rate(self.imputed)
