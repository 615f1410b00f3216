"""Reference evapotranspiration at climate stations and across allocation zones.

Stations are selected by their first recorded location, monthly summaries
are standardised (names and units) and reduced to the first value received
per month, FAO-56 ETo is computed per station and month with interior gaps
filled, and the monthly station values are interpolated to zone centroids
on the national transverse Mercator grid.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary import params as P
from tributary.functions import eto as E
from tributary.functions.calendar import days_in_month, month_index
from tributary.functions.geometry import polygon_area, polygon_centroid
from tributary.functions.numeric import nan_to_null, safe_divide
from tributary.functions.projection import transverse_mercator
from tributary.operators.interpolation import interpolate_points
from tributary.operators.timeseries import fill_monthly_gaps
from tributary.session import cut_lineage
from tributary.sources.tables import Tables


def stations_in_box(met_stations: DataFrame, box: dict = P.STATION_BOX) -> DataFrame:
    """(station, lat, lon) of stations whose first location lies in the box, bounds included."""
    first = met_stations.groupBy("station").agg(F.min(F.struct("valid_from", "lat", "lon")).alias("_f"))
    first = first.select("station", F.col("_f.lat").alias("lat"), F.col("_f.lon").alias("lon"))
    return first.where(
        F.col("lon").between(box["lon_min"], box["lon_max"]) & F.col("lat").between(box["lat_min"], box["lat_max"])
    )


def property_table(spark) -> DataFrame:
    """The seven evapotranspiration inputs: (property, variable, scale); scale NULL for the sunshine total."""
    return spark.createDataFrame(
        [(p, v, s) for p, v, s in P.MET_PROPERTIES], "property string, variable string, scale double"
    )


def met_availability(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """(station, property, first_time, last_time, months) of the inputs each selected station reports."""
    props = F.broadcast(property_table(obs.sparkSession).select("property"))
    o = obs.join(stations.select("station"), "station", "left_semi").join(props, "property", "left_semi")
    month = F.when(nan_to_null("value").isNotNull(), F.last_day(F.to_date("time")))
    return o.groupBy("station", "property").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.countDistinct(month).alias("months"),
    )


def standardise_met(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """(station, variable, time, value) in standard names and units, exact repeats once."""
    props = F.broadcast(property_table(obs.sparkSession))
    o = obs.join(stations.select("station"), "station", "left_semi").distinct().join(props, "property")
    v = nan_to_null("value")
    value = F.when(F.col("scale").isNull(), v / days_in_month(F.to_date("time"))).otherwise(v * F.col("scale"))
    return o.select("station", "variable", "time", value.alias("value"))


def monthly_first(std: DataFrame) -> DataFrame:
    """(station, variable, month, value): earliest non-NULL value per month, ties to the smaller value."""
    first = (
        std.where(F.col("value").isNotNull())
        .groupBy("station", "variable", F.last_day(F.to_date("time")).alias("month"))
        .agg(F.min(F.struct("time", "value")).alias("_f"))
    )
    return first.select("station", "variable", "month", F.col("_f.value").alias("value"))


def monthly_met(mf: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and month with both temperature extremes, one column per variable."""
    wide = mf.groupBy("station", "month").pivot("variable", list(P.MET_VARIABLES)).agg(F.first("value"))
    wide = wide.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return wide.join(stations.select("station", "lat", "lon"), "station").select(
        "station", "month", "lat", "lon", *P.MET_VARIABLES
    )


def station_eto(
    mm: DataFrame,
    elevation: float = P.STATION_ELEVATION_M,
    wind_height: float = P.WIND_SENSOR_HEIGHT_M,
    gap_limit: int = P.ETO_GAP_LIMIT_MONTHS,
) -> DataFrame:
    """(station, month, eto_day, eto_month, filled): FAO-56 ETo with interior gaps filled."""
    z = F.lit(float(elevation))
    w = Window.partitionBy("station").orderBy("_mi")
    m = mm.withColumn("_mi", month_index("month")).withColumn("_t", (F.col("tmax") + F.col("tmin")) / 2)
    m = m.select(
        "*",
        F.lag("_t").over(w).alias("_tp"),
        F.lag("_mi").over(w).alias("_mip"),
        F.lead("_t").over(w).alias("_tn"),
        F.lead("_mi").over(w).alias("_min"),
    )
    prev_ok = F.col("_mip") == F.col("_mi") - 1
    next_ok = F.col("_min") == F.col("_mi") + 1
    g = (
        F.when(prev_ok & next_ok, 0.07 * (F.col("_tn") - F.col("_tp")))
        .when(prev_ok, 0.14 * (F.col("_t") - F.col("_tp")))
        .otherwise(F.lit(0.0))
    )
    doy = F.dayofyear(F.make_date(F.year("month"), F.month("month"), F.lit(15)))
    ra, daylight = E.extraterrestrial_radiation(F.col("lat"), doy)
    tmax, tmin = F.col("tmax"), F.col("tmin")
    rs = E.solar_radiation(F.col("rs"), F.col("n"), daylight, ra, tmax, tmin)
    ea = E.actual_vapour_pressure(F.col("ea"), F.col("rh"), tmax, tmin)
    u2 = F.coalesce(E.wind_at_2m(F.col("u10"), wind_height), F.lit(2.0))
    eto, _ = E.penman_monteith(tmax, tmin, ea, u2, rs, ra, z, g)
    known = m.select("station", "month", eto.alias("eto_day"))
    filled = fill_monthly_gaps(known, ["station"], "month", "eto_day", gap_limit)
    return filled.select(
        "station",
        "month",
        "eto_day",
        (F.col("eto_day") * days_in_month(F.col("month"))).alias("eto_month"),
        "filled",
    )


def project_stations(stations: DataFrame) -> DataFrame:
    """(station, x, y) on the national transverse Mercator grid."""
    x, y = transverse_mercator("lat", "lon")
    return stations.select("station", x.alias("x"), y.alias("y"))


def zone_centroids(zones: DataFrame) -> DataFrame:
    """(zone, zone_group, area, x, y): planar area and area-weighted centroid, holes excluded."""
    cx, cy = polygon_centroid("geometry")
    return zones.select("zone", "zone_group", polygon_area("geometry").alias("area"), cx.alias("x"), cy.alias("y"))


def zone_eto(
    eto: DataFrame,
    projected: DataFrame,
    centroids: DataFrame,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
    method: str = "linear",
) -> DataFrame:
    """(zone, zone_group, month, eto_day, eto_month) by interpolating station ETo per month."""
    first_month = F.last_day(F.lit(start))
    last_month = F.last_day(F.lit(end))
    vals = (
        eto.where(F.col("eto_day").isNotNull() & F.col("month").between(first_month, last_month))
        .join(projected, "station")
        .select(F.col("month").alias("grp"), "x", "y", F.col("eto_day").alias("value"))
    )
    months = F.sequence(F.trunc(first_month, "month"), F.trunc(last_month, "month"), F.expr("INTERVAL 1 MONTH"))
    targets = centroids.select(
        F.col("zone").alias("key"), "x", "y", F.explode(months).alias("_ms")
    ).select(F.last_day("_ms").alias("grp"), "key", "x", "y")
    res = interpolate_points(vals, targets, method, 0.0)
    res = res.join(centroids.select(F.col("zone").alias("key"), "zone_group"), "key")
    return res.select(
        F.col("key").alias("zone"),
        "zone_group",
        F.col("grp").alias("month"),
        F.col("value").alias("eto_day"),
        (F.col("value") * days_in_month(F.col("grp"))).alias("eto_month"),
    )


def zone_irrigation_eto(by_zone: DataFrame, centroids: DataFrame, imputed: DataFrame) -> DataFrame:
    """Every zone and month of ``by_zone`` with the volume used for irrigation (m^3), its depth over the zone (mm) and its WAPs."""
    place = ["zone_group", "zone", "month"]
    used = imputed.where(F.col("water_use") == "irrigation").withColumn("month", F.last_day("month"))
    used = used.groupBy(*place).agg(F.sum("usage_filled").alias("irrigation"), F.countDistinct("wap").alias("waps"))
    rows = by_zone.join(used, place, "left").join(centroids.select("zone", "area"), "zone")
    irrigation = F.coalesce("irrigation", F.lit(0.0))
    return rows.select(
        "zone",
        "zone_group",
        "month",
        "eto_month",
        F.coalesce("waps", F.lit(0)).cast("long").alias("waps"),
        irrigation.alias("irrigation"),
        safe_divide(1000 * irrigation, "area").alias("irrigation_mm"),
    )


class ClimateStage:
    """Climate intermediates for one set of input tables."""

    def __init__(self, t: Tables, box: dict = P.STATION_BOX):
        self.t = t
        self.box = box

    @cached_property
    def stations(self) -> DataFrame:
        return stations_in_box(self.t.met_stations, self.box)

    @cached_property
    def availability(self) -> DataFrame:
        return met_availability(self.t.met_observations, self.stations)

    @cached_property
    def standardised(self) -> DataFrame:
        return standardise_met(self.t.met_observations, self.stations)

    @cached_property
    def first(self) -> DataFrame:
        return monthly_first(self.standardised)

    @cached_property
    def monthly(self) -> DataFrame:
        return cut_lineage(monthly_met(self.first, self.stations))

    @cached_property
    def eto(self) -> DataFrame:
        return cut_lineage(station_eto(self.monthly))

    @cached_property
    def projected(self) -> DataFrame:
        return project_stations(self.stations)

    @cached_property
    def centroids(self) -> DataFrame:
        return zone_centroids(self.t.zones)

    def zone_eto(self, method: str) -> DataFrame:
        return zone_eto(self.eto, self.projected, self.centroids, method=method)
