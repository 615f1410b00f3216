"""Catchments and upstream takes.

A requested flow site is snapped to its nearest valid reach; its catchment
is that reach's cell plus the cells of every reach draining through it.
WAPs are tested once against the small network cells, then equi-joined to
the closure, so no point is ever tested against a merged catchment.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import params as P
from tributary.functions.geometry import polygon_area, polygon_oriented_area
from tributary.operators.network import accumulate_downstream, invalid_reaches, upstream_closure
from tributary.operators.outline import merge_outlines
from tributary.operators.spatial import line_segments, nearest_segments, points_in_polygons
from tributary.plans.flows import requested_sites
from tributary.session import cut_lineage
from tributary.sources.tables import Tables

# Grid cell sides in metres: about the width of a network cell, and the
# first search radius for snapping sites to reaches.
CELL_GRID_M = 2_000.0
SNAP_GRID_M = 1_000.0


def network_check(reaches: DataFrame) -> DataFrame:
    """Reaches that never reach an outlet: (reach_id, reason 'cycle' or 'dangling')."""
    return invalid_reaches(reaches.select("reach_id", "downstream_id"))


def valid_reaches(reaches: DataFrame, invalid: DataFrame) -> DataFrame:
    return reaches.join(invalid.select("reach_id"), "reach_id", "left_anti")


def snap_sites_to_reaches(
    requested: DataFrame, reaches: DataFrame, invalid: DataFrame, grid: float = SNAP_GRID_M
) -> DataFrame:
    """Each located requested site on its nearest valid reach line: (site, reach_id, distance).

    Exact nearest segment with no distance limit; ties go to the smaller reach id.
    """
    pts = requested.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("site", "x", "y")
    lines = valid_reaches(reaches, invalid).where(F.size("geometry") > 0).select("reach_id", "geometry")
    segs = line_segments(lines, "reach_id", "geometry")
    return nearest_segments(pts, "site", segs, "reach_id", grid).select("site", "reach_id", "distance")


class Network:
    """Closure of the network above the snapped requested sites."""

    def __init__(self, reaches: DataFrame, snapped: DataFrame):
        self.reaches = reaches
        self.snapped = snapped

    @cached_property
    def _closure(self):
        edges = self.reaches.select("reach_id", "downstream_id")
        return upstream_closure(edges, self.snapped.select("reach_id"))

    @cached_property
    def upstream_reaches(self) -> DataFrame:
        """(site, reach_id, depth) for every reach draining through each site's reach."""
        closure = self._closure[0]
        return self.snapped.select("site", F.col("reach_id").alias("stop")).join(closure, "stop").select(
            "site", "reach_id", "depth"
        )

    @cached_property
    def site_tree(self) -> DataFrame:
        """(site, downstream_site, steps): the nearest requested sites further down the river."""
        tree = self._closure[2]
        s = self.snapped.select("site", F.col("reach_id"))
        down = self.snapped.select(F.col("site").alias("downstream_site"), F.col("reach_id").alias("parent"))
        return s.join(tree, "reach_id").join(down, "parent").select("site", "downstream_site", "steps")


def sites_in_cells(sites: DataFrame, reaches: DataFrame, grid: float = CELL_GRID_M) -> DataFrame:
    """(site, reach_id) for every located site inside a network cell."""
    pts = sites.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("site", "x", "y")
    cells = reaches.where(F.col("cell").isNotNull() & (F.size("cell") > 0)).select("reach_id", "cell")
    return points_in_polygons(pts, cells, "cell", grid).select("site", "reach_id")


def cell_areas(reaches: DataFrame) -> DataFrame:
    """(reach_id, area_m2) of each cell: shell minus holes; NULL cells count 0."""
    area = F.when(F.col("cell").isNull(), F.lit(0.0)).otherwise(polygon_area("cell"))
    return reaches.select("reach_id", area.alias("area_m2"))


def catchment_areas(upstream: DataFrame, reaches: DataFrame) -> DataFrame:
    """(site, reaches, area_km2) of each catchment."""
    return (
        upstream.join(cell_areas(reaches), "reach_id")
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("reaches"), (F.sum("area_m2") / 1e6).alias("area_km2"))
    )


def catchment_outline(upstream: DataFrame, reaches: DataFrame, grid: float = CELL_GRID_M) -> DataFrame:
    """(site, geometry, area_km2): outline of the union of all cells above each site, empty if there are none."""
    outline = merge_outlines(upstream, reaches.select("reach_id", "cell"), "site", "reach_id", "cell", grid)
    return outline.select("site", "geometry", (polygon_oriented_area("geometry") / 1e6).alias("area_km2"))


def consented_waps(consents: DataFrame, statuses=P.CONSENT_STATUSES) -> DataFrame:
    """Distinct WAPs holding a consent record with a listed status (exact text)."""
    return consents.where(F.col("status").isin(list(statuses))).select("wap").distinct()


def upstream_takes(
    upstream: DataFrame, in_cells: DataFrame, consented: DataFrame, sites: DataFrame
) -> DataFrame:
    """(site, wap, zone_group, zone, x, y): consented WAPs inside each site's catchment."""
    waps = in_cells.join(consented.select(F.col("wap").alias("site")), "site", "left_semi").select(
        F.col("site").alias("wap"), "reach_id"
    )
    pairs = upstream.select("site", "reach_id").join(waps, "reach_id").select("site", "wap").distinct()
    attrs = sites.select(F.col("site").alias("wap"), "zone_group", "zone", "x", "y")
    return pairs.join(attrs, "wap").select("site", "wap", "zone_group", "zone", "x", "y")


def network_abstraction(
    reaches: DataFrame, invalid: DataFrame, in_cells: DataFrame, consented: DataFrame, imputed: DataFrame
) -> DataFrame:
    """(reach_id, area_km2, waps, volume) of the catchment above every valid reach, the reach itself included.

    A WAP counts at the valid reach whose cell holds it, the smallest id if several do; ``volume`` is its filled usage in m^3.
    """
    valid = valid_reaches(reaches, invalid)
    waps = in_cells.withColumnRenamed("site", "wap").join(consented, "wap", "left_semi").join(valid.select("reach_id"), "reach_id", "left_semi")
    owners = waps.groupBy("wap").agg(F.min("reach_id").alias("reach_id"))
    taken = owners.join(imputed.groupBy("wap").agg(F.sum("usage_filled").alias("volume")), "wap", "left")
    zero = F.lit(0.0)
    values = cell_areas(valid).select("reach_id", "area_m2", F.lit(0).cast("long").alias("waps"), zero.alias("volume")).unionByName(
        taken.select("reach_id", zero.alias("area_m2"), F.lit(1).cast("long").alias("waps"), F.coalesce("volume", zero).alias("volume"))
    )
    sums = accumulate_downstream(valid, values, ["area_m2", "waps", "volume"])
    return sums.select("reach_id", (F.col("area_m2") / 1e6).alias("area_km2"), "waps", "volume")


def site_allocations(
    takes: DataFrame,
    consents: DataFrame,
    statuses=P.CONSENT_STATUSES,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
) -> DataFrame:
    """Consent records of each site's upstream WAPs with a listed status, in force in the period."""
    c = consents.where(
        F.col("status").isin(list(statuses))
        & (F.col("from_date") <= F.lit(end))
        & (F.col("to_date").isNull() | (F.col("to_date") >= F.lit(start)))
    ).distinct()
    cols = ["consent_id", "wap", "status", "water_use", "from_date", "to_date", "from_month", "to_month", "daily_volume"]
    return takes.select("site", "wap").join(c, "wap").select("site", *cols)


class CatchmentStage:
    """Catchment intermediates for one set of input tables."""

    def __init__(
        self,
        t: Tables,
        statuses=P.CONSENT_STATUSES,
        start: _dt.date = P.PERIOD_START,
        end: _dt.date = P.PERIOD_END,
    ):
        self.t, self.statuses, self.start, self.end = t, statuses, start, end

    @cached_property
    def requested(self) -> DataFrame:
        return cut_lineage(requested_sites(self.t.site_list, self.t.sites))

    @cached_property
    def invalid(self) -> DataFrame:
        return network_check(self.t.reaches)

    @cached_property
    def snapped(self) -> DataFrame:
        return snap_sites_to_reaches(self.requested, self.t.reaches, self.invalid)

    @cached_property
    def network(self) -> Network:
        return Network(self.t.reaches, self.snapped)

    @cached_property
    def upstream(self) -> DataFrame:
        return self.network.upstream_reaches

    @cached_property
    def in_cells(self) -> DataFrame:
        return sites_in_cells(self.t.sites, self.t.reaches)

    @cached_property
    def consented(self) -> DataFrame:
        return consented_waps(self.t.consents, self.statuses)

    @cached_property
    def takes(self) -> DataFrame:
        return cut_lineage(upstream_takes(self.upstream, self.in_cells, self.consented, self.t.sites))

    @cached_property
    def allocations(self) -> DataFrame:
        return site_allocations(self.takes, self.t.consents, self.statuses, self.start, self.end)
