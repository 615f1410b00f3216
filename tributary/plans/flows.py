"""Flow estimation: a continuous daily flow series for every requested site.

Sites with a recorder series covering the period use it, gap-filled on the
shared observed date axis; sites known only from manual gaugings get flow
from the best log-log regression on complete recorders within the search
radius. Every stage is a DataFrame function; :class:`FlowStage` wires them
together so one query plan shares the intermediate results.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary import params as P
from tributary.functions.numeric import nan_to_null, positive_or_null, replace_nonpositive, round_report
from tributary.operators.regression import fit_pairs, fit_single, leave_one_out
from tributary.operators.spatial import distance_join
from tributary.operators.timeseries import calendar_axis, fill_gaps, keep_complete, observed_axis
from tributary.session import cut_lineage
from tributary.sources.tables import Tables

WS_TRIM = r"^\s+|\s+$"


def requested_sites(site_list: DataFrame, sites: DataFrame) -> DataFrame:
    """Requested flow sites resolved to known sites: (site, x, y).

    Outer white space is removed and empty ids dropped; ids are matched
    exactly, and listing an id twice changes nothing.
    """
    ids = (
        site_list.select(F.regexp_replace("site", WS_TRIM, "").alias("site"))
        .where(F.col("site").isNotNull() & (F.col("site") != ""))
        .distinct()
    )
    return ids.join(sites.select("site", "x", "y"), "site")


def requested_ids(site_list: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty ids of the site list, known or not."""
    return (
        site_list.select(F.regexp_replace("site", WS_TRIM, "").alias("site"))
        .where(F.col("site").isNotNull() & (F.col("site") != ""))
        .distinct()
    )


def classify_datasets(dataset_types: DataFrame) -> DataFrame:
    """Measured river-flow datasets, labelled 'recorder' or 'manual': (dataset_id, kind)."""
    flow = dataset_types.where(
        (F.col("feature_id") == 1)
        & (F.col("mtype_id") == 2)
        & (F.col("data_code_id") == 1)
        & F.col("ctype_id").isin(1, 2)
    )
    kind = F.when(F.col("ctype_id") == 1, "recorder").otherwise("manual")
    return flow.select("dataset_id", kind.alias("kind"))


def recorder_datasets(
    series_summary: DataFrame,
    classified: DataFrame,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
) -> DataFrame:
    """Per site, the recorder series whose catalogue entry spans the period.

    Latest ``to_date`` wins; ties go to the smaller dataset id.
    """
    rec = F.broadcast(classified.where(F.col("kind") == "recorder").select("dataset_id"))
    cover = series_summary.join(rec, "dataset_id", "left_semi").where(
        (F.col("from_date") <= F.lit(start)) & (F.col("to_date") >= F.lit(end))
    )
    w = Window.partitionBy("site").orderBy(F.col("to_date").desc(), F.col("dataset_id").asc())
    ranked = cover.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return ranked.select("site", "dataset_id", "from_date", "to_date")


def split_sites(requested: DataFrame, rec_datasets: DataFrame) -> DataFrame:
    """Role of each requested site: 'recorded' with a recorder series, else 'gauged'."""
    rec = rec_datasets.select("site", F.lit(True).alias("_rec"))
    role = F.when(F.col("_rec"), "recorded").otherwise("gauged")
    return requested.select("site").join(rec, "site", "left").select("site", role.alias("role"))


def usable_values(daily_values: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Values within the period, NaN and NULL dropped."""
    return daily_values.select("site", "dataset_id", "date", nan_to_null("value").alias("value")).where(
        F.col("value").isNotNull() & F.col("date").between(F.lit(start), F.lit(end))
    )


def clean_values(daily_values: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Period values with NaN and NULL dropped, exact repeats once, and distinct values per day averaged.

    Rows are dealt by site once, which serves the repeats, the averages and the gap filling after them.
    """
    days = ["site", "dataset_id", "date"]
    v = usable_values(daily_values, start, end).repartition("site")
    return v.distinct().groupBy(*days).agg(F.avg("value").alias("value"))


def recorder_values(daily_values: DataFrame, rec_datasets: DataFrame) -> DataFrame:
    """The daily values of the chosen recorder series, as they are stored."""
    return daily_values.join(rec_datasets.select("site", "dataset_id"), ["site", "dataset_id"], "left_semi")


def series_scan(
    daily_values: DataFrame,
    rec_datasets: DataFrame,
    split: DataFrame,
    classified: DataFrame,
    start: _dt.date = P.PERIOD_START,
    end: _dt.date = P.PERIOD_END,
) -> DataFrame:
    """Period flow values of the chosen recorder series and of the gauged sites' gaugings.

    Rows are cut to the wanted (site, dataset) keys by semi joins before the
    de-duplication, so only wanted series are shuffled.
    """
    manual = F.broadcast(classified.where(F.col("kind") == "manual").select("dataset_id"))
    gauged = split.where(F.col("role") == "gauged").select("site")
    rec = recorder_values(daily_values, rec_datasets)
    man = daily_values.join(manual, "dataset_id", "left_semi").join(gauged, "site", "left_semi")
    return clean_values(rec, start, end).withColumn("kind", F.lit("recorder")).unionByName(
        clean_values(man, start, end).withColumn("kind", F.lit("manual"))
    )


def recorder_gap_fill(scan: DataFrame, limit: int = P.GAP_LIMIT_ROWS, axis: DataFrame | None = None) -> DataFrame:
    """Gap-filled recorder series on a shared axis of dates, by default the observed ones: (site, date, flow, filled)."""
    rec = scan.where(F.col("kind") == "recorder").select("site", "date", "value")
    axis = observed_axis(rec) if axis is None else axis
    return fill_gaps(rec, ["site"], axis, limit=limit, out_col="flow")


def recorder_flows(filled: DataFrame) -> DataFrame:
    """Recorders with no hole left after gap filling, dropped whole otherwise."""
    return keep_complete(filled, ["site"], "flow")


def recorders_in_range(
    split: DataFrame,
    sites: DataFrame,
    rec_flows: DataFrame,
    radius: float = P.SEARCH_RADIUS_M,
) -> DataFrame:
    """Each gauged requested site paired with every complete recorder within ``radius``."""
    gauged = (
        split.where(F.col("role") == "gauged")
        .join(sites.select("site", "x", "y"), "site")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("site", F.col("x").alias("sx"), F.col("y").alias("sy"))
    )
    recs = (
        rec_flows.select(F.col("site").alias("recorder"))
        .distinct()
        .join(sites.select(F.col("site").alias("recorder"), F.col("x").alias("rx"), F.col("y").alias("ry")), "recorder")
        .where(F.col("rx").isNotNull() & F.col("ry").isNotNull())
    )
    pairs = distance_join(gauged, recs, radius, ("sx", "sy"), ("rx", "ry"))
    dist = F.sqrt((F.col("sx") - F.col("rx")) ** 2 + (F.col("sy") - F.col("ry")) ** 2)
    return pairs.select("site", "recorder", dist.alias("distance")).where(F.col("distance") <= radius)


def gauged_means(scan: DataFrame) -> DataFrame:
    """Mean manual gauging per site and date: (site, date, gauged)."""
    return (
        scan.where(F.col("kind") == "manual")
        .groupBy("site", "date")
        .agg(F.avg("value").alias("gauged"))
    )


def pair_gaugings(in_range: DataFrame, scan: DataFrame, rec_flows: DataFrame) -> DataFrame:
    """Gaugings matched with same-day recorder flow, both positive: (site, recorder, date, gauged, recorded)."""
    g = gauged_means(scan).where(positive_or_null("gauged").isNotNull())
    r = rec_flows.select(F.col("site").alias("recorder"), "date", F.col("flow").alias("recorded")).where(
        F.col("recorded") > 0
    )
    return (
        g.join(in_range.select("site", "recorder"), "site")
        .join(r, ["recorder", "date"])
        .select("site", "recorder", "date", "gauged", "recorded")
    )


def fit_one_recorder(pairs: DataFrame, min_obs: int = P.MIN_GAUGINGS) -> DataFrame:
    """Log-log OLS of gauged flow on each single recorder in range."""
    fit = fit_single(pairs, ["site", "recorder"], "recorded", "gauged", min_obs)
    return fit.select("site", "recorder", "n", "intercept", "slope", "r2", "f")


def fit_two_recorders(pairs: DataFrame, min_obs: int = P.MIN_GAUGINGS, best: bool = False) -> DataFrame:
    """Log-log OLS of gauged flow on each pair of recorders in range; with ``best``, each site's one with the greatest F.

    The fits are k(k-1)/2 rows per site for k recorders in range, so choose by ``best`` where only that one is wanted.
    """
    return fit_pairs(pairs, "site", "date", "recorder", "recorded", "gauged", min_obs, best)


def best_flow_model(fit1: DataFrame, fit2: DataFrame) -> DataFrame:
    """Per site, the fit with the greatest F; ties go to one predictor, then the smaller predictor list."""
    one = fit1.select(
        "site",
        F.array("recorder").alias("predictors"),
        F.array("slope").alias("slopes"),
        "intercept",
        "r2",
        "f",
        "n",
        F.lit(1).alias("_k"),
    )
    two = fit2.select(
        "site",
        F.array("recorder_1", "recorder_2").alias("predictors"),
        F.array("slope_1", "slope_2").alias("slopes"),
        "intercept",
        "r2",
        "f",
        "n",
        F.lit(2).alias("_k"),
    )
    w = Window.partitionBy("site").orderBy(F.col("f").desc(), F.col("_k").asc(), F.col("predictors").asc())
    best = one.unionByName(two).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select("site", "predictors", "slopes", "intercept", "r2", "f", "n")


def flow_model_validation(models: DataFrame, pairs: DataFrame) -> DataFrame:
    """(site, n, tested, test_factor, fit_factor): how far each chosen model is off, on gaugings left out and on its own.

    A factor is the exponential of the root mean square error in logs: 1.25 means typically 25 % off.
    """
    terms = models.select("site", "intercept", "predictors", "slopes", F.posexplode("predictors").alias("k", "recorder"))
    rows = (
        terms.join(pairs, ["site", "recorder"])
        .groupBy("site", "date")
        .agg(
            F.first("gauged").alias("gauged"),
            F.max(F.when(F.col("k") == 0, F.col("recorded"))).alias("x1"),
            F.max(F.when(F.col("k") == 1, F.col("recorded"))).alias("x2"),
            (F.first("intercept") + F.sum(F.expr("slopes[k]") * F.log("recorded")) - F.log(F.first("gauged"))).alias("fitted"),
            F.count(F.lit(1)).alias("found"),
            F.first(F.size("predictors")).alias("wanted"),
        )
        .where("found = wanted")
    )
    tested = leave_one_out(rows, ["site"], "x1", "x2", "gauged")
    factor = lambda error: F.exp(F.sqrt(F.avg(F.col(error) * F.col(error))))
    return tested.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.count("error").alias("tested"), factor("error").alias("test_factor"), factor("fitted").alias("fit_factor")
    )


def predict_flows(models: DataFrame, rec_flows: DataFrame, standin: float = P.NONPOSITIVE_STANDIN) -> DataFrame:
    """Daily flow at each modelled site: exp(a + sum b_k ln x_k), non-positive x as ``standin``.

    The models, one or two terms for each requested site, are broadcast, so that recorder series stay where they are.
    """
    terms = models.select(
        "site", "intercept", F.size("predictors").alias("_nk"), F.explode(F.arrays_zip("predictors", "slopes")).alias("_t")
    )
    terms = terms.select(
        "site", "intercept", "_nk", F.col("_t.predictors").alias("recorder"), F.col("_t.slopes").alias("slope")
    )
    x = rec_flows.select(F.col("site").alias("recorder"), "date", replace_nonpositive("flow", standin).alias("_x"))
    contrib = x.join(F.broadcast(terms), "recorder").groupBy("site", "date").agg(
        F.first("intercept").alias("intercept"),
        F.first("_nk").alias("_nk"),
        F.sum(F.col("slope") * F.log("_x")).alias("_s"),
        F.count(F.lit(1)).alias("_m"),
    )
    contrib = contrib.where(F.col("_m") == F.col("_nk"))
    flow = F.exp(F.col("intercept") + F.col("_s"))
    return contrib.select("site", "date", F.when(flow <= 0, F.lit(0.0)).otherwise(flow).alias("flow"))


def flow_estimation(split: DataFrame, rec_flows: DataFrame, predicted: DataFrame) -> DataFrame:
    """Recorded flow at recorded sites that survive gap filling, predicted flow at modelled gauged sites."""
    recorded = F.broadcast(split.where(F.col("role") == "recorded").select("site"))
    rec = rec_flows.join(recorded, "site", "left_semi").select("site", "date", "flow", F.lit("recorded").alias("source"))
    pred = predicted.select("site", "date", "flow", F.lit("predicted").alias("source"))
    return rec.unionByName(pred)


def flow_series(rec_datasets: DataFrame, rec_flows: DataFrame, split: DataFrame) -> DataFrame:
    """(site, dataset_id, role): the series of every complete recorder; role is NULL for sites not asked for."""
    complete = rec_datasets.join(rec_flows.select("site").distinct(), "site", "left_semi")
    return complete.select("site", "dataset_id").join(split, "site", "left")


def flows_as_recorded(values: DataFrame, series: DataFrame, models: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """(site, date, flow, source) on the days that have a value, by models fitted before; gaps stay gaps."""
    recorded = values.join(series, ["site", "dataset_id"], "left_semi")
    recorded = clean_values(recorded, start, end).select("site", "date", F.col("value").alias("flow"))
    return flow_estimation(series, recorded, predict_flows(models, recorded))


def gauging_counts(daily_values: DataFrame, classified: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Distinct dates in the period with a positive manual gauging, per site: (site, gaugings)."""
    manual = F.broadcast(classified.where(F.col("kind") == "manual").select("dataset_id"))
    gauged = daily_values.join(manual, "dataset_id", "left_semi").where(F.col("date").between(F.lit(start), F.lit(end)))
    v = gauged.where((F.col("value") > 0) & ~F.isnan("value"))
    return v.groupBy("site").agg(F.countDistinct("date").alias("gaugings"))


def flow_status(
    ids: DataFrame,
    sites: DataFrame,
    split: DataFrame,
    rec_flows: DataFrame,
    models: DataFrame,
    in_range: DataFrame,
    gaugings: DataFrame,
) -> DataFrame:
    """One status row per requested id: recorded, predicted, or the reason it has no flow."""
    known = sites.select("site", "x", "y", F.lit(True).alias("_known"))
    complete = rec_flows.select("site").distinct().withColumn("_complete", F.lit(True))
    modelled = models.select("site", F.lit(True).alias("_model"))
    ranged = in_range.select("site").distinct().withColumn("_ranged", F.lit(True))
    t = (
        ids.join(known, "site", "left")
        .join(split, "site", "left")
        .join(complete, "site", "left")
        .join(modelled, "site", "left")
        .join(ranged, "site", "left")
        .join(gaugings, "site", "left")
    )
    status = (
        F.when(F.col("_known").isNull(), "unknown_site")
        .when((F.col("role") == "recorded") & F.col("_complete").isNotNull(), "recorded")
        .when(F.col("role") == "recorded", "recorder_incomplete")
        .when(F.col("_model").isNotNull(), "predicted")
        .when(F.col("x").isNull() | F.col("y").isNull(), "no_coordinates")
        .when(F.col("_ranged").isNull(), "no_recorder_in_range")
        .otherwise("too_few_gaugings")
    )
    return t.select("site", status.alias("status"), F.coalesce("gaugings", F.lit(0)).cast("long").alias("gaugings"))


def wide_report(long: DataFrame, measures: list[str], site_col: str = "site", date_col: str = "date",
                decimals: int = P.REPORT_DECIMALS) -> DataFrame:
    """Date-by-site report, one column ``<site>_<measure>`` per site and measure, rounded half to even.

    The pivot values are the distinct sites of ``long``, a list bounded by
    the requested-site list.
    """
    sites = sorted(r[0] for r in long.select(site_col).distinct().collect())
    aggs = [F.first(round_report(m, decimals), ignorenulls=True).alias(m) for m in measures]
    wide = long.groupBy(date_col).pivot(site_col, sites).agg(*aggs)
    if len(measures) == 1:
        wide = wide.select(date_col, *[F.col(f"`{s}`").alias(f"{s}_{measures[0]}") for s in sites])
    return wide.orderBy(date_col)


class FlowStage:
    """All flow-estimation intermediates for one set of input tables.

    Results used by several later steps (the shared axis of dates, the
    complete recorder series, the gauging pairs and the chosen models) are
    materialised once in the shared checkpoint folder when first needed,
    so each is computed once and later plans start from stored data. The
    scanned values are not: recorder series go from the scan through gap
    filling in one shuffle.
    """

    def __init__(
        self,
        t: Tables,
        start: _dt.date = P.PERIOD_START,
        end: _dt.date = P.PERIOD_END,
        radius: float = P.SEARCH_RADIUS_M,
        min_obs: int = P.MIN_GAUGINGS,
        gap_limit: int = P.GAP_LIMIT_ROWS,
        axis: str = "observed",
    ):
        self.t, self.start, self.end = t, start, end
        self.radius, self.min_obs, self.gap_limit, self.axis = radius, min_obs, gap_limit, axis

    def changed(self, keep: Sequence[str], **settings) -> FlowStage:
        """The same stage with other settings, which starts from the results named in ``keep``."""
        mine = {name: getattr(self, name) for name in ("start", "end", "radius", "min_obs", "gap_limit", "axis")}
        other = FlowStage(self.t, **(mine | settings))
        vars(other).update({name: getattr(self, name) for name in keep})
        return other

    @cached_property
    def requested(self) -> DataFrame:
        return requested_sites(self.t.site_list, self.t.sites)

    @cached_property
    def classified(self) -> DataFrame:
        return classify_datasets(self.t.dataset_types)

    @cached_property
    def rec_datasets(self) -> DataFrame:
        return recorder_datasets(self.t.series_summary, self.classified, self.start, self.end)

    @cached_property
    def split(self) -> DataFrame:
        return split_sites(self.requested, self.rec_datasets)

    @cached_property
    def scan(self) -> DataFrame:
        return series_scan(self.t.daily_values, self.rec_datasets, self.split, self.classified, self.start, self.end)

    @cached_property
    def dates(self) -> DataFrame:
        if self.axis == "calendar":
            return calendar_axis(self.t.spark, self.start, self.end)
        recorded = recorder_values(self.t.daily_values, self.rec_datasets)
        return cut_lineage(observed_axis(usable_values(recorded, self.start, self.end)))

    @cached_property
    def filled(self) -> DataFrame:
        return recorder_gap_fill(self.scan, self.gap_limit, self.dates)

    @cached_property
    def rec_flows(self) -> DataFrame:
        return cut_lineage(recorder_flows(self.filled))

    @cached_property
    def in_range(self) -> DataFrame:
        return recorders_in_range(self.split, self.t.sites, self.rec_flows, self.radius)

    @cached_property
    def pairs(self) -> DataFrame:
        return cut_lineage(pair_gaugings(self.in_range, self.scan, self.rec_flows))

    @cached_property
    def fit1(self) -> DataFrame:
        return fit_one_recorder(self.pairs, self.min_obs)

    @cached_property
    def fit2(self) -> DataFrame:
        return fit_two_recorders(self.pairs, self.min_obs)

    @cached_property
    def models(self) -> DataFrame:
        return cut_lineage(best_flow_model(self.fit1, fit_two_recorders(self.pairs, self.min_obs, best=True)))

    @cached_property
    def predicted(self) -> DataFrame:
        return predict_flows(self.models, self.rec_flows)

    @cached_property
    def estimation(self) -> DataFrame:
        return flow_estimation(self.split, self.rec_flows, self.predicted)

    @cached_property
    def status(self) -> DataFrame:
        gaugings = gauging_counts(self.t.daily_values, self.classified, self.start, self.end)
        return flow_status(
            requested_ids(self.t.site_list), self.t.sites, self.split, self.rec_flows, self.models, self.in_range,
            gaugings,
        )
