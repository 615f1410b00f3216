"""Time-series operators on long tables: gap filling and PCHIP resampling.

All series stay long (key columns, date, value). Windows are partitioned by
the series key, and each partition holds at most one row per day of the
period, so no task grows with the number of series.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.calendar import month_index


def observed_axis(known: DataFrame, date_col: str = "date") -> DataFrame:
    """Index the distinct dates of ``known``: (date, idx, n_axis).

    The axis holds at most one row per day of the period, so ranking it in
    one partition and broadcasting it are bounded by the period length,
    not by the data volume.
    """
    dates = known.select(F.col(date_col).alias("date")).distinct()
    w = Window.orderBy("date")
    return dates.select(
        "date",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_axis"),
    )


def calendar_axis(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Index every date from ``start`` to ``end``, in the form of :func:`observed_axis`."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"), F.col("id").cast("int").alias("idx"), F.lit(days).alias("n_axis")
    )


def fill_gaps(
    known: DataFrame,
    keys: Sequence[str],
    axis: DataFrame,
    limit: int = 10,
    value_col: str = "value",
    out_col: str = "value",
) -> DataFrame:
    """Fill short gaps by straight lines in time, on a shared axis of dates.

    ``known`` holds (keys, date, value) with non-NULL values, one per key and
    date; ``axis`` comes from :func:`observed_axis` or :func:`calendar_axis`. Every key gets one row
    per axis date. In a run of missing axis dates between two known values,
    the first ``min(limit, run)`` get the line between those values at their
    real dates; after the last known value up to ``limit`` dates repeat it;
    dates before the first known value stay NULL. ``filled`` marks values
    put in.

    Each known row expands to the axis positions up to the next known one,
    so the output is generated without a key-by-date cross product. Rows that
    come dealt by key are not shuffled again.
    """
    keys = list(keys)
    ax = F.broadcast(axis)
    pts = known.select(*keys, "date", F.col(value_col).alias("_v")).join(ax, "date")
    w = Window.partitionBy(*keys).orderBy("idx")
    pts = pts.select(
        *keys,
        F.col("date").alias("_d0"),
        F.col("idx").alias("_i0"),
        "_v",
        "n_axis",
        F.lead("idx").over(w).alias("_i1"),
        F.lead("date").over(w).alias("_d1"),
        F.lead("_v").over(w).alias("_v1"),
        F.lag("idx").over(w).alias("_iprev"),
    )
    start = F.when(F.col("_iprev").isNull(), F.lit(0)).otherwise(F.col("_i0"))
    stop = F.coalesce(F.col("_i1") - 1, F.col("n_axis") - 1)
    grid = pts.select("*", F.explode(F.sequence(start, stop)).alias("idx"))
    grid = grid.join(ax.select("date", "idx"), "idx")
    step = F.col("idx") - F.col("_i0")
    frac = F.datediff("date", "_d0") / F.datediff("_d1", "_d0")
    interp = F.when(F.col("_i1").isNull(), F.col("_v")).otherwise(F.col("_v") + (F.col("_v1") - F.col("_v")) * frac)
    in_limit = (step > 0) & (step <= limit)
    value = F.when(step == 0, F.col("_v")).when(in_limit, interp)
    return grid.select(*keys, "date", value.alias(out_col), in_limit.alias("filled"))


def keep_complete(filled: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Keep only the series with no NULL value left, dropping the others whole."""
    w = Window.partitionBy(*keys)
    ok = F.min(F.col(value_col).isNotNull().cast("int")).over(w) == 1
    return filled.withColumn("_complete", ok).where("_complete").drop("_complete")


def fill_monthly_gaps(
    known: DataFrame,
    keys: Sequence[str],
    month_col: str = "month",
    value_col: str = "value",
    limit: int = 10,
) -> DataFrame:
    """Fill missing calendar months between a series' first and last month.

    ``known`` holds (keys, month-end date, value), one row per month present.
    Between two present months, the first ``limit`` missing months get the
    straight line in days between the two month ends; the rest stay NULL.
    Output: (keys, month, value, filled) for every month of each series' span.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_mi")
    pts = known.select(*keys, F.col(month_col).alias("_m0"), F.col(value_col).alias("_v")).withColumn(
        "_mi", month_index("_m0")
    )
    pts = pts.select(
        "*",
        F.lead("_mi").over(w).alias("_mi1"),
        F.lead("_m0").over(w).alias("_m1"),
        F.lead("_v").over(w).alias("_v1"),
    )
    stop = F.coalesce(F.col("_mi1") - 1, F.col("_mi"))
    grid = pts.select("*", F.explode(F.sequence(F.col("_mi"), stop)).alias("_j"))
    month = F.last_day(F.add_months(F.lit("1970-01-01").cast("date"), F.col("_j")))
    grid = grid.withColumn(month_col, month)
    step = F.col("_j") - F.col("_mi")
    frac = F.datediff(month_col, "_m0") / F.datediff("_m1", "_m0")
    near = (step <= limit) | (F.col("_mi1") - F.col("_j") <= limit)
    in_limit = (step > 0) & near & F.col("_mi1").isNotNull()
    value = F.when(step == 0, F.col("_v")).when(in_limit, F.col("_v") + (F.col("_v1") - F.col("_v")) * frac)
    return grid.select(*keys, month_col, value.alias(value_col), in_limit.alias("filled"))


def pchip_daily(knots: DataFrame, keys: Sequence[str], date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Shape-preserving cubic (PCHIP) resampling of knots to every day.

    Slopes follow Fritsch and Butland (1984): zero at the first and last
    knot and where neighbouring secants differ in sign, otherwise the
    weighted harmonic mean of the secants. Each segment is emitted
    half-open, plus the last knot, so no day appears twice. Knots are
    exploded only after the slopes are known, so the ~30x daily expansion
    happens last.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_x")
    k = knots.select(*keys, F.col(date_col).alias("_date"), F.col(value_col).alias("_y")).withColumn(
        "_x", F.datediff("_date", F.lit("1970-01-01").cast("date"))
    )
    k = k.select(
        "*",
        F.lag("_x").over(w).alias("_xp"),
        F.lag("_y").over(w).alias("_yp"),
        F.lead("_x").over(w).alias("_xn"),
        F.lead("_y").over(w).alias("_yn"),
    )
    h0 = F.col("_x") - F.col("_xp")
    h1 = F.col("_xn") - F.col("_x")
    m0 = (F.col("_y") - F.col("_yp")) / h0
    m1 = (F.col("_yn") - F.col("_y")) / h1
    w1 = 2 * h1 + h0
    w2 = h1 + 2 * h0
    interior = F.col("_xp").isNotNull() & F.col("_xn").isNotNull()
    slope = (
        F.when(~interior, F.lit(0.0))
        .when(m0 * m1 <= 0, F.lit(0.0))
        .otherwise((w1 + w2) / (w1 / m0 + w2 / m1))
    )
    k = k.withColumn("_d", slope).withColumn("_dn", F.lead("_d").over(w))
    last = F.col("_xn").isNull()
    seg_end = F.when(last, F.col("_x")).otherwise(F.col("_xn") - 1)
    days = k.select("*", F.explode(F.sequence(F.col("_x"), seg_end)).alias("_day"))
    h = F.col("_xn") - F.col("_x")
    t = (F.col("_day") - F.col("_x")) / h
    t2, t3 = t * t, t * t * t
    hermite = (
        (2 * t3 - 3 * t2 + 1) * F.col("_y")
        + (t3 - 2 * t2 + t) * h * F.col("_d")
        + (3 * t2 - 2 * t3) * F.col("_yn")
        + (t3 - t2) * h * F.col("_dn")
    )
    value = F.when(last | (F.col("_day") == F.col("_x")), F.col("_y")).otherwise(hermite)
    return days.select(
        *keys,
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias(date_col),
        value.alias(value_col),
    )
