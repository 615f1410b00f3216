"""Statistics of daily flows that water managers set limits by, as recorded and as they would be without abstraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.calendar import water_year

WEEK_DAYS = 7
#: Flows are counted in ranges of a sixteenth of a m^3/s before any are sorted.
RANGES_PER_UNIT = 16


def low_flow_statistics(natural: DataFrame) -> DataFrame:
    """(site, years, flow_low, nat_flow_low): mean over the water years of each year's lowest 7-day mean.

    A week counts only if all its dates have a row, and belongs to the water year of its last date. Its days are found by
    date, not by row, so a missing date removes every week that holds it.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("site").orderBy("day").rangeBetween(1 - WEEK_DAYS, 0)
    weeks = natural.select("site", "date", day.alias("day"), "flow", "nat_flow").select(
        "site",
        water_year("date").alias("year"),
        F.count(F.lit(1)).over(week).alias("days"),
        F.avg("flow").over(week).alias("flow"),
        F.avg("nat_flow").over(week).alias("nat_flow"),
    )
    lows = weeks.where(F.col("days") == WEEK_DAYS).groupBy("site", "year").agg(F.min("flow").alias("flow"), F.min("nat_flow").alias("nat_flow"))
    return lows.groupBy("site").agg(
        F.count(F.lit(1)).alias("years"), F.avg("flow").alias("flow_low"), F.avg("nat_flow").alias("nat_flow_low")
    )


def exceeded_values(series: DataFrame, value: str) -> DataFrame:
    """(site, percent, value): for each whole percent from 1 to 99, the value that this share of the site's rows reach.

    It is the row at rank percent x rows / 100, rounded up, counted from the greatest. Rows are counted by value range
    first. Only ranges that hold a wanted rank are sorted, each by itself, so no task sorts a whole series.
    """
    rows = series.select("site", F.col(value).alias("value"), F.floor(F.col(value) * RANGES_PER_UNIT).alias("range"))
    counts = rows.groupBy("site", "range").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("site").orderBy(F.col("range").desc())
    ranges = counts.select(
        "site",
        "range",
        F.sum("n").over(Window.partitionBy("site")).alias("total"),
        F.sum("n").over(above).alias("upto"),
        (F.sum("n").over(above) - F.col("n")).alias("before"),
    )
    first, last = F.expr("before * 100 div total + 1"), F.least(F.expr("upto * 100 div total"), F.lit(99))
    wanted = ranges.where(first <= last).select("site", "range", "before", "total", F.explode(F.sequence(first, last)).alias("percent"))
    wanted = wanted.select("site", "range", "percent", F.expr("(percent * total + 99) div 100 - before").alias("rank"))
    placed = rows.join(wanted.select("site", "range").distinct(), ["site", "range"], "left_semi").withColumn(
        "rank", F.row_number().over(Window.partitionBy("site", "range").orderBy(F.col("value").desc()))
    )
    return wanted.join(placed, ["site", "range", "rank"]).select("site", F.col("percent").cast("int").alias("percent"), F.col("value").alias(value))


def flow_duration_curves(natural: DataFrame) -> DataFrame:
    """(site, percent, flow, nat_flow): the flow reached or exceeded on each percentage of days, each ranked on its own."""
    return exceeded_values(natural, "flow").join(exceeded_values(natural, "nat_flow"), ["site", "percent"])


def low_flow_takes(natural: DataFrame, takes: DataFrame, daily: DataFrame, percent: int = 95) -> DataFrame:
    """(site, wap, days, rate, share): what each WAP upstream takes on the days when the site's flow is lowest.

    These are the days on which the flow is at most the one reached on ``percent`` of all days. ``rate`` is the mean over them, a day
    without a rate counting 0; ``share`` is its part of all WAPs' rates, NULL if none takes anything.

    The join with ``daily`` hashes the low days: Spark can't foresee how many days of rates there are, and would broadcast them.
    """
    limit = exceeded_values(natural, "flow").where(F.col("percent") == percent).select("site", F.col("flow").alias("limit"))
    low = natural.join(limit, "site").where("flow <= limit").select("site", "date")
    pairs = takes.select("site", "wap").distinct()
    taken = pairs.join(low, "site").hint("shuffle_hash").join(daily, ["wap", "date"]).groupBy("site", "wap").agg(F.sum("rate").alias("taken"))
    days = low.groupBy("site").agg(F.count(F.lit(1)).alias("days"))
    rate = F.coalesce("taken", F.lit(0.0)) / F.col("days")
    rows = pairs.join(days, "site").join(taken, ["site", "wap"], "left").select("site", "wap", "days", rate.alias("rate"))
    total = F.sum("rate").over(Window.partitionBy("site"))
    return rows.withColumn("share", F.when(total != 0, F.col("rate") / total))
