"""Catalogue check: compare the series catalogue with the stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.numeric import nan_to_null


def catalogue_check(series_summary: DataFrame, daily_values: DataFrame) -> DataFrame:
    """(site, dataset_id, from_date, to_date, stored_from, stored_to, issue) per catalogued or stored series.

    issue: 'not_catalogued', 'no_values' (no non-missing value stored),
    'stale' (catalogue dates differ from the stored span) or 'ok'.
    """
    valid_date = F.when(nan_to_null("value").isNotNull(), F.col("date"))
    stored = daily_values.groupBy("site", "dataset_id").agg(
        F.min(valid_date).alias("stored_from"), F.max(valid_date).alias("stored_to")
    )
    cat = series_summary.select("site", "dataset_id", "from_date", "to_date", F.lit(True).alias("_cat")).distinct()
    j = cat.join(stored, ["site", "dataset_id"], "full")
    issue = (
        F.when(F.col("_cat").isNull(), "not_catalogued")
        .when(F.col("stored_from").isNull(), "no_values")
        .when(
            (F.col("from_date") != F.col("stored_from")) | (F.col("to_date") != F.col("stored_to")),
            "stale",
        )
        .otherwise("ok")
    )
    return j.select("site", "dataset_id", "from_date", "to_date", "stored_from", "stored_to", issue.alias("issue"))
