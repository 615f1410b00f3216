"""Landing jobs: raw loads to clean, partitioned tables with a quarantine.

Each job reads with the declared schema, sends unusable rows to a
quarantine table with one reason, and writes the usable rows. Landing is a
pure DataFrame step (``land_*``) plus a writer, so batch jobs and stream
micro-batches share the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

DAILY_VALUE_COLUMNS = ["site", "dataset_id", "date", "value"]
CONSENT_COLUMNS = [
    "consent_id", "wap", "status", "water_use", "from_date", "to_date", "from_month", "to_month", "daily_volume",
]


def land_daily_values(raw: DataFrame, dataset_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with ``year``, quarantined rows with ``reason``).

    Unusable: NULL value, NaN value, or a dataset id absent from
    ``dataset_types``, first reason that applies. Exact copies among usable
    rows collapse to one; distinct values on one day are all kept.
    """
    known = F.broadcast(dataset_types.select("dataset_id").distinct().withColumn("_known", F.lit(True)))
    r = raw.select(*DAILY_VALUE_COLUMNS).join(known, "dataset_id", "left")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.isnan("value"), "nan_value")
        .when(F.col("_known").isNull(), "unknown_dataset")
    )
    r = r.withColumn("reason", reason)
    good = r.where(F.col("reason").isNull()).select(*DAILY_VALUE_COLUMNS).distinct()
    good = good.withColumn("year", F.year("date"))
    bad = r.where(F.col("reason").isNotNull()).select(*DAILY_VALUE_COLUMNS, "reason")
    return good, bad


def ingest_daily_values(spark: SparkSession, src_base: str, dataset_types: DataFrame, out_root: str) -> DataFrame:
    """Land ``<src_base>/daily_values.parquet`` into ``<out_root>/daily_values`` partitioned by year.

    The whole table and its quarantine are replaced on a rerun, never
    appended to. Returns the landed table.
    """
    raw = read_table(spark, src_base, "daily_values")
    good, bad = land_daily_values(raw, dataset_types)
    good.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{out_root}/daily_values")
    bad.write.mode("overwrite").parquet(f"{out_root}/daily_values_quarantine")
    return spark.read.parquet(f"{out_root}/daily_values").select(*DAILY_VALUE_COLUMNS, "year")


def land_consents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct consent rows, quarantined rows with ``reason``).

    'bad_month' when a season month lies outside 1-12; 'bad_dates' when
    to_date precedes from_date. Text is kept exactly as loaded.
    """
    r = raw.select(*CONSENT_COLUMNS).distinct()
    month_ok = F.col("from_month").between(1, 12) & F.col("to_month").between(1, 12)
    reason = (
        F.when(~F.coalesce(month_ok, F.lit(False)), "bad_month")
        .when(F.col("to_date").isNotNull() & (F.col("to_date") < F.col("from_date")), "bad_dates")
    )
    r = r.withColumn("reason", reason)
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull())


def load_consents(spark: SparkSession, src_base: str, out_root: str) -> DataFrame:
    """Land ``<src_base>/consents.parquet`` into ``<out_root>/consents`` with its quarantine."""
    good, bad = land_consents(read_table(spark, src_base, "consents"))
    good.write.mode("overwrite").parquet(f"{out_root}/consents")
    bad.write.mode("overwrite").parquet(f"{out_root}/consents_quarantine")
    return spark.read.parquet(f"{out_root}/consents").select(*CONSENT_COLUMNS)
