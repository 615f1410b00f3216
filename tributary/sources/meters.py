"""A meter-reading store where the latest-loaded version of each reading wins.

Layout under one root folder, every table partitioned by the reading's
``month`` (month end of reading_time minus one hour):

* ``versions``: every distinct version ever loaded (append-only);
* ``winners``: the winning version per (meter_id, reading_time), with a
  quarantine ``reason`` ('null_volume', 'negative_volume') or NULL when
  usable;
* ``monthly``: usable volume and reading count per WAP and month, with a
  row for every (WAP, month) that has any winner, so that a month whose
  readings were all withdrawn is rewritten too.

The months a load touches (at most one per calendar month, so a small,
bounded list) are collected once and drive partition pruning. A merge
appends the load's new versions, then recomputes the derived
tables for the months the load touches only, replacing those month
partitions (every touched month has a winner, so its partition is always
rewritten). The winner is decided from all versions of a reading, so
merging loads in any order, split in any way, or replaying one gives the
same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.usage import current_readings, reading_month, reading_quarantine_reason

READING_COLUMNS = ["meter_id", "reading_time", "wap", "volume", "loaded_at"]


class MeterReadingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self._path(table))
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def merge(self, load: DataFrame) -> None:
        """Merge one load of raw meter readings."""
        versions = (
            load.select("wap", "meter_id", "reading_time", "volume", "loaded_at")
            .distinct()
            .withColumn("month", reading_month())
        )
        months = [row.month for row in load.select(reading_month().alias("month")).distinct().collect()]
        if self._exists("versions"):
            stored = self.read("versions").where(F.col("month").isin(months)).alias("stored")
            same = [F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in versions.columns]
            versions = versions.alias("new").join(stored, same, "left_anti")
        versions.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(self._path("versions"))
        self._refresh(months)

    def _refresh(self, months: list) -> None:
        touched = self.read("versions").where(F.col("month").isin(months))
        winners = current_readings(touched).withColumn("month", reading_month())
        winners = winners.withColumn("reason", reading_quarantine_reason())
        usable = F.col("reason").isNull()
        monthly = winners.groupBy("wap", "month").agg(
            F.sum(F.when(usable, F.col("volume"))).alias("volume"),
            F.count(F.when(usable, F.lit(1))).alias("readings"),
        )
        for table, df in (("winners", winners), ("monthly", monthly)):
            (
                df.hint("rebalance", "month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(self._path(table))
            )

    def current(self) -> DataFrame:
        """Current usable readings: (meter_id, reading_time, wap, volume, loaded_at)."""
        return self.read("winners").where(F.col("reason").isNull()).select(*READING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Readings whose latest version is unusable, with the reason."""
        return self.read("winners").where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")

    def monthly(self) -> DataFrame:
        """(wap, month, volume, readings) for every WAP and month with a usable reading."""
        return self.read("monthly").where(F.col("readings") > 0).select("wap", "month", "volume", "readings")
