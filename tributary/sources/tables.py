"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tributary.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.<fmt>`` with its declared schema.

    Parquet columns are matched by name, so column pruning and filter
    pushdown still reach the scan.
    """
    reader = spark.read.schema(SCHEMAS[name])
    path = f"{base.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy handles on the input tables of one data folder.

    Each attribute is a DataFrame over ``<base>/<name>.parquet``; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.fmt)

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @cached_property
    def site_list(self) -> DataFrame:
        return self.table("site_list")

    @cached_property
    def reaches(self) -> DataFrame:
        return self.table("reaches")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @cached_property
    def dataset_types(self) -> DataFrame:
        return self.table("dataset_types")

    @cached_property
    def series_summary(self) -> DataFrame:
        return self.table("series_summary")

    @cached_property
    def daily_values(self) -> DataFrame:
        return self.table("daily_values")

    @cached_property
    def consents(self) -> DataFrame:
        return self.table("consents")

    @cached_property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")

    @cached_property
    def meter_readings(self) -> DataFrame:
        return self.table("meter_readings")

    @cached_property
    def met_stations(self) -> DataFrame:
        return self.table("met_stations")

    @cached_property
    def met_observations(self) -> DataFrame:
        return self.table("met_observations")
