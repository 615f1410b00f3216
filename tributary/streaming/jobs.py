"""Structured Streaming jobs that keep the landed tables current.

Every job reads its source folder as a file stream, handles each
micro-batch with the same rules as the batch jobs, and keeps its progress
in a checkpoint location, so a restart resumes from the last committed
batch. Each batch's writes are idempotent (anti-joins against what is
stored, or partition replacement), so a batch replayed after a failure
neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.climate import property_table
from tributary.plans.flows import flows_as_recorded
from tributary.sources.landing import DAILY_VALUE_COLUMNS, land_daily_values
from tributary.sources.meters import MeterReadingStore
from tributary.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream ``table`` from ``folder``: each ``<table>*.parquet`` there is one file or a folder of part files.

    New files arriving in either place become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _append_new(df: DataFrame, path: str, key: list[str], partition_by: str | None = None) -> None:
    """Append the rows of ``df`` not already stored at ``path`` (compared on ``key``).

    With partitions, which must follow from the key, only those that ``df`` touches are read.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        stored = spark.read.parquet(path)
        if partition_by:
            touched = [row[0] for row in df.select(partition_by).distinct().collect()]
            stored = stored.where(F.col(partition_by).isin(touched))
        df = df.join(stored.select(*key).distinct(), key, "left_anti")
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def start_daily_values_stream(
    spark: SparkSession,
    source: DataFrame,
    dataset_types: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving daily values to ``<out_root>/daily_values`` (by year) with a quarantine.

    A usable row already stored (all four value columns equal) is not
    written again, so reloads add nothing whenever they arrive.
    """
    types = dataset_types.select("dataset_id").distinct()

    def batch(df: DataFrame, batch_id: int) -> None:
        good, bad = land_daily_values(df, types)
        _append_new(good, f"{out_root}/daily_values", DAILY_VALUE_COLUMNS, "year")
        rows = bad.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            f"{out_root}/daily_values_quarantine"
        )

    w = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_flow_nowcast_stream(
    spark: SparkSession,
    source: DataFrame,
    models: DataFrame,
    series: DataFrame,
    after: _dt.date,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the flow of every modelled or recorded site after a date current as daily values arrive.

    Values of the recorders in ``series`` are kept by month. Each batch works out the months that it touches anew from all
    their values and replaces them, so late values revise days already reported and a replayed batch changes nothing.
    """
    first = after + _dt.timedelta(days=1)

    def batch(df: DataFrame, batch_id: int) -> None:
        usable = df.where((F.col("date") >= F.lit(first)) & F.col("value").isNotNull() & ~F.isnan("value"))
        wanted = usable.join(series, ["site", "dataset_id"], "left_semi").select(*DAILY_VALUE_COLUMNS).distinct()
        wanted = wanted.withColumn("month", F.last_day("date"))
        months = [row.month for row in wanted.select("month").distinct().collect()]
        if not months:
            return
        _append_new(wanted, f"{out_root}/recorder_values", DAILY_VALUE_COLUMNS, "month")
        stored = spark.read.parquet(f"{out_root}/recorder_values").where(F.col("month").isin(months))
        flows = flows_as_recorded(stored, series, models, first, max(months)).withColumn("month", F.last_day("date"))
        flows = flows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        flows.partitionBy("month").parquet(f"{out_root}/flow_nowcast")

    w = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def flow_nowcast_table(spark: SparkSession, out_root: str) -> DataFrame:
    """(site, date, flow, source) as the stream left it; no rows before a value has arrived."""
    kind, path = "site string, date date, flow double, source string", f"{out_root}/flow_nowcast"
    if not _exists(spark, path):
        return spark.createDataFrame([], kind)
    return spark.read.schema(kind).parquet(path).select("site", "date", "flow", "source")


def start_meter_usage_stream(
    spark: SparkSession, source: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each arriving load of meter readings into a :class:`MeterReadingStore`.

    Late readings and corrections revise the months they belong to; a
    replayed load changes nothing.
    """
    store = MeterReadingStore(spark, store_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.merge(df)

    w = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_met_monthly_stream(
    spark: SparkSession,
    source: DataFrame,
    stations: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the earliest non-NULL value per (station, variable, month) as summaries arrive.

    Station selection and unit conversion apply to each arriving row (a
    stream-static join); a streaming aggregation keeps the running
    minimum of (time, value) per key in the state store, and each batch
    writes its updated keys to ``<out_root>/met_monthly_updates`` under its
    batch id. Reading takes the minimum again per key, which is unchanged
    by replays because the minimum is idempotent.
    """
    props = F.broadcast(property_table(spark))
    o = source.join(stations.select("station"), "station", "left_semi").join(props, "property")
    days = F.dayofmonth(F.last_day(F.to_date("time")))
    v = F.when(~F.isnan("value"), F.col("value"))
    value = F.when(F.col("scale").isNull(), v / days).otherwise(v * F.col("scale"))
    std = o.select("station", "variable", "time", value.alias("value")).where(F.col("value").isNotNull())
    agg = std.groupBy("station", "variable", F.last_day(F.to_date("time")).alias("month")).agg(
        F.min(F.struct("time", "value")).alias("first")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            "station", "variable", "month", F.col("first.time").alias("time"), F.col("first.value").alias("value")
        ).withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            f"{out_root}/met_monthly_updates"
        )

    w = agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def met_monthly_table(spark: SparkSession, out_root: str) -> DataFrame:
    """(station, variable, month, value) from the stream's update log."""
    upd = spark.read.parquet(f"{out_root}/met_monthly_updates")
    best = upd.groupBy("station", "variable", "month").agg(F.min(F.struct("time", "value")).alias("_f"))
    return best.select("station", "variable", "month", F.col("_f.value").alias("value"))
