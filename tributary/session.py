"""Session helpers: the shared checkpoint folder and a local session builder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Iterative operators cut their lineage there, and stream jobs keep their
    state and outputs under it. The folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); this
    function never invents one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by "
        "all executors (for example on HDFS or object storage)."
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/tributary-work/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by loops whose plan would otherwise grow every round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(
    app: str = "tributary", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "16g"
) -> SparkSession:
    """A local session for trying the library on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
