"""Spark session helpers.

The library never creates a session on its own; jobs receive one. These helpers
are for command-line use and tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitchspark", extra: dict | None = None) -> SparkSession:
    """Session tuned for the library: AQE on, UTC session time, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PITCHSPARK_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for written tables and stream state under the shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``. A local
    session without one gets a new temporary folder, set as its checkpoint
    folder; on a cluster the setting is required, because executors must all
    see the folder.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="pitchspark-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark) or base
    return "/".join([base.rstrip("/"), "pitchspark", *parts, uuid.uuid4().hex])


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Iterative jobs call this once per round, so the plan of round n does not
    hold every earlier round. The checkpoint is reliable storage, so a lost
    executor does not force recomputation of the earlier rounds.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        work_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)
