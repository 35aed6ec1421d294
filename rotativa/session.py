"""Session helpers: a tuned local or cluster session, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rotativa",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew handling switched on.

    Shuffle partitions default to the number of cores for local runs; on a cluster
    adaptive execution coalesces or splits them at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    jobs never fall back to a machine-local folder.
    """
    jsc = spark.sparkContext._jsc
    found = jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        spark.sparkContext.setCheckpointDir(conf_value)
        return checkpoint_root(spark)
    if spark.sparkContext.master.startswith("local"):
        # In local mode this machine is the whole cluster, so a private folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rotativa-checkpoints-"))
        return checkpoint_root(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rotativa-{purpose}-{uuid.uuid4().hex[:12]}"
