"""Moves a star without dated facts or unique names to one load per day and one key per name."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.functions.markup import utc_day
from rotativa.operators.star import latest_loads
from rotativa.session import new_work_dir
from rotativa.sources.lake import Lake
from rotativa.sources.scratch import stored

log = logging.getLogger(__name__)


def _one_key_per_name(dim: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The dimension's rows that stay, and for each old key of a name the one that stays."""
    named = dim.where(F.col(name).isNotNull())
    lasting = named.groupBy(name).agg(F.min(key).alias("lasting"))
    keys = named.join(lasting, name)
    return keys.where(F.col(key) == F.col("lasting")).drop("lasting"), keys.select(key, "lasting")


def migrate_star(facts: DataFrame, newspapers: DataFrame, topics: DataFrame, work_dir: str) -> DataFrame:
    """Dated facts from ones that only have the time of their load; the given tables stay as they are.

    A day keeps its latest load. Writes to ``work_dir``: ``dim_newspapers`` and ``dim_topics``
    without null or repeated names, ``fact_newspaper_topic``, and ``quarantine`` with facts that have
    no load time or no named newspaper and topic. Logs how many facts of earlier loads were left out.
    """
    dated = facts.select(utc_day("creation_date").cast("date").alias("date"), "id_newspaper", "id_topic",
                         "topic_count", "creation_date")
    latest = latest_loads(dated)
    for dim, key, name, table in ((newspapers, "id_newspaper", "newspaper", "dim_newspapers"),
                                  (topics, "id_topic", "topic", "dim_topics")):
        kept, keys = _one_key_per_name(dim, key, name)
        kept.select(key, name, "creation_date").write.parquet(f"{work_dir}/{table}")
        latest = latest.join(keys.withColumnRenamed("lasting", f"new_{key}"), key, "left")
    latest = stored(latest, "latest-loads")
    usable = F.col("new_id_newspaper").isNotNull() & F.col("new_id_topic").isNotNull()
    columns = ["date", "id_newspaper", "id_topic", "topic_count", "creation_date"]
    (latest.where(~usable).select(*columns).unionByName(dated.where("creation_date is null").select(*columns))
     .write.parquet(f"{work_dir}/quarantine"))
    moved = (latest.where(usable)
             .groupBy("date", F.col("new_id_newspaper").alias("id_newspaper"), F.col("new_id_topic").alias("id_topic"))
             .agg(F.sum("topic_count").alias("topic_count"), F.first("creation_date").alias("creation_date")))
    moved.write.parquet(f"{work_dir}/fact_newspaper_topic")
    reruns = facts.where("creation_date is not null").count() - latest.count()
    log.warning("%d facts of earlier loads left out", reruns)
    return facts.sparkSession.read.schema(moved.schema).parquet(f"{work_dir}/fact_newspaper_topic")


def migrate_old_star(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts as a star with one load per day and one key per name."""
    lake = Lake(spark, root)
    return migrate_star(lake.topic_facts().drop("date"), lake.known_newspapers(), lake.known_topics(),
                        new_work_dir(spark, "migration"))
