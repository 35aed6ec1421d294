"""The star schema and its staging tables, stored as parquet folders under one root.

Dimensions are append-only; the staging tables hold one load each; the fact table is partitioned
by day and replaced a day at a time; a load log records which days finished, so an
interrupted backfill restarts from the first unfinished day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotativa import schemas
from rotativa.sources.partitions import path_exists, read_partitions, replace_partitions

LOAD_LOG = T.StructType([T.StructField("date", T.StringType()), T.StructField("run_time", T.TimestampType()),
                         T.StructField("facts", T.LongType())])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ----- creation ---------------------------------------------------------------
    def seed(self, newspapers: DataFrame | None = None, topics: DataFrame | None = None,
             facts: DataFrame | None = None) -> "Warehouse":
        """Create the star tables from existing rows (or empty) if they do not exist yet."""
        pairs = [("dim_newspapers", newspapers, schemas.DIM_NEWSPAPERS),
                 ("dim_topics", topics, schemas.DIM_TOPICS)]
        for name, df, schema in pairs:
            if not path_exists(self.spark, self.path(name)):
                df = df if df is not None else self.spark.createDataFrame([], schema)
                df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(self.path(name))
        if not path_exists(self.spark, self.path("fact_newspaper_topic")):
            df = facts if facts is not None else self.spark.createDataFrame([], schemas.FACT_NEWSPAPER_TOPIC)
            (df.select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames())
             .write.mode("errorifexists").partitionBy("date").parquet(self.path("fact_newspaper_topic")))
        return self

    # ----- reads ------------------------------------------------------------------
    def dim_newspapers(self) -> DataFrame:
        return self.spark.read.schema(schemas.DIM_NEWSPAPERS).parquet(self.path("dim_newspapers"))

    def dim_topics(self) -> DataFrame:
        return self.spark.read.schema(schemas.DIM_TOPICS).parquet(self.path("dim_topics"))

    def facts(self, days=None) -> DataFrame:
        return read_partitions(self.spark, self.path("fact_newspaper_topic"), "parquet",
                               schemas.FACT_NEWSPAPER_TOPIC, "date", days)

    def staging(self, name: str) -> DataFrame:
        """What the latest load staged."""
        schema = {"staging_dim_newspapers": schemas.STAGING_DIM_NEWSPAPERS,
                  "staging_dim_topics": schemas.STAGING_DIM_TOPICS,
                  "staging_fact_topics_count": schemas.STAGING_FACT_TOPICS_COUNT}[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def completed_days(self) -> DataFrame:
        if not path_exists(self.spark, self.path("load_log")):
            return self.spark.createDataFrame([], LOAD_LOG)
        return self.spark.read.schema(LOAD_LOG).parquet(self.path("load_log"))

    # ----- writes -----------------------------------------------------------------
    def overwrite_staging(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a staging table as a whole and return it as stored."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.staging(name)

    def append_dimension(self, name: str, rows: DataFrame) -> None:
        schema = schemas.DIM_NEWSPAPERS if name == "dim_newspapers" else schemas.DIM_TOPICS
        rows.select(*schema.fieldNames()).write.mode("append").parquet(self.path(name))

    def replace_fact_days(self, facts: DataFrame, days) -> None:
        replace_partitions(facts.select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames()),
                           self.path("fact_newspaper_topic"), "parquet", "date", days,
                           schemas.FACT_NEWSPAPER_TOPIC)

    def append_facts(self, facts: DataFrame) -> None:
        """Add a load's facts and keep those of earlier loads as history."""
        (facts.select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames()).hint("rebalance", F.col("date"))
         .write.mode("append").partitionBy("date").parquet(self.path("fact_newspaper_topic")))

    def log_days(self, rows: DataFrame) -> None:
        rows.select(*LOAD_LOG.fieldNames()).write.mode("append").parquet(self.path("load_log"))

    def star_with_names(self, days=None, facts: DataFrame | None = None) -> DataFrame:
        """Facts joined to their names: (date, newspaper, topic, topic_count, keys, creation_date).

        ``facts`` stands in for the stored facts of ``days``.
        """
        facts = self.facts(days) if facts is None else facts
        named = (facts.join(self.dim_newspapers().select("id_newspaper", "newspaper"), "id_newspaper")
                 .join(self.dim_topics().select("id_topic", "topic"), "id_topic"))
        return named.select("date", "newspaper", "topic", "topic_count", "id_newspaper", "id_topic",
                            "creation_date")

