"""Read the stored input tables of one lake folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa import schemas


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Large inputs already arrive in many splits and pass through untouched; a small
    table stored as one row group would otherwise keep a single core busy for the
    whole text-processing stage.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class Lake:
    """The stored tables under one root folder, one parquet file or folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, spread_rows: bool = False) -> DataFrame:
        schema = schemas.INPUT_TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return spread(df) if spread_rows else df

    def headlines(self) -> DataFrame:
        return self.table("headlines", spread_rows=True)

    def feed_payloads(self) -> DataFrame:
        return self.table("feed_payloads", spread_rows=True)

    def feed_aliases(self) -> DataFrame:
        return self.table("feed_aliases")

    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    def known_newspapers(self) -> DataFrame:
        return self.table("known_newspapers")

    def known_topics(self) -> DataFrame:
        return self.table("known_topics")

    def topic_facts(self) -> DataFrame:
        return self.table("topic_facts")

    def article_pages(self) -> DataFrame:
        return self.table("article_pages", spread_rows=True)
