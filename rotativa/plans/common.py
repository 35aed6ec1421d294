"""Building blocks shared by the jobs: the cleaned headline view and its topic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotativa.operators import cleaning, counting
from rotativa.operators.stopwords import load_stop_set
from rotativa.sources.lake import Lake

DEFAULT_K = 200


def stop_words_of(lake: Lake) -> list[str]:
    """The stop set of the cleaning job: custom list plus Spark's Spanish list, lower-cased."""
    return load_stop_set(lake.stop_words(), "spanish")


def silver(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return cleaning.bronze_to_silver(lake.headlines(), stop_words_of(lake))


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return counting.topic_counts(silver(spark, root))


def top_topics(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    return counting.top_topics_per_day(topic_counts(spark, root), k)
