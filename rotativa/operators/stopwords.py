"""The stop set used by the cleaning step: a custom list merged with Spark's built-in list."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.functions.text import stop_set


def builtin_stop_words(language: str = "spanish") -> list[str]:
    return list(StopWordsRemover.loadDefaultStopWords(language))


def merged_stop_list(spark: SparkSession, custom: DataFrame | None,
                     language: str = "spanish") -> DataFrame:
    """One row per distinct exact string of the custom and built-in lists, with where it came from."""
    builtin = spark.createDataFrame([(w,) for w in builtin_stop_words(language)], "stopword string")
    builtin = builtin.distinct().withColumn("in_builtin", F.lit(True))
    if custom is None:
        custom_set = spark.createDataFrame([], "stopword string")
    else:
        custom_set = custom.select("stopword").where(F.col("stopword").isNotNull())
    custom_set = custom_set.distinct().withColumn("in_custom", F.lit(True))
    merged = custom_set.join(builtin, "stopword", "full_outer")
    return merged.select(
        "stopword",
        F.coalesce("in_custom", F.lit(False)).alias("in_custom"),
        F.coalesce("in_builtin", F.lit(False)).alias("in_builtin"),
    )


def load_stop_set(custom: DataFrame | None, language: str | None = "spanish") -> list[str]:
    """Lower-cased distinct stop words of the custom table plus the built-in list.

    A stop list is configuration, not data: it is shipped to every task as a literal set.
    """
    words: list[str] = []
    if custom is not None:
        forms = custom.select(F.lower("stopword").alias("w")).where(F.col("w").isNotNull()).distinct()
        words = [r.w for r in forms.collect()]
    if language:
        words += builtin_stop_words(language)
    return stop_set(words)
