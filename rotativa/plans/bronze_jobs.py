"""Jobs over the bronze and silver layers: file round trips, validation, quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.operators import quality
from rotativa.operators.stopwords import builtin_stop_words
from rotativa.plans import common
from rotativa.plans.daily import DailyLoader
from rotativa.session import new_work_dir
from rotativa.sources.bronze_csv import read_bronze_csv, write_bronze_csv
from rotativa.sources.lake import Lake
from rotativa.sources.silver_json import read_silver_json, write_silver_json


def _days(df: DataFrame) -> list[str]:
    return sorted(r.date for r in df.select("date").distinct().collect())


def bronze_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every headline written to its day's bronze CSV folder and read back."""
    h = Lake(spark, root).headlines()
    out = new_work_dir(spark, "bronze-csv")
    write_bronze_csv(h, out, _days(h))
    return read_bronze_csv(spark, out)


def silver_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows written as JSON Lines per day and read back with the silver schema."""
    s = common.silver(spark, root)
    out = new_work_dir(spark, "silver-json")
    write_silver_json(s, out, _days(Lake(spark, root).headlines()))
    return read_silver_json(spark, out)


def clean_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Bronze CSV days read back with an all-string schema, cleaned, and stored as silver JSON."""
    lake = Lake(spark, root)
    h = lake.headlines()
    loader = DailyLoader(spark, new_work_dir(spark, "bronze-silver"), common.stop_words_of(lake))
    return loader.bronze_to_silver(h, _days(h))


def validate_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Rows the star cannot use (or long titles), each with its first problem, quarantined.

    The number of rows per day and problem is kept in ``counts`` beside them.
    """
    flagged = quality.validate_bronze(Lake(spark, root).headlines())
    out = new_work_dir(spark, "quarantine")
    flagged.write.parquet(f"{out}/rows")
    rows = spark.read.schema(flagged.schema).parquet(f"{out}/rows")
    rows.groupBy("date", "problem").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/counts")
    return rows


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(Lake(spark, root).headlines())


def stop_list_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.stop_list_audit(Lake(spark, root).stop_words(), builtin_stop_words("spanish"))

