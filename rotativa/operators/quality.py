"""Data-quality checks on bronze headlines and on the custom stop list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotativa.functions import text

LONG_TITLE_CHARS = 1000


def valid_day(col: Column) -> Column:
    """True for a real calendar day written as yyyy-MM-dd."""
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    ok = col.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == col)
    return F.coalesce(ok, F.lit(False))


def blank_title(title: Column) -> Column:
    """A non-null title that keeps no letter or digit after cleaning."""
    return title.isNotNull() & ~F.coalesce(text.has_letter_or_digit(text.clean_title(title)), F.lit(False))


def long_title(title: Column) -> Column:
    return F.coalesce(F.length(title) > LONG_TITLE_CHARS, F.lit(False))


def bronze_problem(df: DataFrame) -> Column:
    """The first problem of a bronze row, or null."""
    return (F.when(~valid_day(F.col("date")), F.lit("bad_date"))
            .when(F.col("newspaper").isNull(), F.lit("null_newspaper"))
            .when(F.col("title").isNull(), F.lit("null_title"))
            .when(blank_title(F.col("title")), F.lit("blank_title"))
            .when(long_title(F.col("title")), F.lit("long_title")))


def validate_bronze(bronze: DataFrame) -> DataFrame:
    flagged = bronze.select("date", "title", "newspaper", bronze_problem(bronze).alias("problem"))
    return flagged.where(F.col("problem").isNotNull())


def quality_report(bronze: DataFrame) -> DataFrame:
    """Daily counts; measures are computed per distinct row first, then per day."""
    hazard = F.col("title").rlike("[;\"\r\n]")
    per_row = bronze.groupBy("date", "title", "newspaper").agg(F.count(F.lit(1)).alias("c"))

    def weighted(flag: Column) -> Column:
        return F.sum(F.when(F.coalesce(flag, F.lit(False)), F.col("c")).otherwise(0)).cast("long")

    return per_row.groupBy("date").agg(
        F.sum("c").cast("long").alias("rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(F.col("title").isNull()).alias("null_titles"),
        weighted(blank_title(F.col("title"))).alias("blank_titles"),
        weighted(long_title(F.col("title"))).alias("long_titles"),
        weighted(hazard).alias("csv_hazards"),
        F.countDistinct("newspaper").alias("newspapers"),
    )


def stop_list_audit(stop_words: DataFrame, builtin: list[str]) -> DataFrame:
    forms = stop_words.where(F.col("stopword").isNotNull()).withColumn("form", F.lower("stopword"))
    g = forms.groupBy("form").agg(F.count(F.lit(1)).alias("entries"),
                                  F.countDistinct("stopword").alias("spellings"))
    deletable = F.col("form").rlike(f"[^{text.SPANISH_ALPHABET}]") | F.col("form").contains(" ")
    return g.select(F.col("form").alias("stopword"), "entries", "spellings",
                    (~deletable).alias("can_match"),
                    F.col("form").isin(sorted(set(builtin))).alias("in_builtin"))
