"""Bronze to silver: add the cleaned title, tokens, kept tokens and bigrams to each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotativa.functions import text

SILVER_COLUMNS = ["date", "title", "newspaper", "title_clean", "tokens", "tokens_clean", "bigrams"]


def with_text_columns(df: DataFrame, stop_words: list[str], title: str = "title",
                      alphabet: str = text.SPANISH_ALPHABET) -> DataFrame:
    """Append ``title_clean``, ``tokens``, ``tokens_clean`` and ``bigrams``; row count unchanged.

    Each step is its own projection so every expression is evaluated once per row.
    """
    return (df
            .withColumn("title_clean", text.clean_title(F.col(title), alphabet))
            .withColumn("tokens", text.tokenize("title_clean"))
            .withColumn("tokens_clean", text.remove_stopwords("tokens", stop_words))
            .withColumn("bigrams", text.bigrams("tokens_clean")))


def bronze_to_silver(bronze: DataFrame, stop_words: list[str]) -> DataFrame:
    """Silver rows: bronze columns plus the four text columns, repeats kept."""
    return with_text_columns(bronze.select("date", "title", "newspaper"), stop_words).select(*SILVER_COLUMNS)


def dedupe_headlines(bronze: DataFrame) -> DataFrame:
    """One row per distinct (date, newspaper, title), nulls equal, with the number of copies."""
    return bronze.groupBy("date", "newspaper", "title").agg(F.count(F.lit(1)).alias("copies"))
