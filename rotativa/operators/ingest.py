"""Feed payloads to bronze headline rows: entries, canonical newspapers, health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotativa.sources.feeds import feed_entries, parse_payloads


def canonical_source(df: DataFrame, aliases: DataFrame, key: str = "feed_key") -> DataFrame:
    """Add ``newspaper`` (the alias of an identical key, else the key itself) and ``aliased``."""
    a = aliases.select(F.col("feed_key").alias(key), F.col("newspaper").alias("_alias"))
    joined = df.join(a, key, "left")
    return (joined.withColumn("newspaper", F.coalesce("_alias", key))
            .withColumn("aliased", F.col("_alias").isNotNull()).drop("_alias"))


def feeds_to_bronze(payloads: DataFrame, aliases: DataFrame, with_ids: bool = False) -> DataFrame:
    """Bronze rows (date, title, newspaper) for every entry of every readable payload."""
    entries = feed_entries(parse_payloads(payloads))
    bronze = canonical_source(entries, aliases)
    cols = ["payload_id", "entry_pos"] if with_ids else []
    return bronze.select(*cols, F.date_format("fetch_date", "yyyy-MM-dd").alias("date"), "title", "newspaper")


def feed_health(payloads: DataFrame) -> DataFrame:
    """Per (feed_key, fetch_date): fetches, rejects, retries, entries, untitled and late arrivals."""
    parsed = parse_payloads(payloads)
    per_payload = parsed.select(
        "feed_key", "fetch_date",
        F.col("reject_reason").isNotNull().cast("long").alias("reject"),
        F.sha2("payload", 256).alias("digest"),
        F.coalesce(F.size("entries"), F.lit(0)).alias("n_entries"),
        F.coalesce(F.size(F.filter("entries", lambda e: e["title"].isNull())), F.lit(0)).alias("n_untitled"),
        (F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")).cast("long").alias("late"),
    ).withColumn("n_entries", F.greatest("n_entries", F.lit(0))).withColumn(
        "n_untitled", F.greatest("n_untitled", F.lit(0)))
    return per_payload.groupBy("feed_key", "fetch_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("reject").alias("rejects"),
        (F.count("digest") - F.countDistinct("digest")).alias("retries"),
        F.sum("n_entries").cast("long").alias("entries"),
        F.sum("n_untitled").cast("long").alias("untitled"),
        F.sum("late").alias("late"),
    )
