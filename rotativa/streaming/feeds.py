"""Streaming transformations shared by the feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotativa.operators import cleaning, ingest
from rotativa.sources import feeds


def entry_rows(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Entries of a payload stream with their canonical newspaper and fetch/ingest times."""
    parsed = feeds.parse_payloads(payloads)
    entries = feeds.feed_entries(parsed, keep=["payload_id", "feed_key", "fetch_date", "fetched_at", "ingested_at"])
    return ingest.canonical_source(entries, aliases)


def entry_topics(entries: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per topic occurrence (kept token or bigram) of every entry title."""
    text = cleaning.with_text_columns(entries, stop_words)
    return (text.select("payload_id", "fetch_date", "fetched_at", "ingested_at", "newspaper",
                        F.explode_outer(F.concat("tokens_clean", "bigrams")).alias("topic"))
            .where(F.col("topic").isNotNull()))
