"""Streaming jobs: each consumes a stored table as a stream until it is exhausted
(``availableNow``) and returns the sink's contents.

``work_dir`` holds a job's checkpoint and sink. Called again with the same folder, a job goes on
where it stopped and takes only the files that have landed since. Without one, it starts afresh in
a new folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotativa import schemas
from rotativa.functions.markup import utc_day
from rotativa.operators import cleaning, counting
from rotativa.plans import common
from rotativa.session import new_work_dir
from rotativa.sources import feeds
from rotativa.sources.lake import Lake
from rotativa.sources.pages import page_bronze
from rotativa.streaming.feeds import entry_rows, entry_topics
from rotativa.streaming.first_seen import append_unseen, run_to_first_rows
from rotativa.streaming.io import (latest_versions, read_table_stream, run_batches, run_to_files,
                                   run_to_versioned_table)

LATE_DATA = "4 days"


def stream_bronze_to_silver(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Bronze rows cleaned as they land and appended to silver, partitioned by day."""
    lake = Lake(spark, root)
    stop_words = common.stop_words_of(lake)  # fixed when the stream starts
    work = work_dir or new_work_dir(spark, "stream-silver")
    stream = read_table_stream(spark, root, "headlines", schemas.HEADLINES)
    silver = cleaning.bronze_to_silver(stream, stop_words)
    run_to_files(silver, f"{work}/silver", f"{work}/checkpoint", ["date"])
    return spark.read.schema(schemas.SILVER).parquet(f"{work}/silver").select(*schemas.SILVER.fieldNames())


def stream_feeds_to_bronze(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Payload stream to bronze entry rows by fetch day; unreadable payloads quarantined."""
    lake = Lake(spark, root)
    work = work_dir or new_work_dir(spark, "stream-bronze")
    stream = read_table_stream(spark, root, "feed_payloads", schemas.FEED_PAYLOADS)
    run_to_files(feeds.feed_rejects(feeds.parse_payloads(stream)), f"{work}/rejects", f"{work}/checkpoint-rejects")
    bronze = entry_rows(stream, lake.feed_aliases()).select(
        "payload_id", "entry_pos", F.date_format("fetch_date", "yyyy-MM-dd").alias("date"), "title", "newspaper")
    run_to_files(bronze, f"{work}/bronze", f"{work}/checkpoint-bronze", ["date"])
    return (spark.read.parquet(f"{work}/bronze")
            .select("payload_id", "entry_pos", F.col("date").cast("string").alias("date"), "title", "newspaper"))


def stream_drop_retries(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Payloads without their retries: the first of equal (feed, day, payload text) rows.

    A day's payloads are remembered for four days; what comes in later counts as new.
    """
    work = work_dir or new_work_dir(spark, "stream-retries")
    stream = read_table_stream(spark, root, "feed_payloads", schemas.FEED_PAYLOADS)
    keyed = stream.withColumn("content", F.coalesce(
        F.sha2("payload", 256), F.concat(F.lit("null payload "), F.col("payload_id").cast("string"))))
    run_to_first_rows(keyed, f"{work}/payloads", f"{work}/checkpoint", ["feed_key", "fetch_date", "content"],
                      ["ingested_at", "payload_id"], day="fetch_date",
                      expired=F.to_date(utc_day("ingested_at")) > F.date_add("fetch_date", 4))
    return (spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{work}/payloads")
            .select(*schemas.FEED_PAYLOADS.fieldNames()))


_COUNTS = T.StructType([T.StructField("date", T.DateType()), T.StructField("newspaper", T.StringType()),
                        T.StructField("topic", T.StringType()), T.StructField("topic_count", T.LongType())])


def stream_topic_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running per-day topic counts per newspaper; a day is final once the watermark passes it."""
    lake = Lake(spark, root)
    work = work_dir or new_work_dir(spark, "stream-counts")
    stream = read_table_stream(spark, root, "feed_payloads", schemas.FEED_PAYLOADS)
    topics = entry_topics(entry_rows(stream, lake.feed_aliases()), common.stop_words_of(lake))
    counts = (topics.withWatermark("fetched_at", LATE_DATA)
              .groupBy(F.window("fetched_at", "1 day").alias("w"), "newspaper", "topic")
              .agg(F.count(F.lit(1)).alias("topic_count"))
              .select(F.to_date(utc_day("w.start")).alias("date"), "newspaper", "topic", "topic_count"))
    run_to_versioned_table(counts, f"{work}/counts", f"{work}/checkpoint")
    return latest_versions(spark, f"{work}/counts", ["date", "newspaper", "topic"], _COUNTS)


_HOURS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("topic", T.StringType()),
                       T.StructField("topic_count", T.LongType())])


def stream_trending_topics(spark: SparkSession, root: str, k: int = 10, work_dir: str | None = None) -> DataFrame:
    """Per six-hour window sliding by one hour, the ten most used topics over all feeds."""
    lake = Lake(spark, root)
    work = work_dir or new_work_dir(spark, "stream-trending")
    stream = read_table_stream(spark, root, "feed_payloads", schemas.FEED_PAYLOADS)
    topics = entry_topics(entry_rows(stream, lake.feed_aliases()), common.stop_words_of(lake))
    topics = topics.where((F.col("topic") != "") & ~F.col("topic").startswith(" "))
    counts = (topics.withWatermark("fetched_at", LATE_DATA)
              .groupBy(F.window("fetched_at", "1 hour").alias("w"), "topic")
              .agg(F.count(F.lit(1)).alias("topic_count"))
              .select(F.col("w.start").alias("hour"), "topic", "topic_count"))
    run_to_versioned_table(counts, f"{work}/hours", f"{work}/checkpoint")
    hours = latest_versions(spark, f"{work}/hours", ["hour", "topic"], _HOURS)
    starts = F.expr("sequence(hour - interval 5 hours, hour, interval 1 hour)")  # the windows that hold the hour
    final = (hours.withColumn("window_start", F.explode(starts)).groupBy("window_start", "topic")
             .agg(F.sum("topic_count").alias("topic_count"))
             .withColumn("window_end", F.expr("window_start + interval 6 hours")))
    ranked = counting.top_k(final, ["window_start"], [F.desc("topic_count"), F.asc("topic")], k)
    return ranked.select("window_start", "window_end", "rank", "topic", "topic_count")


_FIRST = "struct<ingested_at:timestamp,payload_id:bigint,newspaper:string>"
_MENTIONS = f"topic string, first {_FIRST}, mentions bigint, batch bigint"


def stream_new_topic_alerts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Topics the topic dimension never held, with their first appearance in the stream.

    ``alerts`` in the work folder gets one row per topic, in the batch that first mentions it.
    Mentions are kept per batch in a table of their own and added up for the result.
    """
    lake = Lake(spark, root)
    work = work_dir or new_work_dir(spark, "stream-alerts")
    stream = read_table_stream(spark, root, "feed_payloads", schemas.FEED_PAYLOADS)
    topics = entry_topics(entry_rows(stream, lake.feed_aliases()), common.stop_words_of(lake))
    unknown = topics.join(lake.known_topics().select("topic").distinct(), "topic", "left_anti")

    def mentions() -> DataFrame:
        # a batch that was written, but not recorded as done, is written again when the stream restarts
        return spark.read.schema(_MENTIONS).parquet(f"{work}/mentions").dropDuplicates(["topic", "batch"])

    def write(rows: DataFrame, batch: int) -> None:
        (rows.groupBy("topic")
         .agg(F.min(F.struct("ingested_at", "payload_id", "newspaper")).alias("first"),
              F.count(F.lit(1)).alias("mentions"))
         .withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{work}/mentions"))
        append_unseen(mentions().where(F.col("batch") == batch).select("topic", "first.*"),
                      f"{work}/alerts", ["topic"], ["ingested_at", "payload_id"])

    run_batches(unknown, write, f"{work}/checkpoint")
    return (mentions().groupBy("topic").agg(F.min("first").alias("first"), F.sum("mentions").alias("mentions"))
            .select("topic", F.col("first.ingested_at").alias("first_ingested_at"),
                    F.col("first.payload_id").alias("first_payload_id"),
                    F.col("first.newspaper").alias("first_newspaper"), "mentions"))


_PAGES = T.StructType([T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
                       T.StructField("date", T.StringType()), T.StructField("title", T.StringType()),
                       T.StructField("newspaper", T.StringType()), T.StructField("html", T.StringType())])


def stream_page_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Page stream into bronze with the raw html, each url processed once (its first fetch)."""
    work = work_dir or new_work_dir(spark, "stream-pages")
    stream = read_table_stream(spark, root, "article_pages", schemas.ARTICLE_PAGES)
    run_to_first_rows(page_bronze(stream), f"{work}/pages", f"{work}/checkpoint", ["url"], ["fetched_at", "page_id"])
    return spark.read.schema(_PAGES).parquet(f"{work}/pages")
