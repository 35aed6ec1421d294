"""Jobs that load or read the star schema.

Loading jobs seed a fresh star under the session's shared checkpoint folder with the stored
dimensions, run the loader, and return what the star holds afterwards. Stored facts of days that a
job doesn't load are read where they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa import schemas
from rotativa.functions import text
from rotativa.operators import cleaning, counting, quality, star
from rotativa.operators.stopwords import load_stop_set
from rotativa.plans import common
from rotativa.plans.daily import DEFAULT_DAY, DailyLoader, default_run_time, utc
from rotativa.session import new_work_dir
from rotativa.sources.lake import Lake
from rotativa.sources.scratch import stored

log = logging.getLogger(__name__)


def _loader(spark: SparkSession, root: str, purpose: str, k: int = common.DEFAULT_K) -> tuple[DailyLoader, Lake]:
    lake = Lake(spark, root)
    loader = DailyLoader(spark, new_work_dir(spark, purpose), common.stop_words_of(lake), k)
    loader.warehouse.seed(lake.known_newspapers(), lake.known_topics())
    return loader, lake


def _all_days(lake: Lake) -> list[str]:
    return sorted(r.date for r in lake.headlines().select("date").distinct().collect())


def _facts_after(loader: DailyLoader, lake: Lake, days: list[str]) -> DataFrame:
    """The fact table once ``days`` are loaded: their new facts, and the stored ones of all other days."""
    others = lake.topic_facts().where(~F.date_format("date", "yyyy-MM-dd").isin(days))
    return loader.warehouse.facts(days).unionByName(others.select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames()))


# ----- staging --------------------------------------------------------------------

def stage_daily_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each day's 200 largest (newspaper, topic) counts as written to the staging table."""
    loader, lake = _loader(spark, root, "stage")
    days = _all_days(lake)
    silver = loader.bronze_to_silver(lake.headlines(), days)
    loader.stage(silver)
    return loader.warehouse.staging("staging_fact_topics_count")


# ----- dimension and fact loads ---------------------------------------------------

def _extended(spark: SparkSession, dim: DataFrame, staged: DataFrame, name: str, key: str) -> DataFrame:
    """The dimension with a row for every staged (date, name) that it lacks, as a new table."""
    new = star.new_dimension_rows(staged.withColumn("creation_date", star.run_time_at("date")), dim, name, key)
    path = new_work_dir(spark, f"dimension-{name}")
    new.write.parquet(path)
    return dim.select(key, name, "creation_date").unionByName(spark.read.schema(new.schema).parquet(path))


def load_dim_newspapers(spark: SparkSession, root: str) -> DataFrame:
    """The newspaper dimension after loading every day of the headlines in order."""
    lake = Lake(spark, root)
    return _extended(spark, lake.known_newspapers(), lake.headlines().select("date", "newspaper").distinct(),
                     "newspaper", "id_newspaper")


def load_dim_topics(spark: SparkSession, root: str) -> DataFrame:
    """The topic dimension after loading every day's top 200 topics in order."""
    words = stored(common.silver(spark, root).select("date", "newspaper", "tokens_clean"), "kept-words")
    top = counting.top_topics_of_stored(words.withColumn("bigrams", text.bigrams("tokens_clean")), common.DEFAULT_K)
    return _extended(spark, Lake(spark, root).known_topics(), top.select("date", "topic"), "topic", "id_topic")


def load_fact_topics(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact table after loading every day: loaded days replaced, others kept."""
    loader, lake = _loader(spark, root, "facts")
    days = _all_days(lake)
    loader.backfill(lake.headlines(), days, chunk_days=max(len(days), 1))
    return _facts_after(loader, lake, days)


def append_fact_load(spark: SparkSession, root: str, run_time="2024-05-01T07:00:00") -> DataFrame:
    """The whole fact table after a load of every valid day that keeps all earlier loads as history."""
    loader, lake = _loader(spark, root, "append")
    headlines = lake.headlines().where(quality.valid_day(F.col("date")))
    days = sorted(r.date for r in headlines.select("date").distinct().collect())
    loader.stage(loader.bronze_to_silver(headlines, days), run_time)
    loader.load_dimensions()
    loader.load_facts(days, append=True)
    return lake.topic_facts().select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames()).unionByName(loader.warehouse.facts())


def load_checked_headlines(spark: SparkSession, root: str, stop_list_csv: str | None = None) -> DataFrame:
    """The facts of every day, with names, from headlines that the star can use, each counted once.

    Unusable rows go to ``quarantine`` in the loader's folder, their number per day and problem to
    ``problems``, and the number of repeats left out per day to ``repeats``. ``stop_list_csv`` is a
    one-column file with a header that stands in for the stored stop list.
    """
    loader, lake = _loader(spark, root, "checked")
    if stop_list_csv:
        custom = spark.read.option("header", True).schema("stopword string").csv(stop_list_csv)
        loader.stop_words = load_stop_set(custom, "spanish")
    headlines = lake.headlines()
    problem = quality.bronze_problem(headlines)
    unusable = F.coalesce(problem != "long_title", F.lit(False))
    headlines.select("date", "title", "newspaper", problem.alias("problem")).where(unusable) \
        .write.parquet(f"{loader.work_dir}/quarantine")
    (spark.read.parquet(f"{loader.work_dir}/quarantine").groupBy("date", "problem").count()
     .write.parquet(f"{loader.work_dir}/problems"))
    usable = stored(cleaning.dedupe_headlines(headlines.where(~unusable)), "usable-headlines")
    (usable.groupBy("date").agg(F.sum(F.col("copies") - 1).alias("repeats"))
     .write.parquet(f"{loader.work_dir}/repeats"))
    days = sorted(r.date for r in usable.select("date").distinct().collect())
    loader.backfill(usable, days, chunk_days=max(len(days), 1))
    return loader.warehouse.star_with_names(days)


def run_daily_load(spark: SparkSession, root: str, day: str = DEFAULT_DAY, run_time=None,
                   k: int = common.DEFAULT_K) -> DataFrame:
    """One day from bronze headlines to the star; the facts loaded for that day, with names."""
    loader, lake = _loader(spark, root, "daily", k)
    run_time = utc(run_time) if run_time is not None else default_run_time(day)
    report = loader.run_day(lake.headlines(), day, run_time)
    log.info("loaded %s: %d facts, %d rows without a newspaper left out", day, report.facts, report.null_newspaper_rows)
    return loader.warehouse.star_with_names([day])


def rerun_loaded_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The same day loaded twice (07:00 then 09:00): the star ends as one run with the later stamp."""
    loader, lake = _loader(spark, root, "rerun")
    loader.run_day(lake.headlines(), day, utc(f"{day}T07:00:00"))
    loader.run_day(lake.headlines(), day, utc(f"{day}T09:00:00"))
    return loader.warehouse.star_with_names([day])


def resume_backfill_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A backfill stopped half-way through a day's writes and restarted.

    The first attempt loads the first half of the days completely, then stages the next
    day and extends the dimensions but stops before its facts and its completion record.
    The restart loads every unfinished day; the final star equals one uninterrupted run.
    """
    loader, lake = _loader(spark, root, "resume")
    days = _all_days(lake)
    headlines = lake.headlines()
    half = len(days) // 2
    loader.backfill(headlines, days[:half], chunk_days=max(half, 1))
    if half < len(days):
        interrupted = [days[half]]
        silver = loader.bronze_to_silver(headlines.where(F.col("date").isin(interrupted)), interrupted)
        loader.stage(silver)
        loader.load_dimensions()
    loader.backfill(headlines, days, chunk_days=max(len(days), 1))
    return loader.warehouse.star_with_names(facts=_facts_after(loader, lake, days))


def dimension_load_at_scale(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys for every new topic of every day at once, in (first day, topic) order.

    Keys come from a distributed sort and per-partition offsets, never a single-task
    window; the new rows are appended to the dimension in one write.
    """
    lake = Lake(spark, root)
    counts = common.topic_counts(spark, root)
    staged = counts.select("date", "topic").withColumn("creation_date", star.run_time_at("date"))
    new = star.new_dimension_rows(staged, lake.known_topics(), "topic", "id_topic")
    work = new_work_dir(spark, "dim-at-scale")
    lake.known_topics().write.parquet(f"{work}/dim_topics")
    new.write.mode("append").parquet(f"{work}/dim_topics")
    dim = spark.read.parquet(f"{work}/dim_topics")
    return dim.join(lake.known_topics().select("id_topic"), "id_topic", "left_anti")


def new_dimension_names(spark: SparkSession, root: str) -> DataFrame:
    """Per day, staged names the given dimensions lack, before any keys are assigned."""
    lake = Lake(spark, root)
    papers = (lake.headlines().where(F.col("newspaper").isNotNull())
              .select("date", F.col("newspaper").alias("name")).distinct()
              .join(lake.known_newspapers().select(F.col("newspaper").alias("name"))
                    .where(F.col("name").isNotNull()), "name", "left_anti")
              .select("date", F.lit("newspaper").alias("kind"), "name"))
    topics = (common.top_topics(spark, root).select("date", F.col("topic").alias("name")).distinct()
              .join(lake.known_topics().select(F.col("topic").alias("name")), "name", "left_anti")
              .select("date", F.lit("topic").alias("kind"), "name"))
    return papers.unionByName(topics)


# ----- reports over the stored star -----------------------------------------------

def star_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return star.star_report(lake.topic_facts(), lake.known_newspapers(), lake.known_topics())


def topic_trend_series(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    latest = star.latest_loads(lake.topic_facts())
    g = latest.groupBy("id_topic", "date").agg(F.sum("topic_count").alias("total_count"),
                                               F.countDistinct("id_newspaper").alias("newspapers"))
    names = lake.known_topics().select("id_topic", "topic")
    return g.join(names, "id_topic", "left").select("id_topic", "topic", "date", "total_count", "newspapers")


def weekly_topic_ranking(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    lake = Lake(spark, root)
    latest = star.latest_loads(lake.topic_facts()).withColumn("week", F.date_trunc("week", "date").cast("date"))
    g = latest.groupBy("week", "id_topic").agg(F.sum("topic_count").alias("total_count"),
                                               F.countDistinct("date").alias("days"))
    ranked = counting.top_k(g, ["week"], [F.desc("total_count"), F.asc("id_topic")], k)
    names = lake.known_topics().select("id_topic", "topic")
    return ranked.join(names, "id_topic", "left").select("week", "rank", "id_topic", "topic", "total_count", "days")


def newspaper_topic_share(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    latest = star.latest_loads(lake.topic_facts())
    g = latest.groupBy("date", "id_newspaper").agg(F.sum("topic_count").alias("total_count"),
                                                   F.countDistinct("id_topic").alias("topics"))
    day_total = g.groupBy("date").agg(F.sum("total_count").alias("_day"))
    names = lake.known_newspapers().select("id_newspaper", "newspaper")
    return (g.join(day_total, "date").join(names, "id_newspaper", "left")
            .select("date", "id_newspaper", "newspaper", "total_count", "topics",
                    (F.col("total_count") / F.col("_day")).alias("share")))


def fact_rerun_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_rerun_duplicates(Lake(spark, root).topic_facts())


def repair_fact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with each day holding only its latest load; only affected days are rewritten.

    The number of rows removed from each affected day is kept in ``removed_rows`` beside the table.
    """
    lake = Lake(spark, root)
    work = new_work_dir(spark, "repair")
    facts = lake.topic_facts().select(*schemas.FACT_NEWSPAPER_TOPIC.fieldNames())
    loads = facts.groupBy("date", "creation_date").count()
    removed = (loads.groupBy("date").agg((F.sum("count") - F.max_by("count", "creation_date")).alias("removed"))
               .where("removed > 0"))
    removed.write.parquet(f"{work}/removed_rows")
    affected = F.broadcast(spark.read.schema(removed.schema).parquet(f"{work}/removed_rows").select("date"))
    star.latest_loads(facts.join(affected, "date", "left_semi")).write.parquet(f"{work}/repaired")
    return (facts.join(affected, "date", "left_anti")
            .unionByName(spark.read.schema(schemas.FACT_NEWSPAPER_TOPIC).parquet(f"{work}/repaired")))


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return star.integrity_checks(lake.topic_facts(), lake.known_newspapers(), lake.known_topics())


def star_against_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Facts that the headlines don't bear out, or that were never loaded. Logs the dates to load again."""
    expected = common.top_topics(spark, root).where(quality.valid_day(F.col("date")))
    found = stored(star.load_differences(star_report(spark, root), expected.withColumn("date", F.to_date("date"))),
                   "load-differences")
    days = found.where("date is not null").select(F.col("date").cast("string")).distinct().orderBy("date").collect()
    log.warning("%d dates to load again: %s", len(days), ", ".join(r.date for r in days))
    return found
