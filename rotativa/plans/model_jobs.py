"""Topic-model jobs: learned topics, each headline's dominant topic, and counts per topic in the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.operators import star, topic_model
from rotativa.plans import common
from rotativa.schemas import DIM_NEWSPAPERS, LEARNED_TOPIC_FACTS, LEARNED_TOPICS
from rotativa.session import new_work_dir
from rotativa.sources.lake import Lake
from rotativa.sources.partitions import path_exists, read_partitions, replace_partitions


def lda_topic_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading terms of every learned topic, with their weights."""
    silver = topic_model.cleaned_once(common.silver(spark, root))
    return topic_model.topic_terms(topic_model.fit(silver), silver)


def headline_dominant_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each headline row with the learned topic of highest weight."""
    silver = topic_model.cleaned_once(common.silver(spark, root))
    return topic_model.dominant_topics(topic_model.fit(silver), silver)


def lda_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per day, newspaper and dominant learned topic."""
    silver = topic_model.cleaned_once(common.silver(spark, root))
    assigned = topic_model.dominant_topics(topic_model.fit(silver), silver, ("date", "newspaper")).where(F.col("topic").isNotNull())
    return assigned.groupBy("date", "newspaper", "topic").agg(F.count(F.lit(1)).alias("headlines"))


def topic_model_lda(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per newspaper and learned topic over the whole period, with the topic's terms."""
    silver = topic_model.cleaned_once(common.silver(spark, root))
    model = topic_model.fit(silver)
    assigned = topic_model.dominant_topics(model, silver, ("newspaper",)).where(F.col("topic").isNotNull())
    counts = assigned.groupBy("newspaper", "topic").agg(F.count(F.lit(1)).alias("headlines"))
    terms = (topic_model.topic_terms(model, silver).groupBy("topic")
             .agg(F.sort_array(F.collect_list(F.struct("term_rank", "term"))).alias("t"))
             .select("topic", F.transform("t", lambda x: x["term"]).alias("top_terms")))
    return counts.join(F.broadcast(terms), "topic").select("newspaper", "topic", "headlines", "top_terms")


class LearnedTopicStar:
    """A star of learned topics: versions of the topic dimension, newspapers, and headline counts by day.

    Every refit adds a version. A topic that is much like one of the version before keeps its key, so
    counts of days loaded with an older model stay comparable.
    """

    def __init__(self, spark: SparkSession, folder: str, known_newspapers: DataFrame, terms_per_topic: int = 50):
        self.spark, self.folder, self.terms_per_topic = spark, folder, terms_per_topic
        if not path_exists(spark, f"{folder}/newspapers"):
            known_newspapers.select(*DIM_NEWSPAPERS.fieldNames()).write.parquet(f"{folder}/newspapers")

    def newspapers(self) -> DataFrame:
        return self.spark.read.schema(DIM_NEWSPAPERS).parquet(f"{self.folder}/newspapers")

    def topics(self) -> DataFrame:
        """The leading terms of every version's topics; ``name`` joins the first three."""
        return (self.spark.read.schema(LEARNED_TOPICS).parquet(f"{self.folder}/topics")
                if path_exists(self.spark, f"{self.folder}/topics") else self.spark.createDataFrame([], LEARNED_TOPICS))

    def facts(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.folder}/facts", "parquet", LEARNED_TOPIC_FACTS, "date")

    def load(self, silver: DataFrame, k: int = 10, **fit_options) -> int:
        """Learn topics from ``silver``, store them as a new version and replace its days' counts."""
        silver = topic_model.cleaned_once(silver)
        model = topic_model.fit(silver, k=k, **fit_options)
        version = (self.topics().agg(F.max("version")).first()[0] or 0) + 1
        old: dict[int, dict[str, float]] = {}
        for r in self.topics().where(F.col("version") == version - 1).collect():
            old.setdefault(r.id_topic, {})[r.term] = r.weight
        terms = topic_model.topic_terms(model, silver, self.terms_per_topic).collect()  # k times terms_per_topic rows
        new: dict[int, dict[str, float]] = {}
        for r in sorted(terms, key=lambda r: r.term_rank):
            new.setdefault(r.topic, {})[r.term] = r.weight
        keys = topic_model.match_topics(old, new)
        rows = [(version, keys[topic], ", ".join(list(held)[:3]), rank, term, weight)
                for topic, held in new.items() for rank, (term, weight) in enumerate(held.items(), 1)]

        staged = silver.where("newspaper is not null").select("date", "newspaper").distinct().withColumn("creation_date", star.run_time_at("date"))
        added = star.new_dimension_rows(staged, self.newspapers(), "newspaper", "id_newspaper").checkpoint()
        added.write.mode("append").parquet(f"{self.folder}/newspapers")
        papers = self.newspapers().groupBy("newspaper").agg(F.min("id_newspaper").alias("id_newspaper"))
        key = F.create_map(*(F.lit(x) for pair in keys.items() for x in pair)) if keys else F.create_map().cast("map<int,int>")
        facts = (topic_model.dominant_topics(model, silver, ("date", "newspaper")).where("topic is not null").join(papers, "newspaper")
                 .groupBy("date", "id_newspaper", key[F.col("topic")].cast("long").alias("id_topic"))
                 .agg(F.count(F.lit(1)).alias("headlines")).withColumn("version", F.lit(version)))
        days = [r.date for r in silver.select("date").distinct().collect()]
        replace_partitions(facts.checkpoint(), f"{self.folder}/facts", "parquet", "date", days, LEARNED_TOPIC_FACTS)
        self.spark.createDataFrame(rows, LEARNED_TOPICS).write.mode("append").parquet(f"{self.folder}/topics")
        return version


def load_learned_topics(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per day, newspaper and learned topic, as stored in a star of their own."""
    topics = LearnedTopicStar(spark, new_work_dir(spark, "learned-topics"), Lake(spark, root).known_newspapers())
    topics.load(common.silver(spark, root))
    names = topics.topics().select("version", "id_topic", F.col("name").alias("topic")).distinct()
    return (topics.facts().join(names, ["version", "id_topic"]).join(topics.newspapers().select("id_newspaper", "newspaper"), "id_newspaper")
            .select("date", "newspaper", "id_newspaper", "topic", "id_topic", "headlines", "version"))
