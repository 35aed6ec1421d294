"""Jobs over the bronze headlines: cleaning steps, counts, rankings and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotativa.functions import text
from rotativa.operators import bursts, cleaning, counting, phrases, quality
from rotativa.operators.stopwords import load_stop_set
from rotativa.operators.stopwords import merged_stop_list as merge_stop_lists
from rotativa.plans import common
from rotativa.sources.lake import Lake
from rotativa.sources.scratch import stored


# ----- cleaning steps -------------------------------------------------------------

def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each headline with its normalised title (letters, digits, spaces; lower case)."""
    h = Lake(spark, root).headlines()
    return h.select("date", "newspaper", "title", text.clean_title("title").alias("title_clean"))


def tokenize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each headline's tokens, split like Spark ML's Tokenizer, and their number."""
    h = Lake(spark, root).headlines()
    t = h.select("date", "newspaper", "title", text.clean_title("title").alias("title_clean"))
    t = t.withColumn("tokens", text.tokenize("title_clean"))
    return t.select("date", "newspaper", "title", "tokens", F.size("tokens").alias("n_tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Each headline's tokens without stop words, order and repeats kept."""
    s = common.silver(spark, root)
    return s.select("date", "newspaper", "title", "tokens_clean")


def title_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Each headline's adjacent kept-token pairs."""
    s = common.silver(spark, root)
    return s.select("date", "newspaper", "title", "bigrams")


def merged_stop_list(spark: SparkSession, root: str) -> DataFrame:
    """The custom stop list merged with Spark's Spanish list, exact strings, no repeats."""
    return merge_stop_lists(spark, Lake(spark, root).stop_words(), "spanish")


def dedupe_headlines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (date, newspaper, title) with the number of copies."""
    return cleaning.dedupe_headlines(Lake(spark, root).headlines())


# ----- counts and rankings --------------------------------------------------------

def token_counts(spark: SparkSession, root: str) -> DataFrame:
    return counting.token_counts(common.silver(spark, root))


def bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return counting.bigram_counts(common.silver(spark, root))


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return common.topic_counts(spark, root)


def top_topics_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The day's 200 most frequent (newspaper, topic) pairs, tokens and bigrams together."""
    return common.top_topics(spark, root, common.DEFAULT_K)


def top_topics_per_newspaper_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return counting.top_topics_per_newspaper_day(common.topic_counts(spark, root), k)


def order_by_count(spark: SparkSession, root: str) -> DataFrame:
    return counting.order_by_count(common.topic_counts(spark, root))


def topic_headline_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per (date, newspaper, topic): headline rows mentioning it, and its occurrences.

    Each headline's terms are sorted, so that the first of equal ones stands for the headline and no row has to be
    told from others: one count by topic does for both figures.
    """
    s = common.silver(spark, root).where(F.col("newspaper").isNotNull())
    rows = s.select("date", "newspaper", F.sort_array(F.concat("tokens_clean", "bigrams")).alias("terms"))
    terms = rows.select("date", "newspaper", "terms", F.posexplode_outer("terms").alias("at", "topic")).where(F.col("topic").isNotNull())
    terms = terms.withColumn("first", ~F.col("topic").eqNullSafe(F.get("terms", F.col("at") - 1)))
    return (terms.groupBy("date", "newspaper", "topic")
            .agg(F.count_if("first").alias("headlines"), F.count(F.lit(1)).alias("occurrences")))


def newspaper_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    s = common.silver(spark, root)
    unusable = F.col("title").isNull() | (F.size(F.filter("tokens_clean", lambda x: x != "")) == 0)
    return s.groupBy("date", "newspaper").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("title").alias("distinct_titles"),
        F.sum(unusable.cast("long")).alias("empty_titles"),
        F.sum(F.size("tokens_clean")).cast("long").alias("kept_tokens"),
        F.sum(F.size("bigrams")).cast("long").alias("bigrams"),
    )


def cross_newspaper_topics(spark: SparkSession, root: str, min_newspapers: int = 3) -> DataFrame:
    """Topics used by at least three newspapers on one day, with the leading newspaper."""
    c = common.topic_counts(spark, root)
    c = c.where((F.col("topic") != "") & ~F.col("topic").startswith(" ") & ~F.col("topic").endswith(" "))
    g = c.groupBy("date", "topic").agg(
        F.count(F.lit(1)).alias("newspapers"),
        F.sum("topic_count").alias("total_count"),
        F.min_by("newspaper", F.struct(-F.col("topic_count"), F.col("newspaper"))).alias("top_newspaper"),
    )
    return g.where(F.col("newspapers") >= min_newspapers)


def shared_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned titles printed by two or more newspapers on the same day."""
    h = Lake(spark, root).headlines()
    t = h.select("date", "newspaper", text.clean_title("title").alias("title_clean"))
    t = t.where(F.col("title_clean").isNotNull() & text.has_letter_or_digit("title_clean"))
    g = t.groupBy("date", "title_clean").agg(
        F.countDistinct("newspaper").alias("newspapers"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("newspapers") >= 2)


def rising_topics(spark: SparkSession, root: str, k: int = 20, min_count: int = 5) -> DataFrame:
    """Per day, the topics whose count grew most against the previous calendar day."""
    c = stored(common.topic_counts(spark, root).groupBy("date", "topic").agg(F.sum("topic_count").alias("c")),
               "daily-topics")
    before = c.select(F.date_format(F.date_add(F.to_date("date"), 1), "yyyy-MM-dd").alias("date"),
                      "topic", F.col("c").alias("c_before"))
    first_day = Lake(spark, root).headlines().agg(F.min("date")).scalar()
    cand = c.where((F.col("c") >= min_count) & (F.col("date") > first_day))
    joined = cand.join(before, ["date", "topic"], "left").fillna(0, ["c_before"])
    joined = joined.withColumn("growth", (F.col("c") + 1) / (F.col("c_before") + 1))
    ranked = counting.top_k(joined, ["date"], [F.desc("growth"), F.desc("c"), F.asc("topic")], k)
    return ranked.select("date", "rank", "topic", F.col("c").alias("count_today"),
                         F.col("c_before").cast("long").alias("count_before"), "growth")


def topic_first_seen(spark: SparkSession, root: str) -> DataFrame:
    c = common.topic_counts(spark, root)
    per_day = c.groupBy("topic", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("topic_count").alias("t"))
    return per_day.groupBy("topic").agg(
        F.min("date").alias("first_date"),
        F.min_by("n", "date").alias("first_newspapers"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("t").alias("total_count"),
    )


def distinctive_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per newspaper, the 20 tokens with the highest tf-idf against all other newspapers."""
    tc = counting.token_counts(common.silver(spark, root)).where(F.col("token") != "")
    tf = stored(tc.groupBy("newspaper", "token").agg(F.sum("count").alias("tf")), "newspaper-tokens")
    n_docs = tf.select(F.countDistinct("newspaper")).scalar()
    df_ = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df_, "token").withColumn(
        "score", F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1)))
    ranked = counting.top_k(scored, ["newspaper"], [F.desc("score"), F.asc("token")], k)
    return ranked.select("newspaper", "rank", "token", "tf", "df", "score")


def newspaper_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    s = common.silver(spark, root).where(F.col("newspaper").isNotNull())
    sizes = s.groupBy("newspaper").agg(
        F.sum(F.size("tokens_clean")).cast("long").alias("tokens"),
        F.countDistinct("date").alias("days"))
    words = (s.select("newspaper", F.explode_outer("tokens_clean").alias("token"))
             .where(F.coalesce(F.col("token"), F.lit("")) != "")
             .groupBy("newspaper").agg(F.countDistinct("token").alias("distinct_tokens")))
    out = sizes.join(words, "newspaper", "left").fillna(0, ["distinct_tokens"])
    return out.select(
        "newspaper", "tokens", "distinct_tokens",
        F.when(F.col("tokens") > 0, F.col("distinct_tokens") / F.col("tokens")).alias("ratio"),
        "days")


def topic_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's runs of consecutive calendar days in the daily top 200."""
    top = common.top_topics(spark, root).where(quality.valid_day(F.col("date")))
    days = top.select("topic", F.to_date("date").alias("day")).distinct()
    # within a run, the day and the topic's number of days so far grow together
    place = F.row_number().over(Window.partitionBy("topic").orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", place)).groupBy("topic", "run")
            .agg(F.min("day").cast("string").alias("start_date"), F.max("day").cast("string").alias("end_date"),
                 F.count(F.lit(1)).alias("days")).drop("run"))


def topic_source_titles(spark: SparkSession, root: str) -> DataFrame:
    """The titles behind each of the day's top counts, with their rows and the topic's occurrences."""
    top = (common.top_topics(spark, root).groupBy("date", "newspaper").agg(F.collect_list("topic").alias("top")))
    # at most k topics a day are sent to the headlines, and only the topics found there travel with the titles
    rows = (common.silver(spark, root).select("date", "newspaper", "title", F.concat("tokens_clean", "bigrams").alias("terms"))
            .join(F.broadcast(top), ["date", "newspaper"]))
    found = rows.select("date", "newspaper", "title", "terms", F.explode(F.array_intersect("terms", "top")).alias("topic"))
    times = F.size(F.filter("terms", lambda term: term == F.col("topic")))
    return (found.select("date", "newspaper", "topic", "title", times.alias("times"))
            .groupBy("date", "newspaper", "topic", "title")
            .agg(F.count(F.lit(1)).alias("headlines"), F.sum("times").alias("occurrences")))


def topics_reported_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of the day's top words that share headlines, with how much more often than by chance."""
    top = (common.top_topics(spark, root).where((F.col("topic") != "") & ~F.col("topic").contains(" "))
           .groupBy("date").agg(F.collect_set("topic").alias("top")))
    # at most k topics a day are sent to the headlines
    topics = F.array_sort(F.array_intersect("tokens_clean", "top")).alias("topics")
    headlines = (common.silver(spark, root).where("title_clean is not null").join(F.broadcast(top), "date", "left")
                 .select("date", "title_clean", topics).distinct())
    headlines = stored(headlines.select("date", "topics"), "headline-topics")
    held = headlines.where(F.size("topics") > 0)
    # at most k topics a day bound the pairs of a headline
    pairs = (held.select("date", F.posexplode("topics").alias("at", "topic_a"), "topics")
             .select("date", "topic_a", F.explode(F.expr("slice(topics, at + 2, size(topics))")).alias("topic_b"))
             .groupBy("date", "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("together")))
    single = held.select("date", F.explode("topics").alias("topic")).groupBy("date", "topic").agg(F.count(F.lit(1)).alias("n"))
    daily = headlines.groupBy("date").agg(F.count(F.lit(1)).alias("all"))
    return (pairs.join(single.select("date", F.col("topic").alias("topic_a"), F.col("n").alias("headlines_a")), ["date", "topic_a"])
            .join(single.select("date", F.col("topic").alias("topic_b"), F.col("n").alias("headlines_b")), ["date", "topic_b"])
            .join(F.broadcast(daily), "date")
            .select("date", "topic_a", "topic_b", "together", "headlines_a", "headlines_b",
                    (F.col("together") * F.col("all") / (F.col("headlines_a") * F.col("headlines_b"))).alias("lift")))


def staged_newspapers(spark: SparkSession, root: str) -> DataFrame:
    """Each day's newspapers, as staged for the newspaper dimension, and whether they got facts."""
    h = Lake(spark, root).headlines()
    days = h.where(F.col("newspaper").isNotNull()).select("date", "newspaper").distinct()
    with_facts = (common.top_topics(spark, root).select("date", "newspaper").distinct()
                  .withColumn("has_facts", F.lit(True)))
    return (days.join(with_facts, ["date", "newspaper"], "left")
            .select("date", "newspaper", F.coalesce("has_facts", F.lit(False)).alias("has_facts")))


def known_topic_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    staged = common.top_topics(spark, root).select("date", "topic").distinct()
    known = lake.known_topics().select("topic").distinct().withColumn("known", F.lit(1))
    flagged = staged.join(known, "topic", "left")
    return flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count("known").alias("known"),
    ).withColumn("new", F.col("staged") - F.col("known"))


def topic_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which far more headlines than usual hold a topic."""
    silver = common.silver(spark, root).where(quality.valid_day(F.col("date")))
    days = [tuple(r) for r in silver.groupBy("date").count().orderBy("date").collect()]
    topics = silver.select("date", F.explode_outer(F.array_distinct(F.concat("tokens_clean", "bigrams"))).alias("topic"))
    mentions = topics.where("topic is not null").groupBy("topic", "date").agg(F.count(F.lit(1)).alias("held"))
    return bursts.topic_bursts(mentions, days)


def approx_top_topics(spark: SparkSession, root: str) -> DataFrame:
    """About the 200 most frequent (newspaper, topic) pairs of each day, without counting every pair."""
    return counting.approx_top_topics_per_day(common.silver(spark, root))


def frequent_phrases(spark: SparkSession, root: str, least: int = 5) -> DataFrame:
    """Recurring names and expressions of two or more words, with the newspapers and days that had them."""
    return phrases.frequent_phrases(common.silver(spark, root), least)


def newspaper_agenda_overlap(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How far each day's top topics of every two newspapers overlap."""
    return phrases.agenda_overlap(common.topic_counts(spark, root), k)


def stop_list_effect(spark: SparkSession, root: str) -> DataFrame:
    """The daily top counts that the custom stop list adds or removes, with the counts under both lists."""
    lake = Lake(spark, root)
    key = ["date", "newspaper", "topic"]
    headlines = cleaning.bronze_to_silver(lake.headlines().where("newspaper is not null"), common.stop_words_of(lake))
    plain = text.remove_stopwords("tokens", load_stop_set(None, "spanish"))
    headlines = (headlines.select("date", "newspaper", F.concat("tokens_clean", "bigrams").alias("with"), plain.alias("plain"))
                 .withColumn("without", F.concat("plain", text.bigrams("plain"))))

    def marked(terms: str, usual: bool) -> Column:
        return F.transform(terms, lambda term: F.struct(term.alias("topic"), F.lit(usual).alias("usual")))

    terms = headlines.select("date", "newspaper", F.explode_outer(F.concat(marked("with", True), marked("without", False))).alias("term"))
    counts = stored(terms.select("date", "newspaper", "term.*").where("topic is not null").groupBy(*key).agg(
        F.count_if("usual").alias("count_with"), F.count_if(~F.col("usual")).alias("count_without")), "topics-of-both-lists")

    def top(name: str) -> DataFrame:
        order = [F.desc(name), F.asc("newspaper"), F.asc("topic")]
        found = counting.top_k(counts.where(F.col(name) > 0), ["date"], order, common.DEFAULT_K)
        return stored(found.select(*key, "count_with", "count_without"), f"top-{name}")

    usual, plain = top("count_with"), top("count_without")
    return (plain.join(usual, key, "left_anti").withColumn("change", F.lit("removed"))
            .unionByName(usual.join(plain, key, "left_anti").withColumn("change", F.lit("added")))
            .select(*key, "change", "count_with", "count_without"))


def approx_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate p50/p90/p99/p99.9 of the (newspaper, topic) counts, exact n and max."""
    c = common.topic_counts(spark, root)
    q = F.percentile_approx("topic_count", [0.5, 0.9, 0.99, 0.999], accuracy)
    g = c.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("topic_count").alias("max"))
    return g.select("date", "n", *[F.col("q")[i].alias(name) for i, name in
                                   enumerate(["p50", "p90", "p99", "p999"])], "max")


def approx_distinct_terms(spark: SparkSession, root: str, size_bits: int = 12) -> DataFrame:
    """Per (date, newspaper), sketch-estimated numbers of distinct tokens and bigrams.

    HyperLogLog sketches are merged map-side, so no term-level shuffle is needed.
    """
    s = common.silver(spark, root).where(F.col("newspaper").isNotNull())
    terms = (s.select("date", "newspaper", F.explode_outer(F.concat("tokens_clean", "bigrams")).alias("t"))
             .where(F.col("t").isNotNull()))
    is_bigram = F.col("t").contains(" ")

    def distinct(kept: Column) -> Column:
        # a sketch skips the empty string, so every term gets a letter in front
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(kept, F.concat(F.lit("t"), "t")), size_bits))

    return terms.groupBy("date", "newspaper").agg(
        F.coalesce(distinct(~is_bigram), F.lit(0)).cast("long").alias("distinct_tokens"),
        F.coalesce(distinct(is_bigram), F.lit(0)).cast("long").alias("distinct_bigrams"),
    )


# ----- similarity -----------------------------------------------------------------

def story_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each day's headlines grouped into stories linked by shared word pairs."""
    from rotativa.operators import similarity

    return similarity.story_clusters(common.silver(spark, root))


def near_duplicate_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Same-day headline pairs whose word sets are at least 80% alike (Jaccard)."""
    from rotativa.operators import similarity

    return similarity.near_duplicates(common.silver(spark, root))
