"""Token, bigram and topic counts per day and newspaper, and the ranked views over them.

Counting explodes the term arrays and groups once on (date, newspaper, term); Spark
combines partial counts before the shuffle, so a newspaper or word that holds a large
share of the rows adds map-side work, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotativa.sources.scratch import stored


def _explode_terms(df: DataFrame, array: Column, name: str, keys: list[str]) -> DataFrame:
    # explode_outer keeps the optimizer from inferring a size(...) > 0 filter on the
    # array, which would be pushed below the projection and re-run the whole cleaning
    # expression; empty arrays give one null term that is dropped right after.
    return (df.select(*keys, F.explode_outer(array).alias(name))
            .where(F.col(name).isNotNull()))


def term_counts(df: DataFrame, array: Column, name: str,
                keys: tuple[str, ...] = ("date", "newspaper"), count_name: str = "count") -> DataFrame:
    keys = list(keys)
    terms = _explode_terms(df.where(F.col("newspaper").isNotNull()) if "newspaper" in keys else df,
                           array, name, keys)
    return terms.groupBy(*keys, name).agg(F.count(F.lit(1)).alias(count_name))


def token_counts(silver: DataFrame) -> DataFrame:
    """(date, newspaper, token, count) over every kept token, repeats counted."""
    return term_counts(silver, F.col("tokens_clean"), "token")


def bigram_counts(silver: DataFrame) -> DataFrame:
    """(date, newspaper, bigram, count) over every bigram, repeats counted."""
    return term_counts(silver, F.col("bigrams"), "bigram")


def topic_counts(silver: DataFrame, keys: tuple[str, ...] = ("date", "newspaper")) -> DataFrame:
    """Tokens and bigrams counted together in one pass, topic column plus ``is_bigram``.

    One explode over the concatenated arrays replaces two scans, two shuffles and a union;
    the result is the same because only bigrams contain a space.
    """
    counts = term_counts(silver, F.concat("tokens_clean", "bigrams"), "topic", keys, "topic_count")
    return counts.withColumn("is_bigram", F.col("topic").contains(" "))


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int,
          rank_name: str = "rank", ties: bool = False) -> DataFrame:
    """The first ``k`` rows of each partition in a total order, with their 1-based rank.

    With ``ties`` the order need not be total, and all rows equal to the last one are kept.

    A ``row_number() <= k`` filter becomes a group limit that keeps at most ``k`` rows per
    partition key in every task before the shuffle, so the window never sees more than
    ``k`` rows per key from each task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_name, (F.rank() if ties else F.row_number()).over(w))
            .where(F.col(rank_name) <= k))


def top_topics_per_day(counts: DataFrame, k: int = 200) -> DataFrame:
    """Per date, the k largest (newspaper, topic) counts: count desc, newspaper, topic."""
    ranked = top_k(counts, ["date"],
                   [F.desc("topic_count"), F.asc("newspaper"), F.asc("topic")], k)
    return ranked.select("date", "rank", "newspaper", "topic", "topic_count")


def top_topics_of_stored(silver: DataFrame, k: int = 200) -> DataFrame:
    """``top_topics_per_day`` of all topics of ``silver``, a table that is cheap to read twice.

    A word pair occurs no more often than either of its words. So words are counted first, and then only
    the pairs of words that are as frequent as the day's last place among words; few counts travel.
    """
    words = top_k(term_counts(silver, F.col("tokens_clean"), "topic", count_name="topic_count"), ["date"],
                  [F.desc("topic_count")], k, "place", ties=True)
    words = stored(words, "frequent-words")
    pairs = _explode_terms(silver.where(F.col("newspaper").isNotNull()), F.col("bigrams"), "topic", ["date", "newspaper"])
    for place in (1, -1):
        word = words.select("date", "newspaper", F.col("topic").alias("word"))
        pairs = pairs.withColumn("word", F.substring_index("topic", " ", place)).join(word, ["date", "newspaper", "word"], "left_semi")
    counts = pairs.groupBy("date", "newspaper", "topic").agg(F.count(F.lit(1)).alias("topic_count"))
    return top_topics_per_day(words.drop("place").unionByName(counts), k)


def approx_top_topics_per_day(silver: DataFrame, k: int = 200, slices: int = 8, tracked: int = 1 << 14) -> DataFrame:
    """Per date, about the k largest (newspaper, topic) counts, from sketches instead of a count of every pair.

    The pairs of a date are dealt out to ``slices`` by their hash, and each slice keeps a sketch of its
    frequent pairs. A count is never too low, and too high by at most 1.75 / ``tracked`` of the slice's
    occurrences. A slice with no more than ``tracked`` pairs is exact. What travels between tasks
    grows with the sketches' size, not with the number of pairs.
    """
    named = silver.where(F.col("newspaper").isNotNull())
    terms = _explode_terms(named, F.concat("tokens_clean", "bigrams"), "topic", ["date", "newspaper"])
    pair = F.concat(F.length("newspaper"), F.lit(":"), "newspaper", "topic")  # the length tells where the topic starts
    sketches = (terms.select("date", pair.alias("pair")).groupBy("date", F.pmod(F.xxhash64("pair"), F.lit(slices)).alias("slice"))
                .agg(F.expr(f"approx_top_k(pair, {tracked}, {tracked})").alias("found")))
    size = F.substring_index("found.item", ":", 1)
    start = F.length(size) + 2
    counts = sketches.select("date", F.explode("found").alias("found")).select(
        "date", F.substring("found.item", start, size.cast("int")).alias("newspaper"),
        F.substring("found.item", start + size.cast("int"), F.length("found.item")).alias("topic"),
        F.col("found.count").alias("topic_count"))
    return top_topics_per_day(counts, k).drop("rank")


def top_topics_per_newspaper_day(counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(counts, ["date", "newspaper"], [F.desc("topic_count"), F.asc("topic")], k)
    return ranked.select("date", "newspaper", "rank", "topic", "topic_count")


def order_by_count(counts: DataFrame) -> DataFrame:
    """Every count of ``topic_counts`` with its position within (date, kind); nothing is cut.

    Positions come from one distributed sort over all rows: each row's global index minus
    the index of the first row of its (date, kind), so no day is ever sorted in one task.
    """
    from rotativa.operators.keys import global_index

    terms = counts.select("date", F.when(F.col("is_bigram"), "bigram").otherwise("token").alias("kind"), "newspaper",
                          F.col("topic").alias("term"), F.col("topic_count").alias("count"))
    indexed = global_index(terms, [F.asc("date"), F.asc("kind"), F.desc("count"),
                                              F.asc("newspaper"), F.asc("term")], "_i")
    firsts = indexed.groupBy("date", "kind").agg(F.min("_i").alias("_first"))
    return (indexed.join(F.broadcast(firsts), ["date", "kind"])  # two rows a day; the counts stay where they are
            .select("date", "kind", (F.col("_i") - F.col("_first") + 1).alias("position"),
                    "newspaper", "term", "count"))
