"""Readable labels for topics: the spelling in which each is published most."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rotativa.functions import text
from rotativa.plans import common, star_jobs
from rotativa.sources.lake import Lake
from rotativa.sources.scratch import stored


def topic_spellings(headlines: DataFrame, stop_words: list[str]) -> DataFrame:
    """(topic, written, times): how titles write every kept word and word pair, counted over all titles.

    A pair is written as the title's text from its first word to its second, stop words between them included.
    """
    # spaces stay where they are when a title is stripped, so its words and its text split into equally many pieces
    pieces = headlines.select(F.split("title", " ", -1).alias("pieces"),
                              F.split(F.lower(text.strip_characters("title")), " ", -1).alias("tokens"))
    words = pieces.withColumn("words", F.transform("tokens", lambda token, at: F.struct(token.alias("token"), at.alias("at"))))
    kept = words.withColumn("kept", F.filter("words", lambda w: (w.token != "") & ~w.token.isin(stop_words)))

    def spelling(topic, first, last):
        written = F.array_join(F.slice("pieces", first + 1, last - first + 1), " ")
        return F.struct(topic.alias("topic"), written.alias("written"))

    following = F.slice("kept", 2, F.greatest(F.size("kept") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("kept", 1, F.size(following)), following,
                       lambda a, b: spelling(F.concat(a.token, F.lit(" "), b.token), a["at"], b["at"]))
    found = F.concat(F.transform("kept", lambda w: spelling(w.token, w["at"], w["at"])), pairs)
    return (kept.select(F.explode_outer(found).alias("found")).select("found.*").where("topic is not null")
            .groupBy("topic", "written").agg(F.count(F.lit(1)).alias("times")))


@F.pandas_udf(StringType())
def _composed(written: pd.Series) -> pd.Series:
    """Letters with separate accents as single characters (NFC), which no built-in function does."""
    return written.map(lambda w: unicodedata.normalize("NFC", w))


def label_topics(topics: DataFrame, spellings: DataFrame) -> DataFrame:
    """(id_topic, topic, label, spellings) for every row of ``topics``.

    Spellings are compared without surrounding punctuation and with single spaces; case matters. Of equally
    frequent ones the smallest is the label. Topics that no title has get a null label and 0.
    """
    known = spellings.join(topics.select("topic").distinct(), "topic", "left_semi")
    bare = F.regexp_replace(_composed("written"), r"^[^\p{L}\p{Nd}]++|[^\p{L}\p{Nd}]++$", "")
    counted = (known.select("topic", F.regexp_replace(bare, r"(?U)\s+", " ").alias("spelling"), "times")
               .groupBy("topic", "spelling").agg(F.sum("times").alias("times")))
    labels = counted.groupBy("topic").agg(F.min_by("spelling", F.struct(-F.col("times"), F.col("spelling"))).alias("label"),
                                          F.count(F.lit(1)).alias("spellings"))
    return topics.join(labels, "topic", "left").select("id_topic", "topic", "label", F.coalesce("spellings", F.lit(0)).alias("spellings"))


def label_topic_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The topic dimension after loading every day, with the usual published spelling of each topic."""
    lake = Lake(spark, root)
    topics = stored(star_jobs.load_dim_topics(spark, root), "topics")
    return label_topics(topics, topic_spellings(lake.headlines(), common.stop_words_of(lake)))
