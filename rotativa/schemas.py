"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema avoids inference passes and keeps an empty day readable
(an empty folder yields an empty DataFrame with the right columns instead of an error).
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
D = T.DateType()
STR_ARRAY = T.ArrayType(T.StringType(), containsNull=True)


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Stored inputs.
HEADLINES = _struct(("date", S), ("title", S), ("newspaper", S))
FEED_PAYLOADS = _struct(
    ("payload_id", L), ("feed_key", S), ("fetch_date", D), ("fetched_at", TS),
    ("ingested_at", TS), ("payload", S),
)
FEED_ALIASES = _struct(("feed_key", S), ("newspaper", S))
STOP_WORDS = _struct(("stopword", S))
KNOWN_NEWSPAPERS = _struct(("id_newspaper", L), ("newspaper", S), ("creation_date", TS))
KNOWN_TOPICS = _struct(("id_topic", L), ("topic", S), ("creation_date", TS))
TOPIC_FACTS = _struct(
    ("date", D), ("id_newspaper", L), ("id_topic", L), ("topic_count", L), ("creation_date", TS),
)
ARTICLE_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))

# Lake layers.
BRONZE = HEADLINES
SILVER = _struct(
    ("date", S), ("title", S), ("newspaper", S), ("title_clean", S),
    ("tokens", STR_ARRAY), ("tokens_clean", STR_ARRAY), ("bigrams", STR_ARRAY),
)

# Staging tables, one set per loaded day (the day column lets one plan stage many days).
STAGING_DIM_NEWSPAPERS = _struct(("date", S), ("newspaper", S), ("creation_date", TS))
STAGING_DIM_TOPICS = _struct(("date", S), ("topic", S), ("creation_date", TS))
STAGING_FACT_TOPICS_COUNT = _struct(
    ("date", S), ("newspaper", S), ("topic", S), ("topic_count", L), ("creation_date", TS),
)

# Star schema.
DIM_NEWSPAPERS = KNOWN_NEWSPAPERS
DIM_TOPICS = KNOWN_TOPICS
FACT_NEWSPAPER_TOPIC = TOPIC_FACTS

# Star of learned topics: one row per leading term of a version's topic, and headlines per day.
I = T.IntegerType()
LEARNED_TOPICS = _struct(("version", I), ("id_topic", L), ("name", S), ("term_rank", I), ("term", S), ("weight", T.DoubleType()))
LEARNED_TOPIC_FACTS = _struct(("date", S), ("id_newspaper", L), ("id_topic", L), ("headlines", L), ("version", I))

INPUT_TABLES = {
    "headlines": HEADLINES,
    "feed_payloads": FEED_PAYLOADS,
    "feed_aliases": FEED_ALIASES,
    "stop_words": STOP_WORDS,
    "known_newspapers": KNOWN_NEWSPAPERS,
    "known_topics": KNOWN_TOPICS,
    "topic_facts": TOPIC_FACTS,
    "article_pages": ARTICLE_PAGES,
}
