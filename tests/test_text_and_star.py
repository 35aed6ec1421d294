"""Edge cases of the text steps and a two-day star load built from small invented rows."""

import datetime as dt

from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from rotativa.functions import text
from rotativa.operators import cleaning
from rotativa.operators.stopwords import builtin_stop_words
from rotativa.plans.daily import DailyLoader


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("r")).first().r


def test_cleaning_deletes_characters_and_keeps_spaces(spark):
    assert _one(spark, "1.500", text.clean_title) == "1500"
    for s in ["a-b", "a\tb", "a\nb"]:
        assert _one(spark, s, text.clean_title) == "ab"
    assert _one(spark, "— Pingüino  hoy ", text.clean_title) == " pingino hoy "
    assert _one(spark, "Ávila", text.clean_title) == "ávila"
    assert _one(spark, None, text.clean_title) is None
    once = _one(spark, "¡Reforma: 1.500 millones!", text.clean_title)
    assert _one(spark, once, text.clean_title) == once


def test_tokenize_matches_spark_ml_tokenizer(spark):
    values = ["", " ", " a", "a b ", " a b  ", "a b", "x"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    ours = df.select("t", text.tokenize("t").alias("ours"))
    theirs = Tokenizer(inputCol="t", outputCol="ml").transform(ours)
    for r in theirs.collect():
        assert r.ours == r.ml, r.t
    assert _one(spark, None, text.tokenize) == []


def test_stopwords_and_bigrams_match_spark_ml(spark):
    words = builtin_stop_words() + ["más", "por qué"]
    rows = [(["MÁS", "mas", "la", "casa", "", "azul", "de", "mar"],), ([],), (["uno"],)]
    df = spark.createDataFrame(rows, "tokens array<string>")
    ours = df.select("tokens", text.remove_stopwords("tokens", text.stop_set(words)).alias("ours"))
    ml = StopWordsRemover(inputCol="tokens", outputCol="ml", stopWords=words).transform(ours)
    ml = NGram(n=2, inputCol="ml", outputCol="ml_bigrams").transform(
        ml.withColumn("our_bigrams", text.bigrams("ours")))
    for r in ml.collect():
        assert r.ours == r.ml
        assert r.our_bigrams == r.ml_bigrams
    first = ml.first()
    assert first.ours == ["mas", "casa", "", "azul", "mar"]
    assert first.our_bigrams == ["mas casa", "casa ", " azul", "azul mar"]


# Invented headlines for two days; values worked out by hand.
DAY1, DAY2 = "2024-01-01", "2024-01-02"
ROWS = [
    (DAY1, "El Gobierno aprueba la reforma", "alfa"),
    (DAY1, "El Gobierno aprueba la reforma", "alfa"),
    (DAY1, "¡Reforma: 1.500 millones!", "beta"),
    (DAY1, "— Pingüino  hoy ", "beta"),
    (DAY1, "De la", "gamma"),
    (DAY2, "Reforma, reforma", "Zeta"),
    (DAY2, "Ávila", "alfa"),
]


def test_two_day_load_gives_dense_keys_and_facts(spark, tmp_dir):
    headlines = spark.createDataFrame(ROWS, "date string, title string, newspaper string")
    stop = text.stop_set(builtin_stop_words() + ["millones", "hoy", "por qué"])
    loader = DailyLoader(spark, tmp_dir, stop, k=200)
    loader.warehouse.seed()
    loader.run_day(headlines, DAY1)
    loader.run_day(headlines, DAY2)
    papers = {r.newspaper: r.id_newspaper for r in loader.warehouse.dim_newspapers().collect()}
    assert papers == {"alfa": 1, "beta": 2, "gamma": 3, "Zeta": 4}
    topics = {r.topic: r.id_topic for r in loader.warehouse.dim_topics().collect()}
    assert topics == {"": 1, " pingino": 2, "1500": 3, "aprueba": 4, "aprueba reforma": 5,
                      "gobierno": 6, "gobierno aprueba": 7, "pingino": 8, "reforma": 9,
                      "reforma 1500": 10, "reforma reforma": 11, "ávila": 12}
    facts = {(str(r.date), r.newspaper, r.topic): r.topic_count
             for r in loader.warehouse.star_with_names().collect()}
    assert len(facts) == 14
    assert facts[(DAY1, "alfa", "reforma")] == 2
    assert facts[(DAY1, "beta", "")] == 1
    assert facts[(DAY2, "Zeta", "reforma")] == 2
    assert facts[(DAY2, "alfa", "ávila")] == 1


def test_rerun_replaces_day_and_empty_rerun_clears_it(spark, tmp_dir):
    headlines = spark.createDataFrame(ROWS, "date string, title string, newspaper string")
    loader = DailyLoader(spark, tmp_dir, text.stop_set(builtin_stop_words()), k=200)
    loader.warehouse.seed()
    loader.run_day(headlines, DAY1, dt.datetime(2024, 1, 1, 7, tzinfo=dt.timezone.utc))
    n_dims = loader.warehouse.dim_topics().count()
    loader.run_day(headlines, DAY1, dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc))
    facts = loader.warehouse.facts().collect()
    assert {r.creation_date.hour for r in facts} == {9}
    assert loader.warehouse.dim_topics().count() == n_dims
    loader.run_day(headlines.where("false"), DAY1)
    assert loader.warehouse.facts().count() == 0


def test_null_title_gives_empty_arrays(spark):
    df = spark.createDataFrame([(DAY1, None, "alfa")], "date string, title string, newspaper string")
    r = cleaning.bronze_to_silver(df, ["de"]).first()
    assert r.title_clean is None and r.tokens == [] and r.tokens_clean == [] and r.bigrams == []


def test_counting_plan_evaluates_cleaning_once(spark):
    from rotativa.operators import counting

    df = spark.createDataFrame(ROWS, "date string, title string, newspaper string")
    plan = counting.topic_counts(cleaning.bronze_to_silver(df, ["de"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(lower(regexp_replace") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
