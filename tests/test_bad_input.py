"""Malformed payloads, out-of-range references and missing jars; all payloads are made up for the tests."""

from pyspark.sql import functions as F

from rotativa.functions.markup import decode_entities
from rotativa.plans import reference_sql

GOOD = "<rss><channel><item><title>Hola</title></item></channel></rss>"


def test_references_to_no_character_stay_as_written(spark):
    texts = ["&#9999999; a", "&#xD800; b", "&#00000233;&#xE9;", "&iquest;Por qu&eacute;?", "&#0;"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities(F.col("t")).alias("d"))
    assert [r.d for r in rows.collect()] == ["&#9999999; a", "&#xD800; b", "éé", "¿Por qué?", "&#0;"]


def test_no_reference_sql_without_the_stop_list(monkeypatch, tmp_path):
    reference_sql.builtin_stop_words.cache_clear()
    monkeypatch.setattr("glob.glob", lambda *a, **k: [])
    assert reference_sql.all_sql() == {}
