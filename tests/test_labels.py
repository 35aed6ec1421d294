"""Labels of topics from a few invented titles."""

from rotativa.plans.label_jobs import label_topics, topic_spellings


def test_a_label_is_the_usual_spelling(spark):
    titles = ["El «Consejo de Ministros» sube 1.500 euros", "Consejo de  Ministros: 1.500", "consejo, ministros y 1500",
              "El Camión, hoy", " Camión", None, "", " -- "]
    topics = spark.createDataFrame(enumerate(["consejo ministros", "1500", "camion", "nunca", "", " camion", "ministros", "ministros"]),
                                   "id_topic long, topic string")
    found = label_topics(topics, topic_spellings(spark.createDataFrame([(t,) for t in titles], "title string"), ["el", "de", "y", "hoy"]))
    assert [tuple(r)[2:] for r in found.orderBy("id_topic").collect()] == [
        ("Consejo de Ministros", 2), ("1.500", 2), ("Camión", 1), (None, 0), (None, 0), (None, 0), ("Ministros", 2), ("Ministros", 2)]


def test_titles_are_stripped_once_not_word_by_word(spark):
    rows = [("La\tCopa  del-Rey, hoy ",), ("",), (None,), (" \n ",)]
    found = topic_spellings(spark.createDataFrame(rows, "title string"), ["del", "hoy"])
    assert {tuple(r) for r in found.collect()} == {("lacopa", "La\tCopa", 1), ("delrey", "del-Rey,", 1), ("lacopa delrey", "La\tCopa  del-Rey,", 1)}
    assert "regexp_replace(lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
