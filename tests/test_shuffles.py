"""Jobs that should move few rows between tasks."""

from rotativa.operators import counting
from rotativa.plans import headline_jobs


def written_lake(spark, folder, headlines):
    spark.createDataFrame(headlines, "date string, title string, newspaper string").write.parquet(f"{folder}/headlines.parquet")
    spark.createDataFrame([("entre",)], "stopword string").write.parquet(f"{folder}/stop_words.parquet")
    return folder


def test_mentions_and_occurrences_come_from_one_count(spark, tmp_dir):
    rows = [("2024-03-01", "Gol gol entre gol", "uno"), ("2024-03-01", "liga gol", "uno"), ("2024-03-01", None, "uno"), ("2024-03-01", "", "uno")]
    found = headline_jobs.topic_headline_frequency(spark, written_lake(spark, tmp_dir, rows))
    assert {r.topic: (r.headlines, r.occurrences) for r in found.collect()} == {
        "gol": (2, 4), "gol gol": (1, 2), "liga": (1, 1), "liga gol": (1, 1), "": (1, 1)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2  # partial and final


def test_ranked_counts_are_not_sent_again_for_their_day(spark):
    rows = [("2024-03-01", "uno", "gol", 3, False), ("2024-03-01", "dos", "gol", 5, False), ("2024-03-01", "uno", "gol liga", 1, True)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = counting.order_by_count(spark.createDataFrame(rows, "date string, newspaper string, topic string, topic_count long, is_bigram boolean"))
        assert {(r.kind, r.position, r.newspaper) for r in found.collect()} == {("token", 1, "dos"), ("token", 2, "uno"), ("bigram", 1, "uno")}
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
