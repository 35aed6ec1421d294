"""Titles behind the daily counts; the headlines are invented."""

from rotativa.plans import headline_jobs

ROWS = [("2024-03-01", "Lluvia lluvia fuerte", "uno")] * 3 + [("2024-03-01", "Lluvia", "uno"), ("2024-03-02", None, "dos")]


def headlines(spark):
    return spark.createDataFrame(ROWS, "date string, title string, newspaper string")


def test_titles_stay_in_place_when_the_top_topics_are_looked_up(spark, tmp_dir):
    headlines(spark).write.parquet(f"{tmp_dir}/headlines.parquet")
    spark.createDataFrame([("el",)], "stopword string").write.parquet(f"{tmp_dir}/stop_words.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = headline_jobs.topic_source_titles(spark, tmp_dir)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = {(r.topic, r.title): (r.headlines, r.occurrences) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    both = "Lluvia lluvia fuerte"
    assert rows == {("lluvia", both): (3, 6), ("lluvia", "Lluvia"): (1, 1), ("fuerte", both): (3, 3),
                    ("lluvia lluvia", both): (3, 3), ("lluvia fuerte", both): (3, 3)}
