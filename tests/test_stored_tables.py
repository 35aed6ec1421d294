"""What jobs store on their way, with invented headlines: no more than later steps need."""

import pytest

from rotativa.plans import headline_jobs
from rotativa.sources.scratch import stored


@pytest.fixture()
def tables(spark, tmp_dir, monkeypatch):
    """The lake's folder, and (columns, rows) of every table a job stores."""
    rows = [("2024-03-01", title, "uno") for title in ["el gol gana", "gol gana liga", "lluvia gol", "lluvia", "el"]]
    spark.createDataFrame(rows, "date string, title string, newspaper string").write.parquet(f"{tmp_dir}/headlines.parquet")
    spark.createDataFrame([("gana",)], "stopword string").write.parquet(f"{tmp_dir}/stop_words.parquet")
    found = []

    def noted(df, purpose):
        table = stored(df, purpose)
        found.append((set(table.columns), table.count()))
        return table

    monkeypatch.setattr(headline_jobs, "stored", noted)
    return tmp_dir, found


def test_topics_reported_together_stores_no_texts(spark, tables):
    folder, found = tables
    rows = {(r.topic_a, r.topic_b): (r.together, r.headlines_a, r.headlines_b)
            for r in headline_jobs.topics_reported_together(spark, folder).collect()}
    assert rows == {("gol", "liga"): (1, 3, 1), ("gol", "lluvia"): (1, 3, 2)}
    assert found == [({"date", "topics"}, 5)]


def test_both_stop_lists_are_counted_in_one_table(spark, tables):
    folder, found = tables
    rows = {r.topic: (r.change, r.count_with, r.count_without) for r in headline_jobs.stop_list_effect(spark, folder).collect()}
    assert rows == {"gana": ("removed", 0, 2), "gol gana": ("removed", 0, 2), "gana liga": ("removed", 0, 1), "gol liga": ("added", 1, 0)}
    assert [columns for columns, _ in found] == [{"date", "newspaper", "topic", "count_with", "count_without"}] * 3
