"""Stream jobs called again on their work folder take only new files and end as one whole run would."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rotativa.plans import stream_jobs
from rotativa.sources.partitions import read_partitions
from rotativa.streaming import first_seen
from tests.compare import assert_same_rows
from tests.conftest import data_dir

#: Each job with the table it streams and the column by which that table's files arrive.
JOBS = {
    "stream_bronze_to_silver": ("headlines", "date"),
    "stream_feeds_to_bronze": ("feed_payloads", "ingested_at"),
    "stream_drop_retries": ("feed_payloads", "ingested_at"),
    "stream_topic_counts": ("feed_payloads", "ingested_at"),
    "stream_trending_topics": ("feed_payloads", "ingested_at"),
    "stream_new_topic_alerts": ("feed_payloads", "ingested_at"),
    "stream_page_ingest": ("article_pages", "fetched_at"),
}


@pytest.mark.parametrize("name", JOBS)
def test_second_call_continues_the_first(spark, tmp_dir, name):
    table, arrival = JOBS[name]
    stored, lake, work = os.path.join(data_dir(), "sf0.001"), os.path.join(tmp_dir, "lake"), os.path.join(tmp_dir, "work")
    os.mkdir(lake)
    for other in ("feed_aliases", "stop_words", "known_topics"):
        os.symlink(os.path.join(stored, f"{other}.parquet"), os.path.join(lake, f"{other}.parquet"))
    rows = spark.read.parquet(os.path.join(stored, f"{table}.parquet"))
    middle = rows.select(F.sort_array(F.collect_list(arrival)).alias("all")).first()["all"][rows.count() // 2]
    job = getattr(stream_jobs, name)

    rows.where(F.col(arrival) < middle).coalesce(1).write.parquet(os.path.join(lake, f"{table}.parquet"))
    first = job(spark, lake, work_dir=work).collect()
    rows.where(F.col(arrival) >= middle).coalesce(1).write.mode("append").parquet(os.path.join(lake, f"{table}.parquet"))
    second = job(spark, lake, work_dir=work).collect()
    whole = job(spark, lake).collect()
    assert first and len(second) > len(first)
    assert_same_rows(second, whole, name)
    assert_same_rows(job(spark, lake, work_dir=work).collect(), second, f"{name} without new files")
    if name == "stream_new_topic_alerts":
        alerts = spark.read.parquet(os.path.join(work, "alerts"))
        assert alerts.count() == alerts.select("topic").distinct().count() == len(second)


def test_a_batch_reads_only_its_own_days_and_old_keys_expire(spark, tmp_dir, monkeypatch):
    def batch(*rows):
        return spark.createDataFrame([(k, dt.date(2024, 3, day), at) for k, day, at in rows], "k string, day date, at int")

    read, sink = [], f"{tmp_dir}/sink"
    monkeypatch.setattr(first_seen, "read_partitions", lambda *a: read.append(sorted(a[5])) or read_partitions(*a))
    for rows in (batch(("a", 1, 1), ("a", 1, 0), ("b", 1, 1)), batch(("a", 1, 2), ("a", 2, 2)), batch(("b", 1, 9), ("a", 2, 3), ("c", 2, 3))):
        first_seen.append_unseen(rows, sink, ["k", "day"], ["at"], "day", F.col("at") > F.dayofmonth("day") + 4)
    assert read == [[dt.date(2024, 3, 1)], [dt.date(2024, 3, 1), dt.date(2024, 3, 2)], [dt.date(2024, 3, 2)]]
    found = sorted((r.k, r.day.day, r["at"]) for r in spark.read.parquet(sink).collect())
    assert found == [("a", 1, 0), ("a", 2, 2), ("b", 1, 1), ("b", 1, 9), ("c", 2, 3)]
