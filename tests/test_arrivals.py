"""Payloads that arrive in any order against a plain count of what each run may have seen; all feeds are invented."""

import datetime as dt
import random
from collections import Counter

import pytest

from rotativa.plans.arrivals import ArrivalLoader
from rotativa.plans.daily import DailyLoader

WORDS = ["sol", "mar", "luz", "pan", "rio", "voz"]


def utc(day: int, hour: int = 7, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)


def payloads():
    rng, rows = random.Random(2), []
    for i in range(30):
        day = 1 + i % 5
        titles = [" ".join(rng.choices(WORDS, k=3)) for _ in range(3)]
        late = rng.choice([0, 0, 0, 1, 3])
        text = "<rss><channel>%s</channel></rss>" % "".join(f"<item><title>{t}</title></item>" for t in titles)
        rows.append((i, f"f{i % 3}", utc(day).date(), utc(day, 8), utc(day + late, rng.choice([5, 8, 23])), text, titles))
    rows.append((30, "f0", utc(2).date(), utc(2, 8), utc(5, 7), "<rss><channel>", []))  # cut off, and exactly at a run
    rows.append((31, "f0", utc(9).date(), utc(9, 8), utc(9, 9), None, []))  # a day without anything to read
    return rows


def expected(rows, until: dt.datetime) -> set:
    """Facts after the run at ``until``, counted from scratch."""
    counts, runs = Counter(), {}
    for _, feed, day, _, ingested, _, titles in rows:
        if ingested < until:
            run = ingested.replace(hour=7, minute=0)
            run += dt.timedelta(days=ingested >= run)
            runs[day] = max(runs.get(day, run), run)
            for title in titles:
                words = title.split()
                counts.update((day, feed, topic) for topic in [*words, *map(" ".join, zip(words, words[1:]))])
    return {(*key, n, runs[key[0]].timestamp()) for key, n in counts.items()}


@pytest.fixture()
def arrivals(spark, tmp_dir):
    daily = DailyLoader(spark, tmp_dir, ["de"])
    daily.warehouse.seed()
    return ArrivalLoader(daily, spark.createDataFrame([], "feed_key string, newspaper string"))


def facts(arrivals) -> set:
    named = arrivals.loader.warehouse.star_with_names()
    rows = named.selectExpr("date", "newspaper", "topic", "topic_count", "unix_seconds(creation_date) as run").collect()
    assert len(rows) == len({tuple(r)[:3] for r in rows})
    return {tuple(r) for r in rows}


def test_each_run_takes_what_is_new_and_reloads_its_days(spark, arrivals, monkeypatch):
    rows = payloads()
    table = spark.createDataFrame([r[:6] for r in rows], "payload_id long, feed_key string, fetch_date date, "
                                  "fetched_at timestamp, ingested_at timestamp, payload string")
    assert arrivals.catch_up(table, utc(1, 5)) == []
    arrivals.catch_up(table, utc(3))
    assert facts(arrivals) == expected(rows, utc(3))

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(arrivals.loader, "finish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        arrivals.catch_up(table, utc(5))
    days = arrivals.catch_up(table, utc(5))
    touched = {str(r[2]) for r in rows if utc(3) <= r[4] < utc(5)}
    assert set(days) == touched and facts(arrivals) == expected(rows, utc(5))

    arrivals.catch_up(table, utc(12))
    assert facts(arrivals) == expected(rows, utc(12))
    assert arrivals.catch_up(table, utc(13)) == []
    assert arrivals.taken().count() == len(rows)
    rejects = spark.read.parquet(f"{arrivals.loader.work_dir}/rejects/*")
    assert sorted(r.payload_id for r in rejects.collect()) == [30, 31]
