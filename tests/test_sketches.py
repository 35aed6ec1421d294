"""Approximate results against exact ones, within the errors that they promise."""

import random
from collections import Counter

import pytest

from rotativa.operators import counting
from rotativa.plans import headline_jobs
from tests.conftest import data_dir


def plain_top(counts: Counter, k: int) -> list:
    return sorted(counts, key=lambda pair: (-counts[pair], pair))[:k]


@pytest.mark.parametrize("tracked, exact", [(1 << 12, True), (64, False)])
def test_top_topics_from_small_sketches(spark, tracked, exact):
    rng = random.Random(5)
    rows = [("2024-03-0%d" % rng.randrange(1, 4), rng.choice(["a:b", "", "é😀"]), [f"w{int(rng.paretovariate(0.7))}" for _ in range(8)])
            for _ in range(4_000)]
    silver = spark.createDataFrame([*rows, ("2024-03-01", None, ["x"])], "date string, newspaper string, tokens_clean array<string>")
    found = counting.approx_top_topics_per_day(silver.selectExpr("*", "array('') as bigrams"), 20, 2, tracked).collect()
    for date in {r[0] for r in rows}:
        counts = Counter((paper, word) for day, paper, words in rows if day == date for word in [*words, ""])
        own = {(r.newspaper, r.topic): r.topic_count for r in found if r.date == date}
        top, total = plain_top(counts, 20), counts.total()
        assert len(own) == 20
        assert all(counts[pair] <= n <= counts[pair] + total * 1.75 / tracked for pair, n in own.items())
        if exact:
            assert own == {pair: counts[pair] for pair in top}


def test_daily_top_topics_within_a_thousandth(spark):
    root = f"{data_dir()}/sf0.01"
    exact = headline_jobs.topic_counts(spark, root).toPandas().set_index(["date", "newspaper", "topic"]).topic_count
    found = headline_jobs.approx_top_topics(spark, root).toPandas().set_index(["date", "newspaper", "topic"]).topic_count
    for date, counts in exact.groupby(level="date"):
        own, error = found.xs(date, drop_level=False), counts.sum() / 1_000
        top = counts.reset_index().sort_values(["topic_count", "newspaper", "topic"], ascending=[False, True, True])[:200]
        true = counts.loc[own.index]
        assert len(own) == len(top) and ((own >= true) & (own <= true + error)).all()
        assert (true >= top.topic_count.min() - error).all()
        assert len(own.index.intersection(top.set_index(["date", "newspaper", "topic"]).index)) >= 0.95 * len(top)
