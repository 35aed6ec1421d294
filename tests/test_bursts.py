"""Bursts of invented topics against a search of every sequence of states."""

import itertools
import math
import random

import pytest

from rotativa.operators.bursts import topic_bursts


def cost(held: int, headlines: int, chance: float) -> float:
    return sum(-n * math.log(q) for n, q in ((held, chance), (headlines - held, 1 - chance)) if n)


def plain_bursts(held: list[int], headlines: list[int]) -> list[tuple]:
    calm = sum(held) / sum(headlines)
    costs = [(cost(r, d, calm), cost(r, d, 2 * calm / (1 + calm))) for r, d in zip(held, headlines)]
    best = min(itertools.product((0, 1), repeat=len(held)), key=lambda states: (
        round(sum(c[s] for c, s in zip(costs, states)) + math.log(len(held)) * sum(b > a for a, b in zip((0, *states), states)), 9),
        sum(states)))
    runs, day = [], 0
    for state, run in itertools.groupby(best):
        n = len(list(run))
        if state:
            runs.append((day, day + n - 1, sum(held[day:day + n]), sum(a - b for a, b in costs[day:day + n])))
        day += n
    return runs


def test_bursts_equal_the_cheapest_of_all_sequences(spark):
    rng = random.Random(3)
    headlines = [rng.randrange(20, 40) for _ in range(10)]
    days = [(f"2024-03-{i + 10}", n) for i, n in enumerate(headlines)]
    topics = {f"t{t}": [min(n, rng.choice([0, 0, 1, rng.randrange(n // 2)])) for n in headlines] for t in range(150)}
    topics |= {"always": headlines, "once": [0] * 4 + [20] + [0] * 5, "last": [0] * 8 + [9, 9]}
    rows = [(t, days[i][0], r) for t, held in topics.items() for i, r in enumerate(held) if r]
    found: dict = {}
    for r in topic_bursts(spark.createDataFrame(rows, "topic string, date string, held long"), days).collect():
        found.setdefault(r.topic, []).append((int(r.start_date[-2:]) - 10, int(r.end_date[-2:]) - 10, r.headlines, r.weight))
    for topic, held in topics.items():
        expected = plain_bursts(held, headlines) if any(held) else []
        own = sorted(found.get(topic, []))
        assert [run[:3] for run in own] == [run[:3] for run in expected], topic
        assert [run[3] for run in own] == pytest.approx([run[3] for run in expected])
    assert found["once"][0][:3] == (4, 4, 20) and "always" not in found
