"""Runs of repeated words against a search of every period; all texts are invented."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from rotativa.llm import jobs, periodic


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period) and not any(
                        s <= start and start + i - start <= s + n for (s, q), n in found.items() if period % q == 0):
                    found[start, period] = i - start
                start = i - period + 1
    return [(start, length, period) for (start, period), length in sorted(found.items())]


def odd_texts():
    rng = random.Random(13)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "\x0b a\x0cb\r\na b a b  a b a b ", "x " * 3_000, "é 漢 " * 9, "a\xa0a " * 7]
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 9)
            words[at:at] = (words[at:at + period] or ["z"]) * rng.randrange(3, 8)
        texts.append(" ".join(words))
    long = [f"w{rng.randrange(50)}" for _ in range(700)]
    return [*texts, " ".join(long * 5), " ".join(long[:333] * 4 + long)]


@pytest.mark.parametrize("batch", [300, 3_000_000])
def test_runs_equal_a_search_of_every_period(spark, monkeypatch, batch):
    monkeypatch.setattr(periodic, "BATCH_CHARACTERS", batch)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, runs int")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (r.text or "").encode().split()
        expected = plain_runs(words)
        assert [tuple(run) for run in r.runs] == expected, r.text
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert r.n_words == len(words)


def test_report_names_the_run_with_most_periods(spark):
    texts = odd_texts()[:200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in jobs.repetition_report(docs).collect():
        runs = plain_runs((texts[r.doc_id] or "").encode().split())
        assert r.n_runs == len(runs)
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()


def test_a_wavelet_tree_finds_neighbouring_values():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    tree = periodic.WaveletTree(values)
    start = rng.integers(0, 90, 500)
    end, value = start + rng.integers(1, 11, 500), rng.integers(0, 100, 500)
    held = [np.sort(values[s:e]) for s, e in zip(start, end)]
    assert tree.count_below(start, end, value).tolist() == [int((h < v).sum()) for h, v in zip(held, value)]
    assert tree.nth(start, end, (end - start) // 2).tolist() == [h[len(h) // 2] for h in held]
