"""Learned topics of invented headlines that mix two themes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rotativa.operators import topic_model
from rotativa.plans import model_jobs

THEMES = {"sport": ["gol", "liga", "copa", "final", "equipo", "arbitro"], "weather": ["lluvia", "viento", "nieve", "frio", "calor", "sol"]}


def silver(spark, rows: int, seed: int):
    rng = random.Random(seed)
    made = [(f"2024-03-0{1 + i % 3}", theme, rng.choice(["uno", "dos"]), rng.choices(THEMES[theme], k=6))
            for i in range(rows) for theme in [rng.choice(list(THEMES))]]
    odd = [("2024-03-01", "none", "uno", []), ("2024-03-01", "none", "uno", [""]), ("2024-03-02", None, "tres", None)]
    return spark.createDataFrame(made + odd, "date string, title string, newspaper string, tokens_clean array<string>")


@pytest.fixture(scope="module")
def headlines(spark):
    return silver(spark, 300, 1).cache()


def test_every_headline_is_read_and_gets_its_theme(spark, headlines):
    model = topic_model.fit(headlines, k=2, buckets=512)
    rows = topic_model.dominant_topics(model, headlines).collect()
    assert len(rows) == 303 and sum(r.topic is None for r in rows) == 3
    topics = {theme: {r.topic for r in rows if r.title == theme} for theme in THEMES}
    assert sorted(map(len, topics.values())) == [1, 1] and topics["sport"] != topics["weather"]
    terms = topic_model.topic_terms(model, headlines, 6).collect()
    for theme, words in THEMES.items():
        assert {r.term for r in terms if {r.topic} == topics[theme]} == set(words)


def test_topics_are_the_same_however_headlines_are_spread(headlines):
    found = []
    for parts in (1, 7):
        spread = headlines.repartition(parts)
        scored = topic_model.dominant_topics(topic_model.fit(spread, k=2, buckets=512), spread.orderBy("date", "newspaper", "tokens_clean"))
        found.append([r.weight for r in scored.where("topic is not null").collect()])
    assert len(found[0]) == 300 and found[1] == pytest.approx(found[0], abs=1e-4)


def test_a_refit_keeps_keys_and_sees_changed_data(spark, headlines, tmp_dir):
    papers = spark.createDataFrame([(3, "dos", None)], "id_newspaper long, newspaper string, creation_date timestamp")
    star = model_jobs.LearnedTopicStar(spark, tmp_dir, papers)
    assert star.load(headlines, k=2, buckets=512) == 1
    assert star.load(silver(spark, 330, 2).where("date > '2024-03-01'"), k=2, buckets=512, seed=99) == 2
    held: dict = {}
    for r in star.topics().collect():
        held.setdefault((r.version, r.id_topic), set()).add(r.term)
    assert len(held) == 4
    for key in (1, 2):
        assert len(held[1, key] & held[2, key] & set(THEMES["sport"])) in (0, 6)
    facts = star.facts().collect()
    assert len({(r.date, r.id_newspaper, r.id_topic) for r in facts}) == len(facts)
    assert {(r.date, r.version) for r in facts} == {("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-03", 2)}
    assert sum(r.headlines for r in facts) == 100 + 220
    assert {r.newspaper: r.id_newspaper for r in star.newspapers().collect()} == {"dos": 3, "uno": 4, "tres": 5}


def test_topics_unlike_any_old_one_get_new_keys():
    old = {1: {"a": 2.0, "b": 1.0}, 5: {"c": 1.0}}
    new = {0: {"x": 1.0}, 1: {"c": 3.0, "a": 0.1}, 2: {"a": 1.0, "b": 1.0}, 3: {"a": 1.0}}
    assert topic_model.match_topics(old, new) == {1: 5, 2: 1, 0: 6, 3: 7}
    assert topic_model.match_topics({}, {}) == {}


def test_no_headlines_give_no_topics(spark, headlines, tmp_dir):
    nothing = headlines.where("false")
    assert topic_model.fit(nothing) is None
    assert topic_model.topic_terms(None, nothing).count() == topic_model.dominant_topics(None, nothing).count() == 0
    papers = spark.createDataFrame([], "id_newspaper long, newspaper string, creation_date timestamp")
    star = model_jobs.LearnedTopicStar(spark, tmp_dir, papers)
    star.load(nothing)
    assert star.facts().count() == star.topics().count() == 0


def test_headlines_of_all_lengths_are_worked_on_together():
    rng = np.random.default_rng(3)
    shares, prior = rng.random((40, 3)), np.full(3, 0.3)
    words = [rng.integers(0, 40, n).tolist() for n in [0, 1500, *range(60), 3]]
    mix = topic_model._Headlines(pa.array(words, pa.list_(pa.int32())), shares).topic_mix(prior)
    for held, found in zip(words, mix.T):
        if held:
            share = np.exp(topic_model._digamma(found))
            again = prior + share * (shares[held] / (shares[held] @ share)[:, None]).sum(axis=0)
            assert np.abs(again - found).sum() < 5e-3


def test_headlines_without_words_have_nothing_to_work_on():
    empty = topic_model._Headlines(pa.array([[], []], pa.list_(pa.int32())), np.ones((40, 3)))
    assert list(topic_model._chunks(empty.rows, empty.sizes)) == []
    assert empty.topic_mix(np.full(3, 0.3)).shape == (3, 2)


def test_long_headlines_of_nearly_equal_topics_settle_soon(monkeypatch):
    rng = np.random.default_rng(4)
    shares, prior, steps, one_step = rng.gamma(100, 0.01, (500, 10)), np.full(10, 0.1), [], topic_model._mix_shares
    monkeypatch.setattr(topic_model, "_mix_shares", lambda mix: steps.append(mix.shape[1]) or one_step(mix))
    words = [rng.integers(0, 500, n).tolist() for n in range(400, 440)]
    mix = topic_model._Headlines(pa.array(words, pa.list_(pa.int32())), shares).topic_mix(prior)
    assert np.allclose(mix.sum(axis=0), [1 + len(held) for held in words], rtol=1e-3)
    assert sum(steps) < 150 * len(words)


def test_topics_are_found_for_the_asked_columns_alone(headlines):
    model = topic_model.fit(headlines, k=2, buckets=512)
    assert topic_model.dominant_topics(model, headlines, ("newspaper",)).columns == ["newspaper", "topic", "weight"]
    assert topic_model.dominant_topics(None, headlines, ("newspaper",)).columns == ["newspaper", "topic", "weight"]
