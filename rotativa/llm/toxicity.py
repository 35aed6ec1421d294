"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic text too, so taking it for clean would teach the wrong thing. With
the share of toxic documents known (the class prior), the risk on clean text is the risk on
unlabelled text less the toxic part of it. The estimate is kept from going below zero, which is
where a model begins to learn the examples by heart (non-negative PU learning).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotativa.llm.words import letter_words
from rotativa.sources.scratch import stored

#: Documents that a classifier is fitted on, at most; every document is scored.
TOXIC_EXAMPLES = 5_000
UNLABELLED_EXAMPLES = 15_000
#: Features are kept whose share in toxic examples is so many standard errors off that in the others.
LEAST_DEVIATION = 3.5
STEM_BYTES = (4, 6)
STEPS, RATE, DECAY = 400, 0.1, 1e-5
REMEMBERED_WORDS = 500_000


def _hashes(word: bytes) -> list[int]:
    """One feature for the word and one for each of its beginnings."""
    return [xxhash.xxh3_64_intdigest(word),
            *(xxhash.xxh3_64_intdigest(b"^" + word[:n]) for n in STEM_BYTES if len(word) >= n)]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different features of a text's words, and how often each occurs."""
    words = Counter(letter_words(text))
    hashes = [(h, n) for word, n in words.items() for h in _hashes(word)]
    found, at = np.unique(np.array([h for h, _ in hashes], dtype=np.uint64), return_inverse=True)
    return found.view(np.int64), np.bincount(at, [n for _, n in hashes], len(found))


class ToxicityModel(NamedTuple):
    """A weight for each known feature, and a bias."""

    weights: dict[int, float]
    bias: float


class Scorer(dict):
    """Scores texts with one model; holds the summed weights of the words met last."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(h, 0.0) for h in _hashes(word))
        return weight

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic; one without known words has the bias alone."""
        total = self.model.bias + sum(map(self.__getitem__, letter_words(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _calibrated_bias(scores: np.ndarray, prior: float) -> float:
    """The bias with which unlabelled text is toxic with the prior's probability on average."""
    low, high = -30.0, 30.0
    for _ in range(50):
        bias = (low + high) / 2
        too_high = len(scores) and (1 / (1 + np.exp(-np.clip(scores + bias, -30, 30)))).mean() > prior
        low, high = (low, bias) if too_high else (bias, high)
    return bias if len(scores) else math.log(prior / (1 - prior))


def fit(known: np.ndarray, examples: list[tuple[bool, np.ndarray, np.ndarray]], prior: float) -> ToxicityModel:
    """A logistic model that minimises the non-negative PU risk, by Adam on all examples.

    An example is (confirmed as toxic, positions of its features in ``known``, their counts).
    """
    is_toxic = np.array([toxic for toxic, _, _ in examples], dtype=bool)
    row = np.repeat(np.arange(len(examples)), [len(at) for _, at, _ in examples])
    column = np.concatenate([*(at for _, at, _ in examples), np.empty(0, np.int64)]).astype(np.int64)
    times = np.concatenate([*(n for _, _, n in examples), np.empty(0)])
    share_toxic = prior * is_toxic / max(1, is_toxic.sum())
    share_unlabelled = ~is_toxic / max(1, (~is_toxic).sum())

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, times * weights[column], minlength=len(examples))

    weights, mean, square = (np.zeros(len(known) + 1) for _ in range(3))
    weights[-1] = math.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        score = weights[-1] + scores(weights)
        as_toxic = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_risk = (share_unlabelled - share_toxic) @ np.logaddexp(0, score)
        if clean_risk >= 0:
            slope = share_toxic * (as_toxic - 1) + (share_unlabelled - share_toxic) * as_toxic
        else:
            slope = (share_toxic - share_unlabelled) * as_toxic
        gradient = np.append(np.bincount(column, times * slope[row], minlength=len(known)), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(known.view(np.uint64).tolist(), weights.tolist())),
                         _calibrated_bias(scores(weights)[~is_toxic], prior))


def _telling_features(examples: DataFrame) -> np.ndarray:
    """Features that toxic examples hold clearly more or less often than chance explains, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            found = [features(text)[0] for text in batch["text"].to_pylist()]
            feature, at = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_inverse=True)
            by_row = np.repeat(np.array(toxic, dtype=float), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature), pa.array(np.bincount(at, by_row, len(feature)).astype(np.int64)),
                 pa.array(np.bincount(at, minlength=len(feature)).astype(np.int64))], ["feature", "toxic", "total"])

    share = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    expected = F.col("total") * share
    counted = (examples.mapInArrow(count, "feature long, toxic long, total long").groupBy("feature")
               .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
               .where(F.abs(F.col("toxic") - expected) >= LEAST_DEVIATION * F.sqrt(expected) + 1))
    return np.sort(counted.select("feature").toPandas()["feature"].to_numpy(dtype=np.int64))


def learn(docs: DataFrame, labels: DataFrame, prior: float | None = None,
          toxic_examples: int = TOXIC_EXAMPLES, unlabelled_examples: int = UNLABELLED_EXAMPLES) -> ToxicityModel:
    """A model from the texts that ``labels`` (doc_id, toxic) confirms as toxic, and any other texts.

    The examples are those with the smallest hashes of their ids, up to the two limits. Without a
    ``prior``, the share of toxic rows in ``labels`` is taken. Without any toxic example, every
    text scores near the prior.
    """
    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0]
    prior = min(max(prior or 0.01, 0.001), 0.9)

    def chosen(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return (ids.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("toxic", F.lit(toxic)))

    ids = (chosen(labels.where("toxic = 1"), toxic_examples, True)
           .unionByName(chosen(docs.select("doc_id"), unlabelled_examples, False)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    examples = stored(texts.join(F.broadcast(ids), "doc_id").select("toxic", "text"), "toxicity-examples")
    known = _telling_features(examples)

    @pandas_udf("at array<long>, times array<double>")
    def found(own: pd.Series) -> pd.DataFrame:
        rows = []
        for feature, times in map(features, own):
            at = np.searchsorted(known, feature)
            held = at < len(known)
            held[held] = known[at[held]] == feature[held]
            rows.append((at[held], times[held].astype(float)))
        return pd.DataFrame(rows, columns=["at", "times"])

    counted = examples.select("toxic", found("text").alias("found")).select("toxic", "found.*").toPandas()
    return fit(known, [(toxic, np.asarray(at, dtype=np.int64), np.asarray(times, dtype=float))
                       for toxic, at, times in counted.itertuples(index=False)], prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; null and empty texts have no known words."""
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))
    held: list[Scorer] = []  # one in each worker

    @pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(Scorer(ToxicityModel(*shared.value)))
        return pd.Series([held[0].score(text) for text in texts], dtype=float)

    return scores(text)
