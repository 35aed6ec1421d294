"""Latent topics over headline tokens by variational Bayes (LDA).

Words are counted in a fixed number of buckets by their hash, so the model on the driver has the same
size however many words the headlines hold. Every pass of the fit reads every headline; tasks work on
many headlines of equal length at once, and only the buckets' sums leave them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.sources.scratch import stored

TOPIC_TERMS = "topic int, term_rank int, term string, weight double"
_WORDS_AT_ONCE = 1 << 14  # keeps the arrays of one step in the processor's cache


@dataclass
class TopicModel:
    """How much of each topic (column) each bucket (row) holds, and how common the topics are."""

    weights: np.ndarray
    prior: np.ndarray


def bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_buckets(buckets: int) -> Column:
    """The buckets of a headline's non-empty kept tokens, repeats included."""
    found = F.transform(F.filter("tokens_clean", lambda t: t != ""), lambda t: bucket(t, buckets))
    return F.coalesce(found, F.array().cast("array<int>"))


def cleaned_once(silver: DataFrame) -> DataFrame:
    """What the functions below read of ``silver``, written once so that no pass cleans titles again."""
    return stored(silver.select("date", "newspaper", "title", "tokens_clean"), "model-headlines")


def _digamma(x: np.ndarray) -> np.ndarray:
    z = x + 5.5
    return np.log(z + 1 / (24 * z) - 37 / (5760 * z**3)) - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 6
    return 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + sum(1 / (x + i) ** 2 for i in range(6))


def _word_shares(weights: np.ndarray) -> np.ndarray:
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis=0)))


def _together(batches: Iterable[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _chunks(rows: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """``rows``, which are in order of size, in parts of about ``_WORDS_AT_ONCE`` words and of similar sizes."""
    full, alike = np.cumsum(sizes[rows]) // _WORDS_AT_ONCE, np.ceil(2 * np.log2(sizes[rows]))
    if rows.size:
        yield from np.split(rows, np.flatnonzero(np.diff(full) + np.diff(alike)) + 1)


def _mix_shares(mix: np.ndarray) -> np.ndarray:
    """exp(digamma) of every weight, whose ratios are the topics' shares; in few steps, as it takes most of a pass."""
    u = mix * (mix + 5)
    z = mix + 5.5
    return (z + 1 / (24 * z)) * np.exp(-(2 * mix + 5) * ((3 * u + 20) * u + 24) / (((u + 10) * u + 24) * u))


class _Headlines:
    """The words of many headlines, as shares of the topics; they are worked on in order of their length."""

    def __init__(self, words: pa.ListArray, shares: np.ndarray):
        self.starts, self.values = words.offsets.to_numpy()[:-1], words.values.to_numpy()
        self.sizes = np.diff(words.offsets.to_numpy())
        order = np.argsort(self.sizes, kind="stable")
        self.rows = order[self.sizes[order] > 0]
        none = np.vstack([shares, np.zeros(shares.shape[1])]).T  # the last bucket fills up shorter headlines
        self.precise, self.quick = np.ascontiguousarray(none), np.ascontiguousarray(none, np.float32)

    def words(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets (word, headline) of the headlines in ``part``, and their shares (topic, word, headline)."""
        place = np.arange(self.sizes[part[-1]])[:, None]
        held = place < self.sizes[part]
        found = np.where(held, self.values[np.where(held, self.starts[part] + place, 0)], self.quick.shape[1] - 1)
        return found, (self.precise if len(place) > 1000 else self.quick).take(found, 1)

    def topic_mix(self, prior: np.ndarray) -> np.ndarray:
        """Each headline's topic weights (topic, headline).

        Two steps tell how fast a headline's weights move and how that changes, and so where they are going; they
        are taken there at once. Headlines that still move are then put together again. Each round ends in more
        plain steps than the last, which settle weights that would be taken to and fro.
        """
        mix = np.ones((len(prior), self.sizes.size))
        left, plain, still = self.rows, 0, 1e-3 * len(prior)
        while left.size:
            moving = []
            for part in _chunks(left, self.sizes):
                found, held = self.words(part)
                unused = (found == self.quick.shape[1] - 1).astype(held.dtype)
                base, now = prior.astype(held.dtype)[:, None], mix[:, part].astype(held.dtype)

                def step(weights: np.ndarray) -> np.ndarray:
                    share = _mix_shares(weights)
                    return base + share * np.einsum("twh,wh->th", held, 1 / (np.einsum("twh,th->wh", held, share) + unused))

                for pair in range(4 + plain):
                    first = step(now)
                    second = step(first)
                    on = np.abs(second - first).sum(axis=0) > still
                    if pair < 4:
                        speed, bend = first - now, second - 2 * first + now
                        far = np.sqrt((speed**2).sum(axis=0) / np.maximum((bend**2).sum(axis=0), 1e-20))
                        far = np.where(on, np.maximum(far, 1), 1)  # 1 leads to where the second step did
                        # no topic loses more than most of its weight, as it would hardly get any back
                        second = np.maximum(now + far * (2 * speed + far * bend), base + (second - base) / 4)
                    now = second
                mix[:, part] = now
                moving.append(on)
            left, plain = left[np.concatenate(moving)], plain + 1
        return mix


def _one_pass(words: DataFrame, model: TopicModel) -> np.ndarray:
    """What all headlines give to each bucket and topic; the last row sums the headlines' log topic shares."""
    shares, prior = _word_shares(model.weights), model.prior
    buckets, k = shares.shape

    def given(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, buckets + 1))
        for batch in _together(batches):
            headlines = _Headlines(batch.column(0), shares)
            mixes = headlines.topic_mix(prior)
            for part in _chunks(headlines.rows, headlines.sizes):
                words_of, held = headlines.words(part)
                mix, used = mixes[:, part], words_of.ravel() < buckets
                share = _mix_shares(mix.astype(held.dtype))
                with np.errstate(divide="ignore"):
                    found = 1 / np.einsum("twh,th->wh", held, share)
                for topic in range(k):
                    np.add.at(sums[topic], words_of.ravel()[used], (share[topic] * found).ravel()[used].astype(float))
                sums[:, -1] += (_digamma(mix) - _digamma(mix.sum(axis=0))).sum(axis=1)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(row[used]) for row in sums)],
                                         ["bucket", *(f"t{i}" for i in range(k))])

    parts = words.mapInArrow(given, "bucket int, " + ", ".join(f"t{i} double" for i in range(k)))
    found = parts.groupBy("bucket").agg(*(F.sum(f"t{i}").alias(f"t{i}") for i in range(k))).toArrow()
    sums = np.zeros((buckets + 1, k))
    sums[found["bucket"].to_numpy()] = np.column_stack([found[f"t{i}"].to_numpy() for i in range(k)])
    sums[:-1] *= shares
    return sums


def _adjusted(prior: np.ndarray, mean_logs: np.ndarray, step: float) -> np.ndarray:
    """The topics' prior after a Newton step towards the headlines' mean log shares."""
    slope = mean_logs - _digamma(prior) + _digamma(prior.sum())
    curve = -_trigamma(prior)
    shift = (slope / curve).sum() / (1 / _trigamma(prior.sum()) + (1 / curve).sum())
    new = prior - step * (slope - shift) / curve
    return new if (new > 0).all() else prior


def _start(spark: SparkSession, k: int, seed: int, buckets: int) -> TopicModel:
    """Spark ML's random topics for ``seed``, before any headline is read."""
    nothing = spark.createDataFrame([(Vectors.sparse(buckets, {}),)], ["features"])
    drawn = LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(nothing)
    return TopicModel(drawn.topicsMatrix().toArray(), np.full(k, 1 / k))


def fit(silver: DataFrame, k: int = 10, passes: int = 5, seed: int = 7, buckets: int = 1 << 16) -> TopicModel | None:
    """Learn ``k`` topics from all headlines that keep a word; None if there are none."""
    words = stored(silver.select(word_buckets(buckets).alias("words")), "model-words")
    headlines = words.where(F.size("words") > 0).count()
    if not headlines:
        return None
    model = _start(silver.sparkSession, k, seed, buckets)
    for done in range(1, passes + 1):
        step = (1 + done) ** -0.51  # later passes change less
        sums = _one_pass(words, model)
        model = TopicModel((1 - step) * model.weights + step * (sums[:-1] + 1 / k),
                           _adjusted(model.prior, sums[-1] / headlines, step))
    return model


def topic_terms(model: TopicModel | None, silver: DataFrame, terms_per_topic: int = 10) -> DataFrame:
    """(topic, term_rank, term, weight) for each learned topic's leading buckets, named by their most frequent word."""
    if model is None:
        return silver.sparkSession.createDataFrame([], TOPIC_TERMS)
    shares = model.weights / model.weights.sum(axis=0)
    leading = np.argsort(-shares, axis=0, kind="stable")[:terms_per_topic]
    pairs = silver.sparkSession.createDataFrame(
        [(topic, rank, int(b), float(shares[b, topic])) for topic in range(shares.shape[1]) for rank, b in enumerate(leading[:, topic], 1)],
        "topic int, term_rank int, bucket int, weight double")
    wanted = F.broadcast(pairs.select("bucket").distinct())  # no more than topics x terms_per_topic
    words = (silver.select(F.explode_outer("tokens_clean").alias("term")).where("term != ''")
             .withColumn("bucket", bucket(F.col("term"), len(shares))).join(wanted, "bucket")
             .groupBy("bucket", "term").count()
             .groupBy("bucket").agg(F.min_by("term", F.struct(-F.col("count"), "term")).alias("term")))
    return pairs.join(words, "bucket").select(*(c.split()[0] for c in TOPIC_TERMS.split(", ")))


def dominant_topics(model: TopicModel | None, silver: DataFrame, columns: tuple[str, ...] = ("date", "newspaper", "title")) -> DataFrame:
    """Every headline row's ``columns`` with its highest-weight topic (null when it keeps no word)."""
    rows = silver.select(*columns)
    names = [*rows.columns, "topic", "weight"]
    if model is None:
        return rows.select("*", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("weight"))
    shares, prior = _word_shares(model.weights), model.prior

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            headlines = _Headlines(batch.column(len(columns)), shares)
            mix, none = headlines.topic_mix(prior), headlines.sizes == 0
            topic, weight = mix.argmax(axis=0).astype(np.int32), mix.max(axis=0) / mix.sum(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(topic, mask=none), pa.array(weight, mask=none)], names)

    words = silver.select(*rows.columns, word_buckets(len(shares)).alias("words"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return words.mapInArrow(scored, f"{types}, topic int, weight double")


def match_topics(old: dict[int, dict[str, float]], new: dict[int, dict[str, float]], least: float = 0.3) -> dict[int, int]:
    """Keys for newly learned topics: that of the old topic most alike, or the next free one.

    Topics are their terms' weights, and alike by cosine. The most similar pair is matched first, each
    topic at most once, and pairs less than ``least`` alike not at all.
    """

    def cosine(a: dict[str, float], b: dict[str, float]) -> float:
        def size(weights: Iterable[float]) -> float:
            return math.sqrt(sum(w * w for w in weights))

        shared = sum(w * b.get(term, 0.0) for term, w in a.items())
        return shared / (size(a.values()) * size(b.values()) or 1.0)

    alike = sorted(((cosine(terms, old[key]), topic, key) for topic, terms in new.items() for key in old),
                   key=lambda pair: (-pair[0], pair[1:]))
    keys: dict[int, int] = {}
    for similarity, topic, key in alike:
        if similarity >= least and topic not in keys and key not in keys.values():
            keys[topic] = key
    free = max(old, default=0)
    for topic in sorted(new.keys() - keys.keys()):
        free += 1
        keys[topic] = free
    return keys
