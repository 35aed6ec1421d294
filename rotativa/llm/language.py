"""Language identification, word first: known words by frequency, unknown ones by their letters.

Each word scores the logarithm of its relative frequency in every language. A word that no
language knows backs off to its character n-grams, the longest first; the first length of which
any n-gram is known decides. A text's language is the one with the highest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotativa.llm.words import letter_words

#: Labelled texts that a model is learned from, at most; every text is identified.
TRAINING_DOCUMENTS = 10_000
#: Words and long n-grams that occur less often in these, by language, back off to shorter n-grams.
LEAST_COUNT = 5
#: N-grams of at most so many bytes are always learned.
SHORT_NGRAM = 3
LONGEST_NGRAM = 5
UNKNOWN = "und"
#: What an entry scores, in powers of ten, in a language that never shows it.
MISSING = -7.0
_CACHED_WORDS = 500_000


def ngrams(word: bytes, n: int) -> list[bytes]:
    """The n-grams of a word with its ends marked; a shorter word has none."""
    marked = b" " + word + b" "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class LanguageModel(NamedTuple):
    """``entries`` gives each word, and each n-gram under (n-gram,), a row of ``scores`` by language."""

    languages: list[str]
    entries: dict
    scores: np.ndarray

    def word_scores(self, word: bytes) -> np.ndarray:
        """The word's score in each language; one without any known n-gram scores as missing."""
        if (row := self.entries.get(word)) is not None:
            return self.scores[row]
        for n in range(LONGEST_NGRAM, 0, -1):
            if rows := [row for gram in ngrams(word, n) if (row := self.entries.get((gram,))) is not None]:
                return self.scores[rows].mean(axis=0)
        return np.full(len(self.languages), MISSING)


class Identifier:
    """Identifies texts with one model and remembers the scores of recent unknown words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = {word: row for word, row in model.entries.items() if isinstance(word, bytes)}
        self.known = len(model.scores)
        self.scores = np.concatenate([model.scores, np.empty((_CACHED_WORDS, len(model.languages)))])
        self._forget()

    def _forget(self) -> None:
        self.recent: dict[bytes, int] = {}

    def _row(self, word: bytes) -> int:
        if (row := self.recent.get(word)) is None:
            row = self.recent[word] = self.known + len(self.recent)
            self.scores[row] = self.model.word_scores(word)
        return row

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, share): the best language and its share of the languages' mean likelihoods."""
        words = letter_words(text)
        if not words or not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), _CACHED_WORDS):
            part = words[start:start + _CACHED_WORDS]
            if len(self.recent) + len(part) > _CACHED_WORDS:
                self._forget()
            rows = [row if (row := self.rows.get(word)) is not None else self._row(word) for word in part]
            total += self.scores[rows].sum(axis=0)
        likelihood = 10 ** (total / len(words) - total.max() / len(words))
        best = int(likelihood.argmax())
        return self.model.languages[best], float(likelihood[best] / likelihood.sum())


def build_model(counts: Iterable[tuple[str, bytes, bool, int]]) -> LanguageModel:
    """A model from (language, entry, whether it is a word, count) rows."""
    rows = [(lang, bytes(entry) if is_word else (bytes(entry),), n) for lang, entry, is_word, n in counts]
    languages = sorted({lang for lang, _, _ in rows})
    entries = {entry: i for i, entry in enumerate(dict.fromkeys(entry for _, entry, _ in rows))}
    seen = np.zeros((len(entries), len(languages)))
    for lang, entry, n in rows:
        seen[entries[entry], languages.index(lang)] = n
    kinds = np.array([0 if isinstance(entry, bytes) else len(entry[0]) for entry in entries], dtype=np.int64)
    totals = np.zeros((LONGEST_NGRAM + 1, len(languages)))
    np.add.at(totals, kinds, seen)
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = np.log10(seen / totals[kinds])
    return LanguageModel(languages, entries, np.where(seen > 0, scores, MISSING))


def learn(docs: DataFrame, most: int = TRAINING_DOCUMENTS, least_count: int = LEAST_COUNT) -> LanguageModel:
    """A model from the rows of ``docs`` (doc_id, text, lang) that have a language.

    Learned from are the ``most`` rows with the smallest hashes of their ids. Spark counts
    their words and n-grams. The model has all short n-grams, so that even a language with one short text
    can be found, and the words and longer n-grams that occur ``least_count`` times.
    """

    @pandas_udf("array<binary>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(letter_words)

    @pandas_udf("array<binary>")
    def ngrams_of(words: pd.Series) -> pd.Series:
        return words.map(lambda word: [gram for n in range(1, LONGEST_NGRAM + 1) for gram in ngrams(word, n)])

    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    words = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select("lang", F.explode(words_of("text")).alias("entry")).groupBy("lang", "entry")
             .agg(F.count(F.lit(1)).alias("n")))
    grams = (words.select("lang", "n", F.explode(ngrams_of("entry")).alias("entry")).groupBy("lang", "entry")
             .agg(F.sum("n").alias("n")))
    counted = (words.withColumn("is_word", F.lit(True)).unionByName(grams.withColumn("is_word", F.lit(False)))
               .where((F.col("n") >= least_count) | ~F.col("is_word") & (F.length("entry") <= SHORT_NGRAM)).select("lang", "entry", "is_word", "n"))
    return build_model(counted.orderBy("lang", "is_word", "entry").toPandas().itertuples(index=False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; only id and text are read.

    The score is 0 to 1. Null texts and those without a letter are ``und`` with score 0. Letters
    that the model has never seen count equally for all languages, of which the first then wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    held: list[Identifier] = []  # one in each worker

    @pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(Identifier(LanguageModel(*shared.value)))
        return pd.DataFrame([held[0].identify(text) for text in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", identified("text").alias("found")).select("doc_id", "found.*")
