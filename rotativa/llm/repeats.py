"""Removes long word passages that an earlier document already has, found by recompression.

Recompression names the runs of equal words, then, round by round, adjacent pairs of symbols.
Whether two symbols merge depends on their names alone, and names are hashes of content, so
every task gives equal passages the same symbols, except near their ends. The top level names
phrases of such symbols. Phrases that different texts share reveal where passages may repeat;
only there are all windows of the text compared, so that every result is verified.

Why no repeat is missed: of a window's run symbols, the first and last may be cut off. Each of
the two pair rounds can lose one more symbol at either end, of one and then of at most two
runs. What is left is the same in every text that has the window, and it is long enough to hold
a whole range from which the phrase with the smallest name is picked. Windows of so few runs
that this fails are compared directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rotativa.sources.scratch import stored

WINDOW_WORDS = 50
PAIR_ROUNDS = 2
PHRASE_RUNS = 10
#: A symbol holds at most 2 ** PAIR_ROUNDS runs, so a phrase holds fewer than this many more.
LONGEST_SYMBOL = 2 ** PAIR_ROUNDS
#: Phrases that hold more than one of so many marks are looked up where the marks are, without a shuffle.
#: There can't be more such phrases than this number, so sending them to every task is cheap at any size.
MOST_FREQUENT_PHRASES = 10_000
#: Text is parsed in batches of about so many words, whatever the length of the documents.
BATCH_WORDS = 400_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _span_hashes(names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of names[start:end] for each pair, independent of where the span stands."""
    sums = np.r_[np.uint64(0), np.add.accumulate(names * _powers(_BASE, len(names)))]
    return _mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(names) + 1)[starts])


def _merge_pairs(names: np.ndarray, starts: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray]:
    """One pair round: each left symbol followed by a right symbol becomes one symbol with a new name.

    The name alone decides whether a symbol is a left or a right one, so pairs never overlap.
    """
    right = (_mixed(names + np.uint64(round_ + 1)) >> np.uint64(63)).astype(bool)
    first = np.flatnonzero(~right[:-1] & right[1:])
    merged = names.copy()
    merged[first] = _mixed(names[first] * np.uint64(3) + _mixed(names[first + 1]))
    kept = np.ones(len(names), dtype=bool)
    kept[first + 1] = False
    return merged[kept], starts[kept]


def _smallest_in_range(values: np.ndarray, width: int) -> np.ndarray:
    """True where a value is the smallest of some ``width`` neighbouring ones that include it."""

    def slide(x: np.ndarray, best: np.ufunc) -> np.ndarray:  # best of x[i : i + width]
        done = 1
        while done < width:
            step = min(done, width - done)
            x = best(x[:-step], x[step:])
            done += step
        return x

    if len(values) < width:
        return values == values.min(initial=np.iinfo(np.uint64).max)
    smallest = slide(values, np.minimum)
    padded = np.r_[np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)]
    return slide(padded, np.maximum) == values


def shared_marks(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(key, document, first, last): windows that start from first to last hold the phrase ``key``.

    ``words`` has the names of all words of a batch of documents of the given ``sizes``, each
    document followed by a separator of its own. Any window that two documents have in common is
    covered by an equal key in both.
    """
    bounds = np.r_[0, np.cumsum(sizes + 1)]
    run_starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    runs = words[run_starts]
    runs_in_window = window - window // 10
    reach = runs_in_window - 2 - 2 * (LONGEST_SYMBOL - 1)
    width = reach - (PHRASE_RUNS + LONGEST_SYMBOL - 1) + 1

    names, starts = runs, np.arange(len(runs))
    for round_ in range(PAIR_ROUNDS):
        names, starts = _merge_pairs(names, starts, round_)
    ends = np.searchsorted(starts, starts + PHRASE_RUNS)
    phrases = _span_hashes(names, np.arange(len(names)), ends)
    ranked = np.full(len(runs), np.iinfo(np.uint64).max, dtype=np.uint64)
    ranked[starts] = phrases
    picked = np.flatnonzero(_smallest_in_range(ranked, width)[starts] & (ends < len(starts)))
    begin, end = run_starts[starts[picked]], run_starts[starts[ends[picked]]]
    doc = np.searchsorted(bounds, begin, side="right") - 1
    first, last = np.maximum(end - window, bounds[doc]), np.minimum(begin, bounds[doc] + sizes[doc] - window)

    # windows of few runs are their own key
    run_of = np.cumsum(np.r_[True, words[1:] != words[:-1]])
    at = np.arange(max(0, len(words) - window + 1))
    plain = at[run_of[at + window - 1] - run_of[at] + 1 < runs_in_window]
    plain_doc = np.searchsorted(bounds, plain, side="right") - 1
    whole = plain + window <= bounds[plain_doc] + sizes[plain_doc]
    plain, plain_doc = plain[whole], plain_doc[whole]
    plain_keys = _span_hashes(words, plain, plain + window)
    same = np.r_[False, (plain_keys[1:] == plain_keys[:-1]) & (plain[1:] == plain[:-1] + 1)][:len(plain)]
    heads = np.flatnonzero(~same)
    tails = np.r_[heads[1:], len(plain)][:len(heads)] - 1

    key = np.r_[phrases[picked], plain_keys[heads]]
    doc = np.r_[doc, plain_doc[heads]]
    first, last = np.r_[first, plain[heads]], np.r_[last, plain[tails]]
    some = first <= last
    return key[some], doc[some], first[some] - bounds[doc[some]], last[some] - bounds[doc[some]]


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of the batches with the words of their column ``text``, bounded by words rather than rows."""
    for batch in batches:
        words, held, start = [], 0, 0
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            words.append((text.as_py() or b"").split())
            held += len(words[-1])
            if held >= BATCH_WORDS or row + 1 == len(batch):
                yield batch.slice(start, len(words)), words
                words, held, start = [], 0, row + 1


def _marks(texts: DataFrame, window: int) -> DataFrame:
    """(key, text_key, doc_id, text_tag, first, last) of every document's shared_marks."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _word_batches(batches):
            separators = [b"\n%d %d" % (i, k) for i, k in enumerate(batch["text_key"].to_pylist())]
            names = _names([w for own, end in zip(words, separators) for w in (*own, end)])
            key, doc, first, last = shared_marks(names, np.array(list(map(len, words))), window)
            own = [batch[c].take(pa.array(doc)) for c in ("text_key", "doc_id", "text_tag")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *own, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["key", "text_key", "doc_id", "text_tag", "first", "last"])

    return (texts.where("doc_id is not null")
            .select("text", F.xxhash64("text").alias("text_key"), "doc_id", "text_tag")
            .mapInArrow(mark, "key long, text_key long, doc_id long, text_tag short, first int, last int"))


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """(window_key, window_check, doc_id, text_tag, at) for the windows that start within a document's ``spans``.

    Key and check are two hashes of the window's words, 96 bits together, so that different windows
    of even a very large corpus are not taken for equal.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.filter(batch["spans"].is_valid())
            for part, words in _word_batches([marked]):
                for row, own in enumerate(words):
                    edges = np.zeros(len(own) + 2, dtype=np.int64)
                    spans = part["spans"][row].values
                    np.add.at(edges, spans.field("first").to_numpy(), 1)
                    np.add.at(edges, spans.field("last").to_numpy() + 1, -1)
                    at = np.flatnonzero(np.cumsum(edges))
                    names = _names(own)
                    key = _span_hashes(names, at, at + window)
                    check = (_span_hashes(_mixed(names), at, at + window) >> np.uint64(32)).astype(np.uint32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(check.view(np.int32)),
                         *(pa.repeat(part[c][row], len(at)) for c in ("doc_id", "text_tag")), pa.array(at.astype(np.int32))],
                        ["window_key", "window_check", "doc_id", "text_tag", "at"])

    return texts.mapInArrow(hashes, "window_key long, window_check int, doc_id long, text_tag short, at int")


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the words marked in ``removed``; what stays keeps its own white space."""
    found = [m.span() for m in _WORD.finditer(text)]
    kept = np.flatnonzero(np.diff(np.r_[True, removed, True].astype(np.int8)))
    return b" ".join(text[found[a][0]:found[b - 1][1]] for a, b in kept.reshape(-1, 2))


_DOCUMENT = ["doc_id", "text_tag"]
_WINDOW = ["window_key", "window_check"]


def _marks_of_shared_phrases(marks: DataFrame) -> DataFrame:
    """The marks whose phrase different texts have. No task gets all marks of a very frequent phrase."""
    shared = stored(marks.groupBy("key").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                             F.count(F.lit(1)).alias("times")).where("a != b").select("key", "times"), "shared-phrases")
    frequent = F.col("times") * MOST_FREQUENT_PHRASES > marks.count()
    at_hand = F.broadcast(shared.where(frequent).select("key"))
    return (marks.join(at_hand, "key", "left_semi")
            .unionByName(marks.join(at_hand, "key", "left_anti").join(shared.where(~frequent), "key", "left_semi")))


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_tag, copied, starts): where texts repeat windows of documents with smaller ids.

    A text that equals an earlier document's as a whole is ``copied`` and has no starts. Texts
    without repeats have no row.
    """
    keys = texts.where("doc_id is not null").select(*_DOCUMENT, F.xxhash64("text").alias("text_key"))
    text = ["text_key", "text_tag"]  # hashes of different kinds
    owners = keys.groupBy(*text).agg(F.min("doc_id").alias("owner"))
    copies = stored(keys.join(owners, text).where("doc_id > owner").select(*_DOCUMENT).distinct(), "copies")
    marks = stored(_marks(texts, window), "phrases")
    spans = (_marks_of_shared_phrases(marks).groupBy(*_DOCUMENT)
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")).join(copies, _DOCUMENT, "left_anti"))
    windows = _windows(texts.join(spans, _DOCUMENT, "left"), window)
    owners = (windows.groupBy(*_WINDOW).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").select(*_WINDOW, "owner"))
    repeats = (windows.join(owners, _WINDOW).where("doc_id > owner")
               .groupBy(*_DOCUMENT).agg(F.collect_set("at").alias("starts")))
    return (repeats.select(*_DOCUMENT, F.lit(False).alias("copied"), "starts")
            .unionByName(copies.select(*_DOCUMENT, F.lit(True).alias("copied"),
                                       F.lit(None).cast("array<int>").alias("starts"))))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of windows that a document with a smaller id has; plus two counts.

    ``n_words`` counts a document's words, ``n_removed`` those taken out; they replace columns of
    these names. Words end at ASCII white space. All windows are judged on the input. Texts without
    repeats, null ones included, stay as they are. Of rows with equal id and text, none counts as
    earlier; rows with a null id keep their text and take none from others. An empty table gives
    an empty result.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = [c for c in names if c not in ("doc_id", "text")]
    # the same columns wherever the texts are dealt out by document, so that Spark does it once
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.pmod(F.hash("text"), F.lit(1 << 15)).cast("short").alias("text_tag"),
                        *(F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)))
    found = texts.join(_repeated_windows(texts, window), _DOCUMENT, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed, counts = [], []
            for text, copied, starts in zip(batch["text"].cast(pa.binary()), batch["copied"], batch["starts"]):
                text = text.as_py()
                n = len((text or b"").split())
                removed = np.full(n, bool(copied.as_py()) and n >= window)
                if starts.is_valid:
                    edges = np.zeros(n + 1, dtype=np.int64)
                    edges[starts.values.to_numpy()] += 1
                    edges[starts.values.to_numpy() + window] -= 1
                    removed = np.cumsum(edges)[:n] > 0
                changed.append(_without(text, removed) if removed.any() else text)
                counts.append((n, int(removed.sum())))
            done = {"doc_id": batch["doc_id"], "text": pa.array(changed, pa.binary()).cast(pa.string())}
            done |= {c: batch[f"other_{i}"] for i, c in enumerate(others)}
            yield pa.RecordBatch.from_arrays(
                [*(done[c] for c in names), *(pa.array(c, pa.int64()) for c in (zip(*counts) if counts else ([], [])))],
                [*names, "n_words", "n_removed"])

    fields = [StructField("doc_id", LongType()) if c == "doc_id" else docs.schema[c] for c in names]
    return found.mapInArrow(cut, StructType(
        [*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]))
