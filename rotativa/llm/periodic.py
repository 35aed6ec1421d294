"""Finds stretches of text that repeat with a fixed period, and takes out the repetition.

A run is a stretch of words in which words one period apart are equal and which can't be extended.
Any run of several periods covers a block of aligned words, at least a period long and of a power
of two in length, that occurs again exactly one period before or after. So for every such block
the nearest equal blocks on both sides are looked up: all occurrences of a block are neighbours in
the suffix array, and a wavelet tree over it finds the next position in any range. Nearest
distances up to the block's length are candidate periods, and each is extended as far as it holds.

All steps work on arrays over many texts at a time; words of different texts never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts are searched together up to about so many characters.
BATCH_CHARACTERS = 3_000_000


class Suffixes(NamedTuple):
    """The order of all suffixes, and the classes of equal blocks on the way to it."""

    order: np.ndarray  # the positions of the suffixes in ascending order
    classes: list[np.ndarray]  # classes[k][i]: where the suffixes that share the 2**k words at i start in the order


def sort_suffixes(words: np.ndarray) -> Suffixes:
    """Sorts by the first word, then by twice as many words each time, as long as some suffixes tie."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:n])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(starts, np.diff(np.r_[starts, n]))
    classes, length = [rank], 1
    while True:
        # only suffixes that still share their place with others need sorting
        at = np.flatnonzero(np.r_[False, rank[order[1:]] == rank[order[:-1]]][:n])
        tied = np.zeros(n, dtype=bool)
        tied[at] = tied[at - 1] = True
        at = np.flatnonzero(tied)
        if not len(at):
            return Suffixes(order, classes)
        open_ = order[at]
        follower = np.where(open_ + length < n, np.r_[rank, -1][np.minimum(open_ + length, n)], -1) + 1
        key = rank[open_] * (n + 1) + follower
        by_key = np.argsort(key, kind="stable")
        open_, key = open_[by_key], key[by_key]
        order = order.copy()
        order[at] = open_
        first = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], at, 0))
        rank = rank.copy()
        rank[open_] = first
        classes.append(rank)
        length *= 2


class WaveletTree:
    """Answers, for many ranges of an array at once, which values they hold around a given one."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.r_[0, np.cumsum(~ones)]
            self.levels.append((bit, zeros_before))
            values = np.r_[values[~ones], values[ones]]

    def count_below(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than the given one."""
        count = np.zeros(len(start), dtype=np.int64)
        for bit, zeros in self.levels:
            left, right, one = zeros[start], zeros[end], (value >> bit & 1).astype(bool)
            count += np.where(one, right - left, 0)
            start = np.where(one, zeros[-1] + start - left, left)
            end = np.where(one, zeros[-1] + end - right, right)
        return count

    def nth(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of rank n, from 0, in each range."""
        found = np.zeros(len(start), dtype=np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[start], zeros[end]
            one = n >= right - left
            found |= one.astype(np.int64) << bit
            n = np.where(one, n - (right - left), n)
            start = np.where(one, zeros[-1] + start - left, left)
            end = np.where(one, zeros[-1] + end - right, right)
        return found


def _candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """(position, period): where the words of a block occur again at most its length further on."""
    order, classes = suffixes
    n = len(order)
    blocks = []
    for k, rank in enumerate(classes[1:], 1):
        size = np.bincount(rank, minlength=n + 1)
        at = np.arange(0, n, 1 << k)
        at = at[size[rank[at]] > 1]
        blocks.append((at, rank[at], rank[at] + size[rank[at]], np.full(len(at), 1 << k)))
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, start, end, length = map(np.concatenate, zip(*blocks))
    # the tree only holds suffixes that share two words with another
    shared = np.bincount(classes[1], minlength=n + 1)[classes[1]] > 1
    kept = np.r_[0, np.cumsum(shared[order])]
    number = np.cumsum(shared) - 1
    position = np.flatnonzero(shared)
    tree = WaveletTree(number[order[shared[order]]])
    start, end = kept[start], kept[end]
    own = tree.count_below(start, end, number[at])
    after, before = own + 1 < end - start, own > 0
    later = position[tree.nth(start[after], end[after], own[after] + 1)]
    earlier = position[tree.nth(start[before], end[before], own[before] - 1)]
    first = np.r_[at[after], earlier]
    period = np.r_[later - at[after], at[before] - earlier]
    near = period <= np.r_[length[after], length[before]]
    return first[near], period[near]


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of at least LEAST_WORDS words and LEAST_PERIODS periods, by start and period."""
    suffixes = sort_suffixes(words)
    first, period = _candidates(suffixes)
    n = len(words)
    start, end = first.copy(), first + period  # words start to end equal those a period before, as far as known
    for k in reversed(range(len(suffixes.classes))):
        rank, step = np.r_[suffixes.classes[k], -1], 1 << k
        end = end + step * ((end < n) & (rank[end] == rank[end - period]))
        back = np.maximum(start - step, 0)
        start = start - step * ((start >= step) & (rank[back] == rank[back + period]))
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, period, length = np.unique(np.stack([start, period, end - start])[:, long_enough], axis=1)
    return start, length, period


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of bounded text, however long single texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        edges = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_CHARACTERS)) + 1, len(batch)]
        yield from (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length, period) and ``collapsed``, which replace such columns.

    Runs are counted in words, which end at ASCII white space, from 0. ``collapsed`` joins by one
    space the words that are left when every run keeps its first period only; words that another
    run takes out stay out. Null texts and texts without words have no runs and an empty
    ``collapsed``. Repeated rows are treated one by one; an empty table gives an empty result.
    """
    added = ["n_words", "runs", "collapsed"]
    others = [c for c in docs.columns if c not in added]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            split = pc.ascii_split_whitespace(pc.fill_null(batch["text"], ""))
            words = split.flatten()
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            edges = np.r_[0, np.cumsum(real)][split.offsets.to_numpy() - split.offsets[0].as_py()]
            words = words.filter(pa.array(real))
            codes = words.dictionary_encode()
            text = np.repeat(np.arange(len(batch)), np.diff(edges))
            start, length, period = find_runs(codes.indices.to_numpy().astype(np.int64) + text * max(len(codes.dictionary), 1))
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            kept = np.cumsum(depth)[:-1] == 0
            offsets = pa.array(np.r_[0, np.cumsum(kept)][edges].astype(np.int32))
            collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept))), " ")
            runs = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(start, edges).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(c) for c in (start - edges[text[start]], length, period)],
                                           ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[f"other_{i}"] for i in range(len(others))), pa.array(np.diff(edges)), runs, collapsed], [*others, *added])

    new = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    schema = StructType([*(docs.schema[c] for c in others), *new.fields])
    return (docs.select("text", *(F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)))
            .mapInArrow(collapse, schema))
