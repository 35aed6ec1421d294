"""Finds benchmark texts in documents, small edits included, by q-gram filtering and alignment.

A stretch of text within k edits of an item shares at least m - q + 1 - k * q of the item's
character q-grams with it (m: the item's length), and the shared ones lie on diagonals of the
alignment matrix that are at most k apart. So shared q-grams are counted in bands of diagonals
that overlap by half; only bands that reach the bound are aligned, and the alignment is confined
to the band. Letter case, and which white space is used, don't count as edits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Characters in a q-gram, so that one fits into a 64-bit number.
Q = 8
EDIT_SHARE = 0.05
#: Items are searched in blocks of at most so many characters, so that a block always fits a task.
BLOCK_CHARACTERS = 4_000_000

_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Leak(NamedTuple):
    item_id: int
    start: int
    end: int
    edits: int


def _plain(text: str) -> np.ndarray:
    """Code points of the text, lower-cased one by one, with every white space as a space."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where((points >= 9) & (points <= 13) | (points == 160), 32, points).astype("<u4")


def _grams(points: np.ndarray) -> np.ndarray:
    """Each position's q-gram as a number made of the low bytes of its characters."""
    low = points.astype(np.uint8).tobytes()
    return np.ndarray(max(0, len(low) - Q + 1), dtype="<u8", buffer=low, strides=(1,)) if len(low) >= Q \
        else np.empty(0, "<u8")


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, last: int,
                     anchored: bool = False) -> tuple[int, int]:
    """(edits, end) of the best match of ``item`` in ``text`` that keeps to a band.

    The band holds the diagonals ``first`` to ``last``: text position minus item position. An
    ``anchored`` match begins where the text begins.
    """
    far = len(item) + len(text) + 1
    columns = np.arange(last - first + 1)
    skipped = first + columns
    cost = np.where((skipped >= 0) & (skipped <= len(text)), skipped if anchored else 0, far)
    for i, character in enumerate(item):
        at = first + i + columns  # text position that the diagonal step reads
        inside = (at >= 0) & (at < len(text))
        step = cost + (text[np.clip(at, 0, len(text) - 1)] != character)
        best = np.minimum(np.where(inside, step, far), np.append(cost[1:], far) + 1)
        best[(at + 1 < 0) | (at + 1 > len(text))] = far
        cost = np.minimum.accumulate(best - columns) + columns  # skipping text to the left
    found = int(cost.argmin())
    return int(cost[found]), first + len(item) + found


class ItemIndex:
    """The q-grams of a block of items, ready to be looked up for whole documents."""

    def __init__(self, items: Sequence[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items = [(item_id, _plain(text.strip())) for item_id, text in items if text and text.strip()]
        self.sizes = np.array([len(points) for _, points in self.items], dtype=np.int64)
        # at least one shared q-gram must be certain
        self.edits = np.minimum((self.sizes * edit_share).astype(np.int64), np.maximum(0, (self.sizes - Q) // Q))
        self.needed = self.sizes - Q + 1 - self.edits * Q
        self.short = np.flatnonzero(self.sizes < Q)
        long = np.flatnonzero(self.sizes >= Q)
        grams = [_grams(self.items[i][1]) for i in long]
        self.grams = np.concatenate([*grams, np.empty(0, "<u8")])
        order = np.argsort(self.grams, kind="stable")
        self.item_of = np.repeat(long, [len(g) for g in grams])[order]
        self.place_of = np.concatenate([*map(np.arange, map(len, grams)), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.grams = self.grams[order]
        self._leave_out_repeats()
        # edits cut an item into edits + 1 pieces, so any match has one of so many characters unchanged
        pieces = -(-(self.sizes[long] - self.edits[long]) // (self.edits[long] + 1))
        self.seed = int(min(pieces.min(initial=2 * Q), 2 * Q))
        self.seeds = np.unique(np.concatenate([*(self._seeds(g) for g in grams), np.empty(0, "<u8")]))
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self.seeds >> np.uint64(64 - _TABLE_BITS)] = True

    def _leave_out_repeats(self) -> None:
        """Stops counting the q-grams that an item repeats, such as those of a blank to fill in.

        In a text with a long row of such characters, each would be shared once per pair of places.
        A match may lose all of them, so the item's bound falls by as many. Items that would be left
        without a bound keep their q-grams.
        """
        starts = np.flatnonzero(np.r_[True, (self.grams[1:] != self.grams[:-1]) | (self.item_of[1:] != self.item_of[:-1])][:len(self.grams)])
        times = np.diff(np.r_[starts, len(self.grams)])
        repeated = np.repeat(times > 2, times)
        lost = np.bincount(self.item_of[repeated], minlength=len(self.items))
        lost[lost >= self.needed] = 0
        self.needed = self.needed - lost
        kept = ~(repeated & (lost[self.item_of] > 0))
        self.grams, self.item_of, self.place_of = self.grams[kept], self.item_of[kept], self.place_of[kept]

    def _seeds(self, grams: np.ndarray) -> np.ndarray:
        """A hash of the ``seed`` characters at each position, from the q-grams at their two ends."""
        apart = self.seed - Q
        return (grams[:max(0, len(grams) - apart)] * _SPREAD + (grams[apart:] ^ _SPREAD)) * _SPREAD

    def search(self, text: str | None) -> list[Leak]:
        """The best match of each item that occurs in ``text`` within its number of edits."""
        if not text or not self.items:
            return []
        points = _plain(text)
        found = {}
        for i in self.short:
            item_id, item = self.items[i]
            at = points.tobytes().find(item.tobytes())
            while at % 4 and at >= 0:  # found across characters
                at = points.tobytes().find(item.tobytes(), at + 1)
            if at >= 0:
                found[i] = Leak(item_id, at // 4, at // 4 + len(item), 0)
        grams = _grams(points)
        seeds = self._seeds(grams)
        at = np.flatnonzero(self.table[seeds >> np.uint64(64 - _TABLE_BITS)])
        at = at[self.seeds[np.minimum(np.searchsorted(self.seeds, seeds[at]), len(self.seeds) - 1)] == seeds[at]]
        if len(at):
            near = np.zeros(len(grams) + 1, dtype=np.int64)
            reach = int(self.sizes.max() + self.edits.max())
            np.add.at(near, np.maximum(at - reach, 0), 1)
            np.add.at(near, np.minimum(at + reach, len(grams)), -1)
            found |= self._aligned(points, grams, np.flatnonzero(np.cumsum(near[:-1])))
        return list(found.values())

    def _aligned(self, points: np.ndarray, grams: np.ndarray, shared: np.ndarray) -> dict[int, Leak]:
        """The best match of each item around the positions ``shared``, by position in ``items``."""
        low = np.searchsorted(self.grams, grams[shared], side="left")
        times = np.searchsorted(self.grams, grams[shared], side="right") - low
        at = np.repeat(shared, times)
        entry = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        item, diagonal = self.item_of[entry], at - self.place_of[entry]
        step = np.maximum(self.edits[item], 1)
        best: dict[int, Leak] = {}
        for shift in (0, 1):  # bands of two steps, each shared by half with the next
            band = (diagonal + len(points) + shift * step) // (2 * step)
            keys, counts = np.unique(item * (1 << 40) + band, return_counts=True)
            enough = counts >= self.needed[keys >> 40]
            for i, b in zip((keys[enough] >> 40).tolist(), (keys[enough] & ((1 << 40) - 1)).tolist()):
                if i in best and not best[i].edits:
                    continue
                width = max(int(self.edits[i]), 1)
                match = self._verified(i, points, (2 * b - shift) * width - len(points), 2 * width)
                if match and (i not in best or match.edits < best[i].edits):
                    best[i] = match
        return best

    def _verified(self, i: int, points: np.ndarray, first: int, width: int) -> Leak | None:
        """Item i's match on the diagonals from ``first`` on, if it keeps to the number of edits."""
        item_id, item = self.items[i]
        for start in range(max(first, 0), min(first + width, len(points) - len(item)) + 1):
            if np.array_equal(points[start:start + len(item)], item):
                return Leak(item_id, start, start + len(item), 0)
        edits, end = banded_alignment(item, points, first, first + width)
        if edits > self.edits[i]:
            return None
        before = points[max(0, end - len(item) - edits):end]
        _, length = banded_alignment(item[::-1], before[::-1], -edits, edits, anchored=True)
        return Leak(item_id, end - length, end, edits)


def item_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS) -> list[list[tuple[int, str]]]:
    """The items in blocks of bounded size; a single item never spans two blocks."""
    blocks, held = [[]], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if held and held + len(row.text) > characters:
            blocks, held = [*blocks, []], 0
        blocks[-1].append((row.item_id, row.text))
        held += len(row.text)
    return blocks


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """(doc_id, item_id, start, end, edits): items found in documents, one row per document and item.

    ``start`` and ``end`` are character positions of the best match, which differs from the item
    in at most ``edit_share`` of its characters. Null, empty and blank texts and items match
    nothing; items shorter than a q-gram must occur exactly. Repeated rows are searched one by one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    found = None
    for block in item_blocks(benchmark):
        leaks = rows.select("doc_id", F.inline(_leaks_in(block, edit_share)("text")))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _leaks_in(block: list[tuple[int, str]], edit_share: float):
    index: list[ItemIndex] = []  # built once in each worker

    @pandas_udf("array<struct<item_id:long,start:int,end:int,edits:int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(block, edit_share))
        return texts.map(lambda text: [leak._asdict() for leak in index[0].search(text)])

    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; nothing is shuffled."""
    for block in item_blocks(benchmark):
        docs = docs.where(F.size(_leaks_in(block, edit_share)("text")) == 0)
    return docs
