"""Aligns the tokens that two tokenizers give a text, and counts which tokens end together.

Two tokens that end at the same byte are linked. One of them is a suffix of the other, so the two
vocabularies alone say which pairs can ever be linked: some hundred thousand, however large the
corpus. A minimal perfect hash numbers these pairs without gaps. A first pass over the documents
adds up one dense vector of counts per task, and the vectors are summed in a tree. A second pass
aligns the documents again and looks up how common each of their links is.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rotativa.llm.packing import byte_tokens, token_ids
from rotativa.sources.scratch import stored

#: Count vectors that one task adds up.
FAN_IN = 16
#: Texts are aligned together up to about so many characters.
BATCH_CHARACTERS = 6_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Each level hashes the keys that are left into twice as many places. Keys that have a place
    to themselves get their number there; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, ordered, numbered = [], [], 0
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys))[places] == 1
            level = np.full(2 * len(keys), -1, dtype=np.int32)
            level[places[alone]] = numbered + np.arange(np.count_nonzero(alone))
            numbered += np.count_nonzero(alone)
            self.levels.append(level)
            ordered.append(keys[alone])
            keys = keys[~alone]
        self.keys = np.concatenate([*ordered, np.zeros(0, np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mixed(keys.astype(np.uint64) + np.uint64(level << 56)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not in the set raises KeyError."""
        found, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            found[open_] = level[self._places(keys[open_], i, len(level))]
            open_ = open_[found[open_] < 0]
        if len(open_) or not np.array_equal(self.keys[found], keys):
            raise KeyError("a pair of tokens that can't end together")
        return found


def _joined(strings: pa.Array, counts: np.ndarray, separator: str | bytes) -> pa.Array:
    """The strings joined in groups of the given sizes."""
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), separator)


class Side(NamedTuple):
    """One tokenizer's ids of several parts of text, one part after the other."""

    ids: np.ndarray
    counts: np.ndarray  # tokens of each part
    linked: np.ndarray  # places in ids of the tokens that end together with one of the other side


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) with a SentencePiece model (b), which marks a text's start with a space."""

    def __init__(self, a_file: str, b_file: str):
        self.a_file, self.model = a_file, SentencePieceProcessor(model_file=b_file)
        self.tokens = [self._a_tokens(), self._b_tokens()]
        self.sizes = [np.array(list(map(len, tokens))) for tokens in self.tokens]
        self.spellings = [pa.array(tokens, pa.binary()) for tokens in self.tokens]

    def _a_tokens(self) -> list[bytes]:
        ids = byte_tokens(self.a_file)[0]
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = token
        return tokens

    def _b_tokens(self) -> list[bytes]:
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        return [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i)
                else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                else piece.replace("▁", " ").encode() for i, piece in pieces]

    def possible_pairs(self) -> np.ndarray:
        """All pairs of ids of which one token is a suffix of the other, each as one number."""

        def suffixes(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
            at: dict[bytes, list[int]] = {}
            for i, other in enumerate(others):
                at.setdefault(other, []).append(i)
            for i, token in enumerate(tokens):
                for start in range(len(token)):
                    for j in at.get(token[start:], ()):
                        yield i, j

        pairs = {a << 32 | b for a, b in suffixes(*self.tokens)}
        pairs |= {a << 32 | b for b, a in suffixes(*reversed(self.tokens))}
        return np.array(sorted(pairs), dtype=np.int64)

    def align(self, parts: list[str]) -> tuple[Side, Side, np.ndarray]:
        """Both sides of parts that each follow a space, and which parts keep their bytes in both tokenizers.

        Parts that don't keep them have no tokens.
        """
        ids = [[token_ids(" " + part, self.a_file, plain=True) for part in parts],
               [own or [self.model.piece_to_id("▁")] for own in self.model.encode(parts, num_threads=1)]]
        counts = [np.array(list(map(len, own)), dtype=np.int64) for own in ids]
        flat = [np.fromiter(itertools.chain.from_iterable(own), np.int64, n.sum()) for own, n in zip(ids, counts)]
        spelled = [_joined(tokens.take(pa.array(own)), n, b"") for tokens, own, n in zip(self.spellings, flat, counts)]
        wanted = pa.array([b" " + part.encode() for part in parts], pa.binary())
        same = pc.and_(pc.equal(spelled[0], wanted), pc.equal(spelled[1], wanted)).to_numpy(zero_copy_only=False)
        flat = [own[np.repeat(same, n)] for own, n in zip(flat, counts)]
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, flat)]
        marked = np.zeros((2, max(int(own.max(initial=0)) for own in ends) + 1), dtype=bool)
        for mark, own in zip(marked, ends):
            mark[own] = True
        a, b = (Side(own, n * same, np.flatnonzero(other[end]))
                for own, n, end, other in zip(flat, counts, ends, marked[::-1]))
        return a, b, same


@functools.lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The files' aligner, built once in each worker."""
    return Aligner(a_file, b_file)


#: No token of either side reaches from a character other than white space to a space.
_BORDER = re.compile(r"(?<=\S) ")


class Batch(NamedTuple):
    """Some texts as places in a list of their distinct parts, which repeat a lot."""

    parts: list[str]
    places: np.ndarray
    counts: np.ndarray  # parts of each text

    def sums(self, worth: np.ndarray) -> np.ndarray:
        """The sum of the parts' worth for each text."""
        edges = np.r_[0, np.cumsum(self.counts)]
        return np.diff(np.r_[0, np.cumsum(worth[self.places])][edges])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Batch]]:
    """The rows in slices of bounded text, however long single texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        edges = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_CHARACTERS)) + 1, len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                rows, at = batch.slice(start, end - start), {}
                texts = [_BORDER.split(text) if text else [] for text in rows["text"].to_pylist()]
                places = np.array([at.setdefault(part, len(at)) for text in texts for part in text], dtype=np.int64)
                yield rows, Batch(list(at), places, np.array(list(map(len, texts)), dtype=np.int64))


def _pairs(a: Side, b: Side) -> np.ndarray:
    return a.ids[a.linked] << 32 | b.ids[b.linked]


def link_counts(docs: DataFrame, a_file: str, b_file: str, numbering: PerfectHash) -> np.ndarray:
    """How many links of all documents join each pair of tokens, by the pair's number."""
    pairs = len(numbering.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pairs, dtype=np.int64)
        for _, texts in _batches(batches):
            a, b, same = aligner(a_file, b_file).align(texts.parts)
            whole = np.repeat(texts.sums(~same) == 0, texts.counts)
            times = np.bincount(texts.places[whole], minlength=len(same))
            part = np.searchsorted(np.cumsum(a.counts), a.linked, side="right")
            np.add.at(counts, numbering.numbers(_pairs(a, b)), times[part])
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pairs, dtype=np.int64)
        for batch in batches:
            for vector in batch["counts"]:
                counts += np.frombuffer(vector.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    vectors = stored(docs.select("text").mapInArrow(count, "counts binary"), "link-counts")
    left = vectors.count()
    while left > 1:
        left = -(-left // FAN_IN)
        vectors = vectors.repartition(left).mapInArrow(add_up, "counts binary")
    total = vectors.first()
    return np.frombuffer(total.counts, dtype=np.int64) if total else np.zeros(pairs, dtype=np.int64)


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document: its token counts, its links and how common they are, and its groups.

    Tokenizer ``a`` encodes the text with a space in front, as model ``b`` does by itself.
    ``n_links`` counts the pairs of tokens that end together, ``n_best`` those that are the most
    frequent link of their b token in all documents (ties included), and ``count_sum`` adds up the
    links' frequencies. ``groups`` cuts the tokens wherever two end together and lists the ids of
    both sides, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes; they have zeros
    and an empty string. Repeated rows count each time. An empty table gives an empty result.
    Other columns are left out.
    """
    own = aligner(a_file, b_file)
    numbering = PerfectHash(own.possible_pairs())
    counts = link_counts(docs, a_file, b_file, numbering)
    highest = np.zeros(len(own.tokens[1]), dtype=np.int64)
    np.maximum.at(highest, numbering.keys & 0xFFFFFFFF, counts)
    best = counts == highest[numbering.keys & 0xFFFFFFFF]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = pa.array(map(str, range(max(map(len, aligner(a_file, b_file).tokens)))))
        for rows, texts in _batches(batches):
            a, b, same = aligner(a_file, b_file).align(texts.parts)
            whole = texts.sums(~same) == 0
            # the links of each part lie between two edges, as every part that has tokens ends in a link
            edges = np.searchsorted(a.linked, np.r_[0, np.cumsum(a.counts)])
            at = numbering.numbers(_pairs(a, b))
            common, total = (np.diff(np.r_[0, np.cumsum(worth[at], dtype=np.int64)][edges]) for worth in (best, counts))
            links = texts.sums(np.diff(edges)) * whole
            numbers = [texts.sums(a.counts), texts.sums(b.counts), links, links, texts.sums(common), texts.sums(total)]
            groups = pc.binary_join_element_wise(*(
                _joined(digits.take(pa.array(side.ids)), np.diff(side.linked, prepend=-1), ",") for side in (a, b)), "|")
            groups = _joined(groups, np.diff(edges), ";").take(pa.array(texts.places[np.repeat(whole, texts.counts)]))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(n * whole) for n in numbers), _joined(groups, texts.counts * whole, ";")], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in names))
