"""Packs tokenised documents into sequences of bounded length, with a proof of how many are needed.

Documents are cut only where they are longer than a sequence. Spark deals the pieces out to
groups, and each group is packed by best-fit decreasing. Dual-feasible functions give a lower
bound on the sequences that any packing of the group needs. Groups that reach their bound are
certified and done. The others exchange the pieces of their unfilled sequences and are packed
again, as long as that saves sequences.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotativa.sources.scratch import stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces that one task packs at a time.
GROUP_PIECES = 200_000

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs without a split, where the fast encoder's time grows with the square of their length.
_LONG_RUN = r"(?<!\S)\S{2000}|(?<!\s)\s{2000}"


@functools.lru_cache(maxsize=4)
def _encoders(tokenizer_file: str, plain: bool) -> tuple[Tokenizer, tiktoken.Encoding, re.Pattern]:
    """A byte-level BPE file's tokenizer, a faster encoder over its vocabulary, and what that one can't encode."""
    exact = Tokenizer.from_file(tokenizer_file)
    exact.encode_special_tokens = plain
    ranks, special = byte_tokens(tokenizer_file)
    slow = "|".join([_LONG_RUN, *(() if plain else map(re.escape, special))])
    return exact, tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=SPLIT_PATTERN,
                                    mergeable_ranks=ranks, special_tokens={}), re.compile(slow)


def byte_tokens(tokenizer_file: str) -> tuple[dict[bytes, int], list[str]]:
    """The id of each token's bytes in a byte-level BPE file, and the spellings of its special tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        held = json.load(file)
    # such files write each byte as one printable character
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = [token["content"] for token in held["added_tokens"]]
    return {bytes(map(byte_of.get, token)): i for token, i in held["model"]["vocab"].items() if token not in special}, special


def token_ids(text: str, tokenizer_file: str, plain: bool = False) -> list[int]:
    """The ids of a text, as the tokenizer gives them without adding special tokens.

    A special token spelled out in the text gets its own id, or with ``plain`` those of ordinary text.
    """
    exact, fast, slow = _encoders(tokenizer_file, plain)
    if (not plain or len(text) > 2000) and slow.search(text):
        return exact.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and ``end_id``, cut only if too long.

    A longer document is cut into full pieces, of which the first may be shorter. ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text counts as empty: one piece with ``end_id``
    alone. Repeated rows and rows with a null id give pieces of their own.
    """
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    ids = np.array([*token_ids(text or "", tokenizer_file), end_id], dtype="<u4")
                    first = len(ids) % sequence_tokens or sequence_tokens
                    cuts = [0, *range(first, len(ids) + 1, sequence_tokens)]
                    rows += [(doc_id, i, start, end - start, ids[start:end].tobytes())
                             for i, (start, end) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs, by dual-feasible functions.

    Such a function gives each length a worth that sums to at most 1 in any sequence. Used are
    the length itself, its roundings to multiples of 1/k, and for each threshold t the function
    that counts lengths over capacity - t in full, those under t not at all, and the rest as they are.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        worth = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ worth) // (k * capacity)))
    under = np.r_[0, np.cumsum(counts)]
    total_under = np.r_[0, np.cumsum(counts * sizes)]
    t = np.arange(1, capacity // 2 + 1)
    full = under[-1] - under[capacity - t + 1]
    rest = total_under[capacity - t + 1] - total_under[t]
    return max(best, int((full - (-rest // capacity)).max(initial=0)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length: the longest first, each into the fullest sequence with room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open sequence has room for exactly r tokens
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_sequences[room].pop()
            if not open_sequences[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        sequence[piece], offset[piece] = target, capacity - room
        if left := room - length:
            open_sequences[left].append(target)
            rooms |= 1 << left
    return sequence, offset


def _pack_groups(loose: DataFrame, groups: int, attempt: int, capacity: int) -> DataFrame:
    """Places for pieces (row, length); ``settled`` is false where the group has a gap to close."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        group = pa.Table.from_batches(held).sort_by("row")  # the same if a task runs again
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        sequences = int(sequence.max(initial=-1)) + 1
        filled = np.bincount(sequence, weights=lengths, minlength=sequences) == capacity
        certified = sequences <= lower_bound(lengths, capacity)
        first_id = (attempt << 56) + (TaskContext.get().partitionId() << 32)
        for name, column in (("sequence_id", first_id + sequence), ("offset", offset),
                             ("settled", filled[sequence] | certified)):
            group = group.append_column(name, pa.array(column))
        yield from group.to_batches(max_chunksize=10_000)

    return (loose.repartition(groups, F.xxhash64("row", F.lit(attempt)))
            .mapInArrow(pack, "row long, length long, sequence_id long, offset long, settled boolean"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences as can be found.

    ``pieces`` needs a ``length`` (1 to ``capacity``); only lengths travel while packing, and the
    other columns are joined to the result. Offsets in a sequence are gapless from 0. Repeated
    rows are packed one by one, and an empty table gives an empty result.
    """
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = stored(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("piece")),
                  "pieces")
    loose, attempt, done = held.select("row", F.col("piece.length").cast("long").alias("length")), 0, []
    count, before = loose.count(), None
    while True:
        packed = stored(_pack_groups(loose, max(1, -(-count // group_pieces)), attempt, capacity), "packed")
        left = packed.where("not settled").agg(F.count(F.lit(1)).alias("pieces"),
                                               F.countDistinct("sequence_id").alias("sequences")).first()
        if not left.pieces or (count <= group_pieces and attempt) or (before is not None and left.sequences >= before):
            done.append(packed)
            break
        done.append(packed.where("settled"))
        loose = packed.where("not settled").select("row", "length")
        count, before, attempt = left.pieces, left.sequences, attempt + 1
    places = functools.reduce(DataFrame.unionByName, done).select("row", "sequence_id", "offset")
    return held.join(places, "row").select("piece.*", "sequence_id", "offset")
