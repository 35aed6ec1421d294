"""SimHash near-duplicates: fingerprints linked when they differ in a few bits.

A 64-bit fingerprint is cut into two 32-bit segments. Of two fingerprints that differ in at
most two bits, one segment differs in at most one. Every segment is therefore indexed under
its 32 variants with one bit wiped out, and equal variants bring all candidates together,
where the whole fingerprints are compared. Texts with equal fingerprints are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotativa.operators.components import connected_components
from rotativa.sources.scratch import stored

HASH_SEED = 42
SEGMENT_BITS = 32
#: Variant buckets up to this size are compared pair by pair, larger ones through wiped bits.
PAIRWISE_BUCKET = 512

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text as an unsigned number; no words: 0.

    A-Z are lower-cased, words end at ASCII white space, and each shingle's hash has one
    vote per bit, repeated shingles included. Fewer words than a shingle make one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    hashes = hashes.reshape(-1, 8)
    votes = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text.cast("binary"))


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of n positions reaches over the links (i, j)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, least)
        np.minimum.at(after, j, least)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def _pairs(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of fingerprints of the same bucket that differ in at most ``max_bits``."""
    left, right = [], []
    rows, step = np.arange(len(prints)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (rows, rows)


def _wiped_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all near pairs do, for one large bucket.

    Fingerprints that are equal once the same ``max_bits`` bits are wiped out differ in no
    other bit, so each such group is chained; the work grows with the bucket, not its square.
    """
    from itertools import combinations

    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << b) for b in range(64) if int(varying) >> b & 1]
    left, right = [], []
    for wiped in combinations(bits, min(max_bits, len(bits))):
        rest = prints & ~np.bitwise_or.reduce(np.array(wiped, dtype=np.uint64))
        order = np.argsort(rest, kind="stable")
        same = np.flatnonzero(rest[order][1:] == rest[order][:-1])
        left.append(order[same])
        right.append(order[same + 1])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.arange(0), np.arange(0))


def _bucket_links(bucket: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """For each bucket, links that connect the same ids as its near pairs; at most one a row."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.arange(0)
    sizes = np.diff(np.r_[starts, len(bucket)])
    a, b = [], []
    for large in np.flatnonzero(sizes > PAIRWISE_BUCKET):
        part = slice(starts[large], starts[large] + sizes[large])
        label = _forest(sizes[large], *_wiped_pairs(prints[part], max_bits))
        moved = np.flatnonzero(label != np.arange(len(label)))
        a.append(ids[part][moved])
        b.append(ids[part][label[moved]])
    rows = np.repeat((sizes > 1) & (sizes <= PAIRWISE_BUCKET), sizes)
    ends = np.cumsum(rows)[np.repeat(starts + sizes - 1, sizes)[rows]] if rows.any() else np.arange(0)
    prints, ids = prints[rows], ids[rows]
    label = _forest(len(prints), *_pairs(prints, ends, max_bits))
    moved = np.flatnonzero(label != np.arange(len(label)))
    a.append(ids[moved])
    b.append(ids[label[moved]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints with at most ``max_bits`` bits between them.

    ``prints`` holds distinct fingerprints: (id long, fingerprint long). At most three bits,
    so that one of the two segments differs in at most one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments allow for 0 to 3 differing bits")
    wiped = F.explode(F.sequence(F.lit(0), F.lit(2 * SEGMENT_BITS - 1))).alias("bit")
    segment = F.expr(f"shiftrightunsigned(fingerprint, if(bit < {SEGMENT_BITS}, 0, {SEGMENT_BITS}))"
                     f" & 4294967295L & ~shiftleft(1L, bit % {SEGMENT_BITS})")
    variants = (prints.select("id", "fingerprint", wiped)
                .select((F.shiftleft(F.col("bit").cast("long"), SEGMENT_BITS).bitwiseOR(segment)).alias("bucket"),
                        "fingerprint", "id"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
            last = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            rest = [c[last:] for c in columns]
            whole = [c[:last] for c in columns]
            yield _bucket_links(whole[0], whole[1].view(np.uint64), whole[2], max_bits)
        yield _bucket_links(rest[0], rest[1].view(np.uint64), rest[2], max_bits)

    return variants.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; other columns are not read.

    Fingerprints with at most ``max_bits`` differing bits are linked; component_id is the
    smallest id reachable over links. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows share a component. A null id never names one, unless
    all ids of the component are null. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                simhash(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    components = connected_components(near_links(distinct.where("id is not null"), max_bits))
    named = (distinct.join(components, distinct["id"] == components["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
