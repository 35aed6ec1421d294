"""Near-duplicate embeddings: spherical k-means cells, compared block by block.

Every vector belongs to the cell of its nearest centroid, and also to cells whose border is near,
so that close vectors on either side of a border still meet. Cells are cut into blocks
and each pair of blocks is one task's matrix product, so no cell is ever held as a whole. A
task returns counts and a few links that connect the same vectors as all of its links do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotativa.operators.components import connected_components
from rotativa.sources.scratch import stored

#: Vectors that the centroids are fitted on, at most; every vector is assigned and compared.
TRAINING_VECTORS = 20_000
CELL_VECTORS = 4_000
BLOCK_VECTORS = 1_000
#: Of linked vectors on two sides of a border, one is no farther from it than half their distance along the
#: normal. In many dimensions that is small, and this many standard deviations of it are covered.
BORDER_DEVIATIONS = 3.0
#: Centroids closer than this are one, so that a dense group of copies is not scattered.
SAME_CENTROID = 0.85


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Up to ``cells`` unit centroids of unit vectors."""
    cells = max(1, min(cells, len(vectors)))
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.where(norms[:, None] > 0, sums / np.maximum(norms, 1e-12)[:, None], centroids)
    apart = []
    for centroid in centroids:
        if not apart or (np.stack(apart) @ centroid).max() < SAME_CENTROID:
            apart.append(centroid)
    return np.stack(apart)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit): the vectors that can link with others, scaled to length 1 as doubles."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.coalesce(F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                        F.lit(False))
    largest = F.array_max(F.transform("values", F.abs))
    scaled = F.transform("values", lambda x: x / F.col("largest"))  # squares neither overflow nor vanish
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where("label is not null and vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("values"))
            .where(finite).withColumn("largest", largest).where("largest > 0").withColumn("scaled", scaled)
            .withColumn("norm", norm)
            .select("vec_id", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))


def _fit_centroids(units: DataFrame, count: int) -> tuple[np.ndarray, float] | None:
    """The centroids, and the number of dimensions that the vectors use."""
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").select("unit").limit(TRAINING_VECTORS)
    found = [np.asarray(row.unit) for row in sample.toLocalIterator()]
    if not found:
        return None
    sizes = [len(v) for v in found]
    usual = max(set(sizes), key=sizes.count)
    vectors = np.stack([v for v in found if len(v) == usual])
    return spherical_kmeans(vectors, -(-count // CELL_VECTORS)), dimensions_used(vectors)


def dimensions_used(vectors: np.ndarray) -> float:
    """In how many directions the vectors spread: their length if in all alike, fewer if some matter more."""
    centred = vectors - vectors.mean(axis=0)
    spread = centred.T @ centred
    return max(1.0, float(np.trace(spread) ** 2 / max((spread * spread).sum(), 1e-300)))


def border_width(threshold: float, dimensions: float, deviations: float = BORDER_DEVIATIONS) -> float:
    """How far outside a cell a vector may lie and still be in it; never more than makes every link certain."""
    return float(np.sqrt(max(2 - 2 * threshold, 0.0))) / 2 * min(1.0, deviations / np.sqrt(dimensions))


def cells_of(vector: np.ndarray, centroids: np.ndarray, width: float) -> np.ndarray:
    """The vector's own cell and those whose border with it is at most ``width`` away."""
    near = centroids @ vector
    own = near.argmax()
    # centroids are at most 2 apart, so no other cell can be close enough
    close = np.flatnonzero(near >= near[own] - 2 * width)
    apart = np.linalg.norm(centroids[close] - centroids[own], axis=1)
    return close[near[own] - near[close] <= width * apart].astype(np.int32)


def _cells(centroids: np.ndarray, width: float):
    @pandas_udf("array<int>")
    def cells(units: pd.Series) -> pd.Series:
        return units.map(lambda v: cells_of(v, centroids, width) if len(v) == centroids.shape[1]
                         else np.array([-len(v)], dtype=np.int32))  # other sizes: a cell each

    return cells


def _reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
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


def compare_blocks(ids: np.ndarray, units: np.ndarray, blocks: np.ndarray, weights: np.ndarray,
                   cells: list[np.ndarray], cell: int, threshold: float) -> tuple[np.ndarray, ...]:
    """(links, towards): what each vector links to here, and an id it is connected with.

    Compared are the vectors of two blocks, or of one block with itself. Pairs that also meet in
    a smaller cell are left to it.
    """
    left, right = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    linked = units[left] @ units[right].T >= threshold
    for other in {int(c) for own in cells for c in own if c < cell}:
        also = np.array([other in own for own in cells])
        linked[np.ix_(also[left], also[right])] = False
    links = np.zeros(len(ids), dtype=np.int64)
    if left[0] == right[0]:
        np.fill_diagonal(linked, False)
        links[left] = linked @ weights[right]
    else:
        links[left] = linked @ weights[right]
        links[right] += weights[left] @ linked
    i, j = np.nonzero(linked)
    return links, ids[_reached(len(ids), left[i], right[j])]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93,
                           deviations: float = BORDER_DEVIATIONS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label link when their cosine reaches ``threshold``. n_links counts the
    linked vectors, component_id is the smallest vec_id reachable and kept marks that vector.
    Without a label, or with null, non-finite or only zero components, a vector links with
    nothing, and so does one with a null id. Equal vectors are compared once and counted each.
    """
    units = stored(_unit_vectors(vectors), "unit-vectors")
    distinct = stored(units.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")),
                      "distinct-vectors")
    alone = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    fitted = _fit_centroids(distinct.withColumnRenamed("id", "vec_id"), distinct.count())
    if fitted is None:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    centroids, dimensions = fitted
    width = border_width(threshold, dimensions, deviations)
    placed = stored(distinct.withColumn("cells", _cells(centroids, width)("unit"))
                    .withColumn("cell", F.explode("cells")), "cells")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    pairs = (placed.join(blocks, ["label", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "n", "unit", "cells"))

    def compare(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        ids, block = group["id"].to_numpy(), group["block"].to_numpy()
        if low != high and len(np.unique(block)) < 2:
            return pa.table({"id": ids[:0], "links": ids[:0], "towards": ids[:0]})
        links, towards = compare_blocks(
            ids, np.stack(group["unit"].to_numpy()), block, group["n"].to_numpy(),
            group["cells"].to_pylist(), group["cell"][0].as_py(), threshold)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "towards": towards[some]})

    compared = stored(pairs.groupBy("label", "cell", "low", "high").applyInArrow(
        compare, "id long, links long, towards long"), "compared")
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("towards").alias("b")))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    of_distinct = (distinct.join(counts, "id", "left")
                   .join(components.withColumnRenamed("node", "id"), "id", "left")
                   .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))
    linked = units.join(of_distinct, ["label", "unit"]).select("vec_id", "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return (alone.join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
