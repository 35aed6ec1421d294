"""From raw documents to packed training sequences, stage by stage.

Every stage gets what the one before it kept and returns the columns of the documents; the last
returns the packed pieces. ``run`` writes each stage's result and reads it back, so a stage
never runs twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rotativa.llm import decontaminate, packing, repeats, simhash, toxicity
from rotativa.sources.scratch import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the stored labels doesn't take for toxic."""
    model = toxicity.learn(docs, _table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each SimHash group, once; rows without an id stay."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    others = groups.where("doc_id > component_id").select("doc_id").distinct()
    order = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    kept = docs.join(others, "doc_id", "left_anti").select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return kept.withColumn("copy", F.row_number().over(order)).where("copy = 1").select(*columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        cut = cut.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, _table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.tokenised_pieces(docs, tokenizer))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all stored documents that pass every stage."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
