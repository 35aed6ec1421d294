"""Whole-table runs of the operators: each takes (spark, folder of stored tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.llm import (alignment, chat, decontaminate, embeddings, language, packing, periodic, pieces,
                          repeats, sharding, simhash, toxicity, urls)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes; shards do not grow by a key rule."""
    return (sharding.shard_documents(_table(spark, root, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


#: Hosts and sections that are settled by hand, whatever words their addresses hold.
URL_RULES = (urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"),
             urls.Rule("block", "example.com/de/"), urls.Rule("allow", "org/fr/"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the url of every page, by rule or else by vocabulary."""
    return urls.judge_urls(_table(spark, root, "pages"), URL_RULES)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens; ``ids_crc32`` identifies the ids."""
    cut = packing.tokenised_pieces(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return packing.pack_pieces(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps after 50-word passages of earlier documents are taken out."""
    kept = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and number of edits."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _hash_share(parts: int) -> Column:
    """A document's part by the checksum of its id, to hold rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from four fifths of the ids; the others stay held out."""
    return toxicity.learn(docs.where(_hash_share(5) != 0), labels.where(_hash_share(5) != 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, root, "labels"))
    return (docs.select("doc_id", (_hash_share(5) == 0).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language.learn(docs.where(_hash_share(3) != 1))
    return language.identify_languages(docs, model).withColumn("held_out", _hash_share(3) == 1)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings whose cosine is at least 0.93."""
    return embeddings.near_duplicate_vectors(_table(spark, root, "embeddings"), threshold=0.93)


def rotated_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text from each participant's point of view."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def piece_encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again, as checksums of both."""
    found = pieces.encode_and_decode(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their links are."""
    aligned = alignment.align_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                                     _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the one with most periods, and checksums.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the
    text that is left when each run keeps one period.
    """
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    more = "a.length * b.period > b.length * a.period"  # exact, where a quotient would be rounded
    longest = F.expr(f"reduce(runs, cast(null as struct<start:long,length:long,period:long>), "
                     f"(a, b) -> if(a is null or not ({more} or a.length * b.period = b.length * a.period), b, a))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.*", F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
