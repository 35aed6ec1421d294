"""The corpus pipeline from stored documents to packed sequences."""

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_narrow_the_documents_and_pack_what_is_left(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) > 0.5 * len(ids), name
        ids = left
    packed, ends = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect(), {}
    assert {r.doc_id for r in packed} == ids
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
