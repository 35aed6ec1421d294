"""Encoding with pieces against the library, and aligned tokens against a plain count; all texts are invented."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rotativa.llm import alignment, jobs, pieces

ODD = [None, "", " ", "  a  b ", "a\n\nb\t c\r\n", "<s> </s> <0x0A> <unk> <|endoftext|>", "▁x", "漢字 é é ﬁ ½", "😀​\x00 ﷽",
       "=" * 3_000, "ab" * 4_000, " " * 900 + "x", "word " * 2_000, "end "]


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    model = SentencePieceProcessor(model_file=model_file())
    made = ["".join(model.id_to_piece(rng.randrange(259, 32_000)).replace("▁", " ") for _ in range(rng.randrange(60)))
            for _ in range(300)]
    made += ["".join(rng.choices("aehint  \n=-.é漢", k=rng.randrange(200))) for _ in range(300)]
    return ODD + made + made[:5]


def test_ids_and_text_equal_the_librarys(spark, texts):
    model = SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.where("doc_id < 50").select("doc_id", pieces.piece_ids(F.col("text"), model_file()).alias("ids"))
    rows = encoded.select("*", pieces.text_of_pieces(F.col("ids"), model_file()).alias("decoded")).collect()
    rows += pieces.encode_and_decode(docs, model_file()).collect()
    assert len(rows) == 50 + len(texts)
    for r in rows:
        expected = model.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (expected, model.decode(expected)), r.doc_id


def test_any_ids_decode_as_in_the_library():
    rng, codec = random.Random(12), pieces.PieceCodec(model_file())
    for _ in range(3_000):
        ids = [rng.randrange(rng.choice([262, 32_000])) for _ in range(rng.randrange(8))]
        assert codec.decode(ids) == codec.model.decode(ids), ids


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    """Token by token, from the tokenizers' own output."""
    a_side = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=model_file())
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    groups, links = {}, {}
    for i, text in enumerate(texts):
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(b_side.id_to_piece(t)[1:-1], 16)]) if b_side.is_byte(t)
                   else b_side.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends = dict(zip(np.cumsum(list(map(len, a_bytes)), dtype=int).tolist(), a))
        b_ends = dict(zip(np.cumsum(list(map(len, b_bytes)), dtype=int).tolist(), b))
        own, found, done = [], [], 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            own.append("|".join(",".join(str(t) for at, t in side.items() if done < at <= end) for side in (a_ends, b_ends)))
            found.append((a_ends[end], b_ends[end]))
            done = end
        groups[i], links[i] = (len(a), len(b), ";".join(own)), found
    count = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {i: (n_a, n_b, len(links[i]), len(links[i]), sum(count[p] == best[p[1]] for p in links[i]),
                sum(count[p] for p in links[i]), own) for i, (n_a, n_b, own) in groups.items()}


@pytest.mark.parametrize("batch", [100, 6_000_000])
def test_aligned_tokens_equal_a_plain_count(spark, texts, monkeypatch, batch):
    monkeypatch.setattr(alignment, "BATCH_CHARACTERS", batch)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(5)
    found = alignment.align_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), model_file())
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_alignment(texts)


def test_tables_without_rows(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    assert jobs.piece_encoded_documents(spark, tmp_dir).count() == 0
    assert jobs.aligned_tokenizers(spark, tmp_dir).count() == 0
