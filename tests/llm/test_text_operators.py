"""Operators on documents against brute force, round trips and held-out accuracy, odd rows included.

All texts are invented for these tests.
"""

import os
import random
import time

import numpy as np
import pytest

from rotativa.llm import decontaminate, language, packing, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, `row` int, lang string"


def words(rng, n, vocabulary=2_000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    passage, short = words(rng, 60), words(rng, 50)
    texts = [None, "", "  \n", "one", "ab cd", "tick " * 120, "tick " * 70 + words(rng, 30)]
    texts += [words(rng, rng.randrange(5, 300)) for _ in range(25)]
    texts += [f"{words(rng, 20)}\n{passage} {words(rng, 9)}", f"{passage}\t{words(rng, 70)}", passage, passage]
    texts += [f"{words(rng, 12)} {short} {words(rng, 12)}", f"x {short}", words(rng, 6_000)]
    return [(i, text, i, None) for i, text in enumerate(texts)] + [(30, texts[30], 1, None), (None, passage, 2, None)]


def test_simhash_groups_match_all_pairs(spark, documents):
    rows = simhash.near_duplicate_groups(spark.createDataFrame(documents, SCHEMA)).collect()
    assert len(rows) == len(documents)
    prints = {r.doc_id: r.fingerprint & (2 ** 64 - 1) for r in rows if r.doc_id is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert all(r.component_id == group[r.doc_id] for r in rows if r.doc_id is not None)


@pytest.mark.parametrize("large", [2, 512])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, large):
    rng = random.Random(1)
    start, prints = rng.getrandbits(64), set()
    while len(prints) < 60:
        prints.add(start := start ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * rng.randrange(2))
    prints = np.array(sorted(prints), dtype=np.uint64)
    bucket, ids = np.zeros(len(prints), np.int64), np.arange(len(prints))
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", large)
    links = simhash._bucket_links(bucket, prints, ids, 2)
    found = simhash._forest(len(ids), links["a"].to_numpy(), links["b"].to_numpy())
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert np.array_equal(found, simhash._forest(len(ids), i, j))


@pytest.mark.parametrize("most_frequent", [1, 40, 10_000])
def test_repeats_match_all_windows(spark, documents, monkeypatch, most_frequent):
    monkeypatch.setattr(repeats, "MOST_FREQUENT_PHRASES", most_frequent)
    docs = [d for d in documents if d[0] is not None]
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        own = (text or "").split()
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), doc_id)
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < doc_id for j in range(i, i + 50)}
        expected[doc_id] = [w for j, w in enumerate(own) if j not in gone]
    rows = repeats.remove_repeats(spark.createDataFrame(documents, SCHEMA)).collect()
    assert len(rows) == len(documents)
    for r in rows:
        if r.doc_id is not None:
            assert (r.text or "").split() == expected[r.doc_id], r.doc_id
            assert r.n_words - r.n_removed == len(expected[r.doc_id])
    assert sum(r.n_removed > 0 for r in rows) >= 4


def test_leaks_survive_edits_and_clean_text_has_none(spark):
    rng = random.Random(5)
    items = [(i, " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 9)))
                          for _ in range(30))) for i in range(20)]
    edited = list(items[4][1])
    edited[30], edited[60] = "?", ""
    docs = [(0, f"before {items[3][1].upper()} after"), (1, "".join(edited)), (2, "nothing to see " * 40), (3, None), (4, ""),
            (5, items[3][1][:60])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 3), (1, 4)}
    assert (found[0, 3].start, found[0, 3].edits, found[1, 4].edits) == (7, 0, 2)
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}


def edits_within(item: str, text: str) -> int:
    """The fewest edits that make the item a part of the text, by the whole alignment matrix."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, above = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_equal_a_full_alignment():
    rng = random.Random(21)

    def made(n: int) -> str:
        return "".join(rng.choices(["a", "b", "c d", "__________", "e" * 9, "\u0161x"], k=n))

    items = [(i, made(rng.randrange(3, 25)).strip()) for i in range(40)]
    index = decontaminate.ItemIndex(items)
    found = 0
    for _ in range(90):
        inner = list(rng.choice(items)[1])
        for _ in range(rng.randrange(4)):
            inner[rng.randrange(len(inner))] = rng.choice(["", "z", "__"])
        text = made(6) + "".join(inner) + made(6)
        leaks = {leak.item_id: leak.edits for leak in index.search(text)}
        expected = {i: edits_within(item, text) for i, item in items}
        assert leaks == {i: n for i, n in expected.items() if n <= index.edits[i]}
        found += len(leaks)
    assert found > 60


def test_blanks_to_fill_in_do_not_stall_on_a_line():
    rng = random.Random(22)
    items = [(i, f"{words(rng, 12)} {'_' * rng.randrange(10, 40)} {words(rng, 12)}") for i in range(200)]
    index = decontaminate.ItemIndex(items)
    start = time.perf_counter()
    found = index.search("_" * 10_000 + items[7][1] + "_" * 10_000)
    assert [leak.item_id for leak in found] == [7] and time.perf_counter() - start < 1


def test_packing_is_gapless_whole_and_near_the_bound(spark):
    rng = random.Random(2)
    lengths = [rng.randrange(1, 1025) for _ in range(3_000)]
    rows = packing.pack_pieces(spark.createDataFrame([(n,) for n in lengths], "length long"), group_pieces=500).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    bound = packing.lower_bound(np.array(lengths), 1024)
    assert sum(lengths) / 1024 <= bound <= len(sequences) <= 1.02 * bound


def test_lower_bound_counts_pieces_that_cannot_share():
    assert packing.lower_bound(np.array([600] * 7), 1024) == 7
    assert packing.lower_bound(np.array([400] * 9), 1024) == 5


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a <|endoftext|> b<|endoftext|>", "Déjà vu — 12 <b>!\n\n  x", "  ", "a" * 5_000, "many words " * 900, "😀​\x00 ﷽", "\n" * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in packing.tokenised_pieces(docs, path).orderBy("doc_id", "piece").collect():
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length <= 1024
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    exact = Tokenizer.from_file(path)
    assert got == {i: [*exact.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_language_of_held_out_text(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["stru", "ench", "gt"]}
    made = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40)), lang)
            for i in range(60) for lang in [rng.choice(list(sounds))]]
    made += [(-1, "ᚠᚢᚦ ᚬᚱᚴ", "rare"), (103, "ᚴᚱ ᚦᚢᚬ", "rare")]  # one short text to learn from
    model = language.learn(spark.createDataFrame(made, "doc_id long, text string, lang string").where("doc_id < 40"))
    odd = [(100, None, None), (101, "12 !?", None), (102, "漢字", None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made)
    assert [found[i].lang_pred for i in (100, 101)] == ["und", "und"] and found[102].lang_pred in {*sounds, "rare"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_of_held_out_text(spark):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    docs = [(i, words(rng, 60) + (" nastyword vileword nastyword" if i % 5 == 0 else "")) for i in range(600)]
    table = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    model = toxicity.learn(table.where("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert scores[900] == scores[901] < 0.5
