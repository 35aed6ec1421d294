"""Sharding, embeddings, urls and chats on small rows; all rows are invented for these tests."""

import numpy as np

from rotativa.llm import chat, embeddings, sharding, urls


def test_shards_are_balanced_gapless_and_stay_when_the_map_is_edited(spark):
    rows = [(i, "x" * (i * 37 % 500), 7) for i in range(2_000)] + [(5, None, 1), (5, "", 1), (None, "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.shard_documents(docs, shards=4).collect()
    assert len(placed) == len(rows)
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.size for r in placed if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 501
    sized = docs.selectExpr("doc_id", "cast(length(coalesce(text, '')) + 1 as long) as size")
    loads = sharding.slot_loads(sized, "doc_id", "size")
    before = sharding.edit_slot_map(loads, 4)
    after = sharding.edit_slot_map(loads, 5, before)
    old = {r.virtual_slot: r.shard for r in before.collect()}
    moved = [r for r in after.collect() if r.shard != old[r.virtual_slot]]
    assert after.count() == sharding.VIRTUAL_SLOTS
    assert len(moved) < 0.3 * sharding.VIRTUAL_SLOTS


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    made = np.repeat(centres, 6, axis=0) + 0.12 * rng.normal(size=(240, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(made)]
    rows += [(300, rows[0][1], 0), (301, [0.0] * 16, 0), (302, None, 0), (303, [float("nan")] * 16, 0),
             (304, rows[0][1], None), (305, [1.0, None], 0), (306, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[0] <= 300]
    unit = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1)[:, None]
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.any() and [got[r[0]].n_links for r in good] == linked.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 307))


def test_links_are_found_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 100)
    rng = np.random.default_rng(9)
    made = np.repeat(rng.normal(size=(1_000, 24)), 3, axis=0) + 0.22 * rng.normal(size=(3_000, 24))
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(made)]
    got = embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    found = np.zeros(3_000)
    for r in got:
        found[r.vec_id] = r.n_links
    assert linked.sum() > 1_000 and (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.98 * linked.sum()


def test_a_vector_is_in_few_cells_however_many_there_are():
    rng = np.random.default_rng(10)
    for used in (8, 64):  # directions in which the vectors spread, of 64
        vectors = rng.normal(size=(4_000, used)) @ np.linalg.qr(rng.normal(size=(64, used)))[0].T
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        moved = vectors + 0.36 * np.linalg.norm(vectors, axis=1)[:, None] * vectors[::-1]
        moved /= np.linalg.norm(moved, axis=1)[:, None]
        close = (moved * vectors).sum(axis=1) >= 0.93
        width = embeddings.border_width(0.93, embeddings.dimensions_used(vectors))
        centroids = embeddings.spherical_kmeans(vectors, 100, 5)
        own = [set(embeddings.cells_of(v, centroids, width)) for v in vectors]
        others = [set(embeddings.cells_of(v, centroids, width)) for v in moved]
        assert close.sum() > 1_000 and np.mean([bool(a & b) for a, b in zip(own, others)], where=close) >= 0.98
        assert np.mean([len(cells) for cells in own]) < 8


def test_urls_by_a_vocabulary_of_ones_own(spark, tmp_path):
    (tmp_path / "terms.csv").write_text("term,category,weight\nmoho,mould,strict\nrojo,colour,soft\nazul,colour,soft\nñu,animal,strict\n")
    rows = ["http://a.org/moho", "http://a.org/mohoso", "http://a.org/rojo-rojo", "http://rojo.org/AZUL", "http://ñu.org", "http://a.org/casino"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")

    def blocked(**options):
        terms = urls.read_terms(tmp_path / "terms.csv", **options)
        return {r.page_id for r in urls.judge_urls(pages, terms=terms).collect() if r.verdict == "block"}

    assert blocked() == {0, 3, 4}
    assert blocked(categories=["colour"]) == {3}
    assert set(urls.read_terms().strict).isdisjoint(urls.read_terms().soft)


def test_urls_by_rule_and_by_vocabulary(spark):
    rules = [urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/")]
    rows = ["http://A.Example.NET/en/x?casino", "http://a.net/en", "http://net?x", "http://my-casino.org/", "http://occasino.org/",
            "http://odds.org/", "http://bonus-bets.org/", None, "", "casino", "http://x.org#discount-meds"]
    got = {r.page_id: r for r in urls.judge_urls(
        spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()}
    assert [got[i].verdict for i in range(len(rows))] == [
        "allow", "block", "allow", "block", "allow", "allow", "block", "allow", "allow", "block", "block"]
    assert (got[0].host, got[0].path, got[0].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert (got[2].host, got[2].path, got[2].rule) == ("net", "", None)


def test_each_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 300, "ann", None),
             (2, 0, None, "lost"), (2, None, "cy", "no number")]
    got = {(r.conv_id, r.participant, r.part): r for r in chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {k[:2] for k in got} == {(1, "ann"), (1, "bob"), (2, "cy")}
    ann = got[1, "ann", 0]
    assert [ann.text[s.start:s.end] for s in ann.learned] == ["Hi<|end|>\n"]
    assert ann.text.startswith("<|system|>\nBe brief.") and "<|user name=bob|>\nHello" in ann.text
