"""Jobs without a SQL form, checked against straightforward Python versions."""

import html
import itertools
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from rotativa.plans import common, headline_jobs, stream_jobs
from rotativa.sources.lake import Lake
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lake_dir():
    return os.path.join(data_dir(), "sf0.01")


def test_near_duplicates_match_all_pairs(spark, lake_dir):
    rows = common.silver(spark, lake_dir).select("date", "title_clean", "tokens_clean").collect()
    items = {}
    for r in rows:
        if r.title_clean is None:
            continue
        s = frozenset(t for t in r.tokens_clean if t != "")
        if len(s) >= 3:
            items[(r.date, r.title_clean)] = s
    by_date = defaultdict(list)
    for (d, t), s in items.items():
        by_date[d].append((t, s))
    expected = set()
    for d, group in by_date.items():
        for (ta, sa), (tb, sb) in itertools.combinations(sorted(group), 2):
            if 5 * len(sa & sb) >= 4 * len(sa | sb):
                expected.add((d, ta, tb))
    got = headline_jobs.near_duplicate_headlines(spark, lake_dir).collect()
    assert {(r.date, r.title_a, r.title_b) for r in got} == expected
    for r in got:
        sa, sb = items[(r.date, r.title_a)], items[(r.date, r.title_b)]
        assert abs(r.similarity - len(sa & sb) / len(sa | sb)) < 1e-12


def test_story_clusters_match_union_find(spark, lake_dir):
    rows = common.silver(spark, lake_dir).select("date", "title_clean", "bigrams").collect()
    nodes = {}
    for r in rows:
        if r.title_clean is not None and r.bigrams:
            nodes[(r.date, r.title_clean)] = r.bigrams
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_with_pair = {}
    for (d, t), pairs in nodes.items():
        for p in pairs:
            if p.startswith(" ") or p.endswith(" "):
                continue
            key = (d, p)
            if key in first_with_pair:
                a, b = find(first_with_pair[key]), find((d, t))
                if a != b:
                    parent[a] = b
            else:
                first_with_pair[key] = (d, t)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = set()
    for group in members.values():
        cid = min(t for _, t in group)
        for d, t in group:
            expected.add((d, t, cid, len(group)))
    got = headline_jobs.story_clusters(spark, lake_dir).collect()
    assert {(r.date, r.title_clean, r.cluster_id, r.cluster_size) for r in got} == expected


def _local(tag):
    """(local name, whether the namespace is none or Atom's) of an element tag."""
    ns, _, name = tag[1:].partition("}") if tag.startswith("{") else ("", "", tag)
    return name, ns in ("", "http://www.w3.org/2005/Atom")


def _python_entries(payload):
    """Entry titles of an RSS or Atom payload, or None when it is not a readable feed."""
    if payload is None:
        return None
    try:
        root = ET.fromstring(payload.encode("utf-8"))
    except ET.ParseError:
        return None
    tag = root.tag.split("}")[-1]
    if tag == "rss":
        entries = [e for e in root.iter() if e.tag == "item"]
    elif tag == "feed":
        entries = [e for e in root if e.tag.split("}")[-1] == "entry"]
    else:
        return None
    out = []
    for e in entries:
        titles = [c for c in e if _local(c.tag) == ("title", True)]
        out.append(titles[0].text.strip(" \t\r\n") if titles and titles[0].text is not None
                   else ("" if titles else None))
    return out


def _python_page_title(doc):
    head = re.split(r"(?i)</head\s*>|<body\b|<svg\b", doc, maxsplit=1)[0]
    m = re.search(r"(?is)<title\b[^>]*>(.*?)</title\s*>", head)
    if not m:
        return None
    text = html.unescape(m.group(1)).replace("\xa0", " ")
    return " ".join(text.split())


def test_stream_topic_counts_equal_batch_counts(spark, lake_dir):
    from pyspark.sql import functions as F

    from rotativa.operators import cleaning, counting, ingest

    lake = Lake(spark, lake_dir)
    bronze = ingest.feeds_to_bronze(lake.feed_payloads(), lake.feed_aliases())
    batch = counting.topic_counts(cleaning.bronze_to_silver(bronze, common.stop_words_of(lake)))
    batch = batch.select(F.to_date("date").alias("date"), "newspaper", "topic", "topic_count")
    streamed = stream_jobs.stream_topic_counts(spark, lake_dir)
    assert Counter(map(tuple, batch.collect())) == Counter(map(tuple, streamed.collect()))
