"""URL filter: host and path rules first, then a weighted vocabulary of spam and adult terms.

All terms are searched at once with an Aho-Corasick automaton. A hit counts only where the
term is not part of a longer word. One strict term rejects a URL; soft terms, which also
occur in harmless addresses, reject it only when several different ones occur.
"""

from __future__ import annotations

import csv
import functools
from collections.abc import Collection, Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: The vocabulary that comes with the library: term, category, language and weight, strict or soft.
TERMS_FILE = Path(__file__).with_name("url_terms.csv")


class Terms(NamedTuple):
    """``strict`` terms reject a URL alone; each ``soft`` one also occurs in harmless addresses."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]


def read_terms(path: str | Path = TERMS_FILE, categories: Collection[str] | None = None) -> Terms:
    """The terms of a CSV file with the columns ``term`` and ``weight``, or those of some categories."""
    with open(path, encoding="utf-8", newline="") as file:
        rows = [row for row in csv.DictReader(file) if categories is None or row["category"] in categories]
    return Terms(*(tuple(row["term"] for row in rows if row["weight"] == weight) for weight in Terms._fields))


class Rule(NamedTuple):
    """``pattern`` is host, slash and path start; it holds for the host and all its subdomains."""

    verdict: str
    pattern: str


@functools.lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def vocabulary_blocks(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int) -> bool:
    """Whether the terms in ``url`` reject it: one strict or ``soft_hits`` different soft ones."""
    text = (url or "").lower()
    if not text or not (strict or soft):
        return False
    seen = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        start = end - len(term) + 1
        if (start and text[start - 1].isalpha()) or (end + 1 < len(text) and text[end + 1].isalpha()):
            continue
        if is_strict:
            return True
        seen.add(term)
    return len(seen) >= soft_hits


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(verdict, pattern) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        domain, _, start = rule.pattern.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))) \
            .otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), terms: Terms | None = None, soft_hits: int = 2) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages``; verdict is allow or block.

    The longest rule that fits decides; without one, the vocabulary does, by default the library's own. A null or empty url, or
    one without ``://``, has an empty host and path, so no rule fits it; null and empty urls are
    allowed. Repeated rows are judged one by one, and an empty table gives an empty result. Html and other columns are not read.
    """
    strict, soft = terms or read_terms()

    @pandas_udf("boolean")
    def blocked(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: vocabulary_blocks(url, strict, soft, soft_hits)).astype(bool)

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         blocked("url").alias("blocked"))
    rule = _longest_rule(F.col("host"), F.col("path"), rules)
    return (parts.withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.pattern").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
