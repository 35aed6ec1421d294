"""Headline text normalisation as Spark column expressions.

The steps follow the daily cleaning job: delete every character outside an alphabet,
lower-case, collapse white space, split on spaces, drop stop words, pair adjacent tokens.
All of it is built from JVM functions (``regexp_replace``, ``split``, ``filter``,
``zip_with``), so no row ever crosses into Python.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned title may keep: ASCII letters and digits, the space, and the
# precomposed Spanish letters with acute accent or tilde in both cases. They are spelled out because
# regular expressions look single characters up in one table, but try ranges one after another.
SPANISH_ALPHABET = f"{string.ascii_letters}{string.digits}áéíóúñÁÉÍÓÚÑ "


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_characters(col, alphabet: str = SPANISH_ALPHABET) -> Column:
    """Delete (not replace) every character outside ``alphabet``: '1.500' -> '1500', 'a-b' -> 'ab'."""
    return F.regexp_replace(_col(col), f"[^{alphabet}]", "")


def collapse_spaces(col) -> Column:
    """Turn each run of white space into one space. Nothing is trimmed."""
    return F.regexp_replace(_col(col), r"\s+", " ")


def clean_title(col, alphabet: str = SPANISH_ALPHABET) -> Column:
    """Strip characters, lower-case, collapse spaces. Null stays null; cleaning is idempotent."""
    return collapse_spaces(F.lower(strip_characters(col, alphabet)))


def tokenize(col) -> Column:
    """Split a cleaned title on spaces the way Spark ML's ``Tokenizer`` does.

    Trailing empty pieces are dropped but a leading one is kept, except that the empty
    string gives ``['']``: '' -> [''], ' ' -> [], ' a b ' -> ['', 'a', 'b']. Null gives [].
    """
    c = _col(col)
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), empty_strings())
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", empty_strings())
            .otherwise(F.split(trimmed, " ", -1)))


def stop_set(words: Iterable[str | None]) -> list[str]:
    """Lower-cased, null-free, sorted set of stop words, ready for an ``isin`` literal."""
    return sorted({w.lower() for w in words if w is not None})


def remove_stopwords(tokens, words: list[str], case_sensitive: bool = False) -> Column:
    """Keep tokens not in ``words``, in order and with repeats (``isin`` compiles to ``InSet``)."""
    if case_sensitive:
        return F.filter(_col(tokens), lambda w: ~w.isin(words))
    lowered = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda w: ~F.lower(w).isin(lowered))


def ngrams(tokens, n: int = 2) -> Column:
    """Adjacent tokens joined by one space, like Spark ML's ``NGram``; [] when too short."""
    t = _col(tokens)
    if n < 1:
        raise ValueError("n must be at least 1")
    length = F.greatest(F.size(t) - (n - 1), F.lit(0))
    if n == 1:
        return t
    parts = [F.slice(t, i + 1, length) for i in range(n)]
    if n == 2:
        return F.zip_with(parts[0], parts[1], lambda a, b: F.concat(a, F.lit(" "), b))
    zipped = F.arrays_zip(*parts)
    return F.transform(zipped, lambda s: F.concat_ws(" ", *[s[str(i)] for i in range(n)]))


def bigrams(tokens) -> Column:
    return ngrams(tokens, 2)


def has_letter_or_digit(col) -> Column:
    """True when the text keeps at least one letter or digit after cleaning."""
    return _col(col).rlike("[a-z0-9áéíóúñ]")
