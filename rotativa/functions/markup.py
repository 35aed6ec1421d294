"""XML/HTML helpers as Spark column expressions: entity decoding, root element, URL host."""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_references() -> dict[str, str]:
    """Named references decoded in titles: the five XML ones, &nbsp; as a plain space, and
    every HTML 4 named reference of a Latin letter or Spanish punctuation mark (taken from Python's HTML entity table)."""
    table = {"amp": "&", "quot": '"', "apos": "'", "lt": "<", "gt": ">", "nbsp": " "}
    for name, cp in name2codepoint.items():
        ch = chr(cp)
        if (ch.isalpha() and 0xC0 <= cp <= 0x17F) or ch in "¿¡«»":
            table[name] = ch
    return table


def all_references() -> dict[str, str]:
    """Every named reference of the HTML standard that ends in a semicolon."""
    return {name[:-1]: characters for name, characters in html5.items() if name.endswith(";")}


def codepoint_to_string(n: Column) -> Column:
    """The character with Unicode code point ``n`` (decoded from its UTF-32 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")


def _is_character(n: Column) -> Column:
    """Whether ``n`` is the code point of a character: in range and no surrogate."""
    return n.between(1, 0xD7FF) | n.between(0xE000, 0x10FFFF)


def decode_entities(col, references: dict[str, str] | None = None) -> Column:
    """Decode named and numeric character references (``&amp;``, ``&aacute;``, ``&#233;``, ``&#xE9;``).

    The text is split on '&'; each piece after the first starts with at most one reference,
    which is decoded in place. Names that ``references`` (``title_references`` by default) lacks stay
    as written. One pass, so '&amp;#233;' becomes '&#233;' and not 'é'.
    """
    names = F.create_map(*[F.lit(x) for pair in sorted((references or title_references()).items()) for x in pair])
    # numbers that stand for a character of Windows' Latin code page
    latin = {n: bytes([n]).decode("cp1252", "ignore") for n in range(0x80, 0xA0)}
    numbers = F.create_map(*[F.lit(x) for pair in latin.items() if pair[1] for x in pair])
    pieces = F.split(_col(col), "&", -1)

    def piece(p: Column) -> Column:
        rest = F.substring(p, F.locate(";", p) + 1, F.lit(1 << 30))
        decimal = F.regexp_extract(p, r"^#0*([0-9]{1,7});", 1)
        hexadecimal = F.regexp_extract(p, r"^#[xX]0*([0-9A-Fa-f]{1,6});", 1)
        number = F.when(decimal != "", decimal.try_cast("int")).when(
            hexadecimal != "", F.conv(hexadecimal, 16, 10).try_cast("int"))
        character = F.coalesce(F.try_element_at(numbers, number), F.when(_is_character(number), codepoint_to_string(number)))
        name = F.regexp_extract(p, r"^([A-Za-z][A-Za-z0-9]*);", 1)
        decoded = F.when(p.startswith("#"), character).when(name != "", F.try_element_at(names, name))
        return F.coalesce(F.concat(decoded, rest), F.concat(F.lit("&"), p))

    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.concat(F.element_at(pieces, 1), F.array_join(F.transform(rest, piece), ""))


def squash_spaces(col) -> Column:
    """Unicode white-space runs to one space, trimmed at both ends."""
    return F.trim(F.regexp_replace(_col(col), r"(?U)\s+", " "))


# The first element name after the XML declaration, processing instructions, comments and
# a document type declaration.
_ROOT_PATTERN = r"(?s)^\x{FEFF}?\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<([A-Za-z_][\w.:-]*)"


def qualified_root(col) -> Column:
    """Name of the document's root element as written; '' when none."""
    return F.regexp_extract(_col(col), _ROOT_PATTERN, 1)


def root_element(col) -> Column:
    """Name of the document's root element, without a namespace prefix; '' when none."""
    return F.regexp_replace(qualified_root(col), r"^[^:]*:", "")


def url_host(col) -> Column:
    """Lower-cased host of a URL, without user info, port or a leading 'www.'."""
    host = F.regexp_extract(_col(col), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def utc_day(col) -> Column:
    """'yyyy-MM-dd' of a timestamp's UTC day, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(col), F.current_timezone()), "yyyy-MM-dd")
