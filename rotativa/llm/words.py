"""Words of letters, split fast enough for whole corpora."""

from __future__ import annotations

_LETTERS = bytes(b if chr(b).isalpha() or b >= 0x80 else 32 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """The lower-cased words in UTF-8; ASCII characters other than letters separate them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
