"""Page titles as readers see them, from the spellings that clients send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded_title(page: Column | str) -> Column:
    """``page`` with each ``%`` and two hex digits replaced by that byte, once.

    The bytes are read as UTF-8; if they aren't valid, the page stays as it is. A ``%``
    without two hex digits stays, and so do ``+`` and ``_``.
    """
    page = F.col(page) if isinstance(page, str) else page
    parts = F.regexp_extract_all(page, F.lit("(?s)%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    encoded = F.transform(parts, lambda t: F.when(t.rlike("^%."), F.substring(t, 2, 2)).otherwise(F.hex(t)))
    text = F.unhex(F.array_join(encoded, "")).cast("string")
    return F.when(page.contains("%") & F.is_valid_utf8(text), text).otherwise(page)


def folded_title(page: Column | str) -> Column:
    """The decoded title in lower case: equal for spellings that differ only by encoding or letter case."""
    return F.lower(decoded_title(page))


#: A character of a script that puts no spaces between words, or a run of other letters, marks and digits.
_WORD = r"[\p{L}\p{M}\p{N}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+"


def title_words(page: Column | str) -> Column:
    """The words of the folded title, in order; each Han, Hiragana or Katakana character is one."""
    return F.regexp_extract_all(folded_title(page), F.lit(_WORD), F.lit(0))
