"""Normalization of zone names across operators."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim, when

from farehouse.functions.columns import Expression

_NUMBERED_ZONE_PATTERN = r"\A(?:zona|zone|z)\s*+-?\s*+0?([0-9]{1,2})(?<![0-9]{3})\z"


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each precomposed lower-case Latin, Greek or Cyrillic letter to its base letter."""
    letters = map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)])
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in letters
        if letter.islower()
    }
    return {letter: chars[0] for letter, chars in decomposed.items() if len(chars) > 1}


def strip_accents(lower_text: Expression) -> Column:
    """Remove precomposed and combining accents from lower-case text."""
    accent_map = _build_accent_map()
    translated = translate(
        lower_text, "".join(accent_map), "".join(accent_map.values())
    )
    return regexp_replace(translated, r"\p{Mn}", "")


def zone_key(text: Expression) -> Column:
    """Normalize a zone name to its canonical form.

    ``Zona 7``, ``Z07`` and ``zone-7`` become ``zona 7``. Place names are lower-cased and stripped
    of accents.
    """
    lower_text = lower(trim(text))
    return when(
        lower_text.rlike(_NUMBERED_ZONE_PATTERN),
        regexp_replace(lower_text, _NUMBERED_ZONE_PATTERN, "zona $1"),
    ).otherwise(strip_accents(lower_text))
