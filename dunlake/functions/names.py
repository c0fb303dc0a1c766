"""Debtor name normalization for messages and text-to-speech (TTS)."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, upper

from dunlake.functions.text import contains_any, remove_chars
from dunlake.rules import MOJIBAKE_REPLACEMENTS, HONORIFICS

# Characters that are never valid in a name, and additional ones that a TTS engine would read aloud.
_INVALID_CHARS = ".#$/<>*"
_TTS_UNSUPPORTED_CHARS = "0123456789¡!?¿_-{}+"


def clean_name(name: Column) -> Column:
    """Uppercase a name, collapse spaces, and remove invalid characters and leading honorifics."""
    return _strip_titles(remove_chars(upper(name), _INVALID_CHARS), HONORIFICS)


def is_garbled(name: Column) -> Column:
    """Return true if the name contains a known mojibake sequence; false for null."""
    return name.isNotNull() & contains_any(name, MOJIBAKE_REPLACEMENTS)


def speakable_name(name: Column) -> Column:
    """Clean a name for TTS: also repair mojibake, replace ``Ñ`` with ``N``, and remove digits and symbols."""
    # Repair mojibake first, because uppercasing would change the sequences being matched.
    for mojibake, replacement in MOJIBAKE_REPLACEMENTS.items():
        name = replace(name, lit(mojibake), lit(replacement))
    normalized = replace(upper(name), lit("Ñ"), lit("N"))
    titles = [title.replace("Ñ", "N") for title in HONORIFICS]
    return _strip_titles(
        remove_chars(normalized, _INVALID_CHARS + _TTS_UNSUPPORTED_CHARS), titles
    )


def _strip_titles(name: Column, titles: Iterable[str]) -> Column:
    title_pattern = "|".join(map(re.escape, titles))
    leading_titles = rf"^(?: *+(?:{title_pattern})(?= |\z))*+ *+"
    extra_spaces = r" +(?= |\z)"
    return regexp_replace(name, f"{leading_titles}|{extra_spaces}", "")
