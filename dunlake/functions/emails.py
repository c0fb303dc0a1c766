"""Validation and cleaning of email addresses entered manually by agents."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_replace, when

from dunlake.functions.text import contains_any, remove_chars
from dunlake.rules import EMAIL_PLACEHOLDERS

# The contact export replaces addresses containing these placeholders with "0" and strips these characters.
_NO_EMAIL_MARKERS = ("notiene", "nousa", "nobrinda")
_INVALID_CHARS = '#$&";,/<>*'


def is_usable_email(
    address: Column, further_placeholders: Iterable[str] = ()
) -> Column:
    """Return true if an already lowercased address contains ``@`` and no placeholder text."""
    placeholders = [
        *EMAIL_PLACEHOLDERS,
        *(placeholder.lower() for placeholder in further_placeholders),
    ]
    return address.contains("@") & ~contains_any(address, placeholders)


def email_channel(address: Column) -> Column:
    """Return ``EMAIL`` if the field has exactly one ``@``, otherwise ``DELIMITAR`` to flag it for manual splitting."""
    return when(
        length(address) - length(remove_chars(address, "@")) == 1, "EMAIL"
    ).otherwise("DELIMITAR")


def scrub_email(address: Column) -> Column:
    """Lowercase an address and strip list numbering (``1. ``) and invalid characters. Return ``0`` for placeholders."""
    lowercased = lower(address)
    cleaned = remove_chars(regexp_replace(lowercased, r"[1-9]\. ", ""), _INVALID_CHARS)
    return when(contains_any(lowercased, _NO_EMAIL_MARKERS), "0").otherwise(cleaned)
