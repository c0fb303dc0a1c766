"""Parsing and cleaning of raw string columns. Malformed values parse to null."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    when,
)

# Java's "$" also matches before a final line break, so these patterns end in \z.
_AMOUNT_PATTERN = r"^ *-?[0-9]{1,12}(?:\.[0-9]{1,2})? *\z"
_INTEGER_PATTERN = r"^ *-?[0-9]{1,9} *\z"
_YEAR_FIRST_PATTERN = r"^ *(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?: |\z)"
_DAY_FIRST_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?:19|20)[0-9]{2}(?: |\z)"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def if_blank(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def remove_chars(text: Column, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters``."""
    if len(characters) <= 2:
        # F.replace operates on bytes and is twice as fast as a regex for this few characters.
        return reduce(lambda acc, char: replace(acc, lit(char)), characters, text)
    return regexp_replace(text, f"[{re.escape(characters)}]", "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the literal substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label in a small mapping; null if the code is unmapped."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(labels.items()))), code
    )


def recode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, leaving unmapped codes unchanged."""
    return coalesce(lookup_label(code, labels), code)


def first_token(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is no separator."""
    return substring_index(text, separator, 1)


def last_token(text: Column, separator: str) -> Column:
    """Return the text after the last separator, or the whole string if there is no separator."""
    return substring_index(text, separator, -1)


def concat_non_blank(separator: str, columns: Iterable[Column]) -> Column:
    """Concatenate the non-blank values with ``separator``; an empty string if there are none."""
    return concat_ws(separator, *map(blank_to_null, columns))


def is_amount(text: Column) -> Column:
    """Return true for a valid amount: an optional minus sign, up to twelve digits and up to two decimal places."""
    return text.rlike(_AMOUNT_PATTERN)


def read_amount(text: Column) -> Column:
    """Parse a decimal amount. Ambiguous formats (thousands separators, currency, scientific notation) give null."""
    return when(is_amount(text), text).cast("decimal(18,2)")


def read_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits with an optional minus sign."""
    return when(text.rlike(_INTEGER_PATTERN), text).cast("int")


def read_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``d/M/yyyy`` date from 1900 to 2099, ignoring any space-separated suffix."""
    date_str = first_token(ltrim(text), " ")
    month = last_token(substring_index(date_str, "/", 2), "/")
    reordered = concat_ws(
        "-", last_token(date_str, "/"), month, first_token(date_str, "/")
    )
    return (
        when(text.rlike(_DAY_FIRST_PATTERN), reordered)
        .when(text.rlike(_YEAR_FIRST_PATTERN), date_str)
        .try_cast("date")
    )
