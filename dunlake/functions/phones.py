"""Validation and normalization of Colombian phone numbers, which are always handled as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, when

from dunlake.functions.text import any_of, first_token, if_blank, lookup_label
from dunlake.rules import (
    AREA_PLACES,
    CAMPAIGN_PHONES,
    DEFAULT_PLACE,
    WIDE_PHONES,
    PhoneKind,
    PhoneRanges,
)


def is_phone(
    number: Column,
    kind: PhoneKind = PhoneKind.ANY,
    ranges: PhoneRanges = CAMPAIGN_PHONES,
) -> Column:
    """Return true if the number has exactly ten digits and is in range for ``kind``; null for null."""
    bounds = {
        PhoneKind.MOBILE: [ranges.mobile],
        PhoneKind.LANDLINE: [ranges.landline],
        PhoneKind.ANY: ranges,
    }[kind]
    # Equal-length digit strings sort in numeric order, so no cast is needed.
    return any_of(
        number.between(str(low), str(high)) for low, high in bounds
    ) & number.rlike(r"^[0-9]{10}\z")


def is_wide_phone(number: Column) -> Column:
    """Validate a mobile or landline against the wide bounds, which include the first numbers of each range."""
    return is_phone(number, ranges=WIDE_PHONES)


def is_old_landline(number: Column) -> Column:
    """Return true for legacy seven- and eight-digit numbers, which can no longer be dialed as is."""
    return number.rlike(r"^[0-9]{7,8}\z")


def area_digit(place: Column) -> Column:
    """Look up the area code for a ``REGION/TOWN`` string. Blanks default to the capital; unknown regions give null."""
    digit_by_region = {
        region: digit for digit, regions in AREA_PLACES.items() for region in regions
    }
    return lookup_label(
        first_token(if_blank(place, DEFAULT_PLACE), "/"), digit_by_region
    )


def normalize_landline(number: Column, area_code: Column) -> Column:
    """Convert a legacy landline to the ten-digit format. Eight-digit numbers already include the area code."""
    return concat(lit("60"), when(length(number) == 7, area_code).otherwise(""), number)
