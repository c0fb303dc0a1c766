"""Column expressions for discounts, debt bands and number formatting.

Monetary values never use floating point, where a 30% discount on 90 evaluates to slightly less than 63.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
    when,
)

from dunlake.functions.text import is_blank, read_amount
from dunlake.rules import DEBT_BANDS, TOP_DEBT_BAND

MONEY_TOTAL = "decimal(28,2)"


def has_discount(discount: Column) -> Column:
    """Return true unless the value is null or a no-discount sentinel. Unparseable values still count as a discount."""
    return discount.isNotNull() & ~discount.isin("", "0", "0%", "N/A")


def discount_percent(discount: Column) -> Column:
    """Parse a percentage such as ``30`` or ``15%``. Return 0 if blank or ``N/A``, null if invalid or outside 0..100."""
    percent = read_amount(regexp_replace(discount, r"%\z", ""))
    has_no_discount = is_blank(discount) | discount.isin("0", "0%", "N/A")
    return (
        when(has_no_discount, 0)
        .when(percent.between(0, 100), percent)
        .cast("decimal(5,2)")
    )


def truncate_to_pesos(amount: Column) -> Column:
    """Truncate an amount to whole pesos, rounding toward zero."""
    return amount.cast("bigint")


def amount_due(balance: Column, discount_pct: Column) -> Column:
    """Return the discounted balance in whole pesos, or null if either input is null."""
    # Multiplying by 0.01 is as exact as dividing by 100, and decimal division is much slower.
    return truncate_to_pesos(balance * (100 - discount_pct) * Decimal("0.01"))


def debt_band(amount: Column) -> Column:
    """Return the label of the first band whose upper bound is at least the amount, or null for a null amount."""
    band = when(amount.isNull(), None)
    for upper_bound, label in DEBT_BANDS.items():
        band = band.when(amount <= upper_bound, label)
    return band.otherwise(TOP_DEBT_BAND)


def total(amount: Column) -> Column:
    """Return an aggregate expression that sums the non-null amounts, defaulting to 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def format_thousands(number: Column, separator: str = ",") -> Column:
    """Format an integer with thousands separators, independent of the system locale."""
    formatted = format_number(number, 0)
    return (
        formatted if separator == "," else replace(formatted, lit(","), lit(separator))
    )


def currency(amount: Column, separator: str = ",") -> Column:
    """Format an integer amount as currency, e.g. ``$ 1,234,567``."""
    return concat(lit("$ "), format_thousands(amount, separator))


def decimal_comma(amount: Column) -> Column:
    """Format an amount with a decimal comma, e.g. ``1234,50``, for Spanish-locale spreadsheets."""
    return replace(amount.cast("string"), lit("."), lit(","))
