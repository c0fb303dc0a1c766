"""Column expressions for payment references and account numbers, whose formatting varies by source system."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_replace, when

from dunlake.functions.text import blank_to_null, remove_chars


def clean_account(account: Column) -> Column:
    """Remove hyphens from an account number for display in campaigns."""
    return remove_chars(account, "-")


def account_key(account: Column) -> Column:
    """Build the join key for all tables: strip periods and hyphens, keep leading zeros, and return null if blank."""
    return blank_to_null(remove_chars(account, ".-"))


def strip_letters(text: Column) -> Column:
    """Remove the uppercase letters and asterisks that the creditor uses to tag IDs and phone numbers."""
    return regexp_replace(text, "[A-Z*]", "")


def composite_key(first_id: Column, second_id: Column) -> Column:
    """Concatenate two IDs with a hyphen, returning null if either is null.

    This key is for spreadsheet lookups; jobs group by the underlying ID columns.
    """
    return concat(first_id, lit("-"), second_id)


def payment_reference(origin: Column, account: Column, reference: Column) -> Column:
    """Return the payment reference, using the account number for residential (``RR``) accounts."""
    return when(origin == "RR", account).otherwise(reference)


def reference_label(reference: Column) -> Column:
    """Label a payment reference as present or missing, based on whether it meets the minimum valid length."""
    return when(length(reference) > 3, "Con referencia").otherwise("Sin Referencia")
