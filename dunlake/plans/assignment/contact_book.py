"""Maintain the agency's contact book: every phone ever seen for an account, and whether the creditor confirmed it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from dunlake.functions.accounts import account_key
from dunlake.functions.phones import is_wide_phone
from dunlake.operators.contacts import unpivot_phones
from dunlake.plans.assignment.lines import repair_legacy_landlines, extract_valid_phones
from dunlake.schemas import SLOTS_AND_OWN_LINE
from dunlake.sources.store import TableStore

CONTACT_BOOK_TABLE = "contact_book"

# Sources in priority order. An account/phone pair is attributed to the highest-priority source that ever listed it.
_SOURCES = ["portfolio", "valid", "repaired"]


def add_portfolio_phones(store: TableStore, portfolio: DataFrame) -> None:
    """Merge the agency's existing portfolio phones into the contact book. This operation is idempotent."""
    accounts = portfolio.withColumn("cuenta", account_key(col("cuenta"))).filter(
        col("cuenta").isNotNull()
    )
    phones = unpivot_phones(
        accounts, SLOTS_AND_OWN_LINE, is_wide_phone
    ).withColumnRenamed("contact", "dato")
    store.fold_in(
        CONTACT_BOOK_TABLE, _entries(phones, "portfolio"), _deduplicate_account_phones
    )
    store.commit()


def upsert_creditor_phones(store: TableStore, raw: DataFrame) -> None:
    """Upsert the creditor's valid and repaired phones and mark them as confirmed. Entries are never deleted."""
    entries = _entries(extract_valid_phones(raw), "valid").unionByName(
        _entries(repair_legacy_landlines(raw), "repaired")
    )
    store.fold_in(CONTACT_BOOK_TABLE, entries, _deduplicate_account_phones)
    store.commit()


def read_contact_book(store: TableStore) -> DataFrame:
    """Read the contact book, with one row per account and phone."""
    first_source = lit(_SOURCES)[col("source_no")].alias("first_source")
    return store.read(CONTACT_BOOK_TABLE).select(
        "account", "phone", first_source, "confirmed"
    )


def _entries(phones: DataFrame, source: str) -> DataFrame:
    return phones.select(
        col("cuenta").alias("account"),
        col("dato").alias("phone"),
        lit(_SOURCES.index(source)).alias("source_no"),
        lit(source != "portfolio").alias("confirmed"),
    )


def _deduplicate_account_phones(entries: DataFrame) -> DataFrame:
    grouped = entries.groupBy("account", "phone")
    return grouped.agg(
        F.min("source_no").alias("source_no"), bool_or("confirmed").alias("confirmed")
    )
