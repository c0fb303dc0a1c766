"""Payment ledger: one row per payment, deduplicated across deliveries and feeds.

Payments are keyed by account, date and amount. Zero amounts and negative amounts (reversals) are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from dunlake.functions.dates import month_start
from dunlake.functions.text import any_of
from dunlake.operators.skew import LookupTable
from dunlake.plans.payments.feeds import (
    PAYMENT_KEY,
    normalise_feeds,
    get_valid_payments,
)
from dunlake.sources.store import TableStore

LEDGER = "ledger"
QUARANTINE = "unreadable_payments"
_LOADED_FILES = "loaded_files"


def build_ledger(feeds: DataFrame) -> DataFrame:
    """Compute the ledger directly from all feed rows, for use when no stored ledger exists."""
    return _deduplicate_payments(_extract_deliveries(feeds)).drop("first_row_id")


def load_files(store: TableStore, feeds: DataFrame) -> None:
    """Merge complete payment files into the stored ledger and append unparseable rows to ``QUARANTINE``.

    Previously loaded file paths are skipped. The loaded paths are committed together with the ledger, so an interrupted
    or repeated load never double-counts. Only the monthly partitions that receive new payments are rewritten.
    """
    if store.has(_LOADED_FILES):
        feeds = LookupTable(store.read(_LOADED_FILES), ["file_path"]).join(
            feeds, "left_anti"
        )
    invalid_rows = normalise_feeds(feeds).filter(
        any_of(col(name).isNull() for name in PAYMENT_KEY)
    )
    store.fold_in(
        LEDGER,
        _extract_deliveries(feeds),
        _deduplicate_payments,
        month_start(col("paid_on")),
    )
    store.append(QUARANTINE, invalid_rows.drop(*PAYMENT_KEY))
    store.append(_LOADED_FILES, feeds.select("file_path").distinct())
    store.commit()


def read_ledger(store: TableStore) -> DataFrame:
    """Read each stored payment with the feed and timestamp of its first delivery, and its delivery count."""
    return store.read(LEDGER).drop("first_row_id")


def aggregate_daily_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by account and day. Joins use this to limit skew: an account has at most one row per day."""
    return ledger.groupBy("account", "paid_on").agg(
        count("*").alias("n_payments"),
        F.sum("amount").alias("amount"),
        bool_or(col("amount") > 0).alias("has_positive"),
    )


def _extract_deliveries(feeds: DataFrame) -> DataFrame:
    return get_valid_payments(feeds).select(
        *PAYMENT_KEY,
        "archivo",
        col("received_at").alias("first_received_at"),
        col("row_id").alias("first_row_id"),
        lit(1).alias("n_deliveries"),
    )


def _deduplicate_payments(deliveries: DataFrame) -> DataFrame:
    payments = deliveries.groupBy(*PAYMENT_KEY).agg(
        F.min(struct("first_received_at", "first_row_id", "archivo")).alias("first"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    first_delivery_columns = [
        "first.archivo",
        "first.first_received_at",
        "first.first_row_id",
    ]
    return payments.select(*PAYMENT_KEY, *first_delivery_columns, "n_deliveries")
