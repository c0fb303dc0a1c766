"""Query entry points for the outreach jobs, reading from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.outreach import attempts, daily_plan, suppression
from dunlake.plans.payments.ledger import build_ledger
from dunlake.sources.exports import Destination
from dunlake.sources.scratch import stage_as_parquet
from dunlake.sources.store import open_store
from dunlake.sources.tables import read_table


def channel_results(
    spark: SparkSession,
    data_dir: str,
    minute_price: int = 45,
    days_back: int = 7,
    run_time: datetime = DEFAULT_RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Return monthly attempts, cost and attributed payments per channel. Export all attempts if ``out_dir`` is set."""
    logs = daily_plan.Logs.from_tables(spark, data_dir)
    contact_attempts = stage_as_parquet(
        attempts.build_contact_attempts(
            logs.sends, logs.receipts, logs.calls, minute_price
        )
    )
    attributions = attempts.attribute_payments(
        contact_attempts, build_ledger(logs.feeds), days_back
    )
    if out_dir:
        attributions = stage_as_parquet(attributions)
        attempts.export_attempts(
            contact_attempts, attributions, Destination(out_dir, run_time)
        )
    return attempts.aggregate_by_channel(contact_attempts, attributions)


def contact_suppression_list(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill sends and receipts, load the latest day incrementally, and return the stored suppression list."""
    sends = read_table(spark, data_dir, "message_sends")
    receipts = read_table(spark, data_dir, "delivery_receipts")
    last_day = lit(sends.agg(F.max(to_date("sent_at"))).first()[0])
    store = open_store(spark, store_dir)
    for is_latest in (False, True):
        is_latest_send, is_latest_receipt = (
            (to_date(time_col) >= last_day).eqNullSafe(True)
            for time_col in ("sent_at", "event_time")
        )
        suppression.load_suppressions(
            store,
            sends.filter(is_latest_send == is_latest),
            receipts.filter(is_latest_receipt == is_latest),
        )
    return suppression.read_suppressions(store)


def daily_contact_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one contact per person, excluding suppressed contacts, recently reached people and recent payers."""
    logs = daily_plan.Logs.from_tables(spark, data_dir)
    return daily_plan.build_daily_plan(
        read_table(spark, data_dir, "portfolio"), logs, run_time.date()
    )
