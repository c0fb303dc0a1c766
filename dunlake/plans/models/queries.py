"""Run the models on a directory of input tables. Each trained model is saved in ``store_dir`` for later scoring."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dunlake.functions.dates import month_start
from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.models import answering, propensity, segments, uplift
from dunlake.plans.payments.ledger import build_ledger
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import open_store
from dunlake.sources.tables import read_table


def call_answer_model(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2024, 1, 1),
    store_dir: str | None = None,
) -> DataFrame:
    """Train on the calls before the first day of a month, and return scores and actual outcomes for that month."""
    examples = answering.build_call_examples(
        read_table(spark, data_dir, "call_results")
    )
    model = answering.train(examples, before=month)
    model.save(open_store(spark, store_dir), answering.MODEL_NAME)
    holdout = examples.filter(month_start(col("call_day")) == lit(month))
    return holdout.select(
        "call_id",
        "effective",
        answering.predict_answer_probability(model).alias("score"),
    )


def payment_propensity(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = date(2024, 1, 15),
    store_dir: str | None = None,
) -> DataFrame:
    """Train on the data available on ``as_of_date``, and return scores and actual outcomes for that day's accounts."""
    snapshots = read_table(spark, data_dir, "assignment_snapshots")
    calls = read_table(spark, data_dir, "call_results")
    ledger = build_ledger(read_table(spark, data_dir, "payment_feeds"))
    days = [*propensity.get_training_days(snapshots, as_of_date), as_of_date]
    examples = truncate_lineage(
        propensity.build_account_examples(snapshots, calls, ledger, days)
    )
    model = propensity.train(examples, as_of_date)
    model.save(open_store(spark, store_dir), propensity.MODEL)
    holdout = examples.filter(col("snapshot_day") == lit(as_of_date))
    return holdout.select(
        "account", "paid", propensity.payment_probability(model).alias("score")
    )


def debtor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster debtors into five segments by debt, number of accounts and number of phones."""
    return segments.segment(
        segments.build_debtor_features(read_table(spark, data_dir, "portfolio"))
    )


def discount_uplift(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    offer_pct: float = 30,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate the incremental recovery from offering a discount to each collectable account."""
    portfolio = read_table(spark, data_dir, "portfolio")
    snapshots = read_table(spark, data_dir, "assignment_snapshots")
    ledger = build_ledger(read_table(spark, data_dir, "payment_feeds"))
    examples = truncate_lineage(
        uplift.build_recovery_examples(portfolio, snapshots, ledger, run_time.date())
    )
    model = uplift.train(examples)
    model.save(open_store(spark, store_dir), uplift.MODEL)
    return uplift.estimate_uplift(model, examples, offer_pct)
