"""Estimate the uplift, positive or negative, in an account's recovery from offering a discount.

Discounts are not randomly assigned: older debts get them more often and pay less regardless, so a naive comparison
makes discounts look harmful. The model controls for stage, age, product, balance and time since entry.
Unobserved confounders still bias the estimate, so validate a new policy with an experiment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, least, lit, log, log1p

from dunlake.functions.accounts import account_key
from dunlake.functions.money import total
from dunlake.functions.text import read_integer
from dunlake.operators.ranking import first_row_per_key
from dunlake.plans.campaigns.eligibility import (
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.plans.history.states import aggregate_first_state, snapshot_rows
from dunlake.plans.models.logistic import (
    Features,
    LogisticModel,
    fit_logistic,
    one_hot_encode,
)
from dunlake.rules import ORIGINS, STAGES
from dunlake.schemas import RawColumns

MODEL = "discount_uplift"


def build_recovery_examples(
    portfolio: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each collectable account with its discount, debt age at entry, days since entry and total paid."""
    eligible_rows = (
        filter_eligible_rows(portfolio)
        .withColumn("account", account_key(col("cuenta")))
        .dropna(subset="account")
    )
    accounts = first_row_per_key(eligible_rows, ["account"], build_balance_ordering())
    first_states = (
        snapshot_rows(snapshots)
        .groupBy("account")
        .agg(aggregate_first_state("snapshot_day", RawColumns.DEBT_AGE).alias("entry"))
    )
    entry_features = first_states.select(
        "account",
        datediff(lit(as_of_date), "entry.snapshot_day").alias("days_worked"),
        read_integer(col("entry")[RawColumns.DEBT_AGE]).alias("entry_age"),
    )
    payment_totals = (
        ledger.filter(col("paid_on") <= lit(as_of_date))
        .groupBy("account")
        .agg(total(col("amount")).alias("paid"))
    )
    account_features = accounts.select(
        "account", "marca", "origen", "balance", "discount_pct"
    )
    return account_features.join(entry_features, "account", "left").join(
        payment_totals, "account", "left"
    )


def train(examples: DataFrame) -> LogisticModel:
    """Train a model of the recovery rate (paid / balance) on the accounts with a non-null discount."""
    recovery_rate = least(greatest(col("paid") / col("balance"), lit(0)), lit(1))
    # Strong regularisation would shrink the stage weights together, reintroducing the bias of a naive comparison.
    return fit_logistic(
        examples.dropna(subset="discount_pct"),
        _build_features(col("discount_pct")),
        recovery_rate,
        ridge=1.0,
    )


def estimate_uplift(
    model: LogisticModel, examples: DataFrame, offer_pct: float
) -> DataFrame:
    """Return each account's expected recovery in pesos with no discount and with ``offer_pct``, and whether to offer it.

    Recovery is cash received, so it is already net of the discount.
    """

    def predict_recovery(discount_pct: float) -> Column:
        return (col("balance") * model.chance(_build_features(lit(discount_pct)))).cast(
            "decimal(18,2)"
        )

    predictions = examples.withColumns(
        {
            "recovery_without": predict_recovery(0),
            "recovery_with": predict_recovery(offer_pct),
        }
    )
    uplift = (col("recovery_with") - col("recovery_without")).cast("decimal(18,2)")
    return predictions.select(
        "account",
        "marca",
        "origen",
        "balance",
        "discount_pct",
        "recovery_without",
        "recovery_with",
        uplift.alias("uplift"),
        (uplift > 0).alias("offer"),
    )


def _build_features(discount_pct: Column) -> Features:
    treatment = (discount_pct > 0).cast("double")
    log_balance = log(col("balance") / 100_000)
    scaled_age = least(greatest("entry_age", lit(0)), lit(360)) / 90
    categorical_features = one_hot_encode("marca", STAGES) | one_hot_encode(
        "origen", ORIGINS
    )
    # Each covariate is included twice: as a main effect and as an interaction with the treatment.
    covariates = {
        "log_balance": log_balance,
        "entry_age": scaled_age,
    } | categorical_features
    return {
        **covariates,
        "log_days_worked": log1p(greatest("days_worked", lit(0))),
        "never_in_snapshots": col("days_worked").isNull(),
        "offered": treatment,
        "depth": discount_pct / 50,
        **{
            f"offered*{name}": treatment * covariate.cast("double")
            for name, covariate in covariates.items()
        },
    }
