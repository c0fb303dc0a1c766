"""Monthly roll rates between stages and the resulting write-off and withdrawal probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    sequence,
    when,
)

from dunlake.functions.dates import format_month
from dunlake.functions.money import total
from dunlake.functions.text import if_blank
from dunlake.plans.history.states import get_month_end_states
from dunlake.rules import NO_STAGE, WITHDRAWN, WRITTEN_OFF
from dunlake.sources.scratch import truncate_lineage

_ABSORBING_STAGES = {"p_written_off": WRITTEN_OFF, "p_withdrawn": WITHDRAWN}


def compute_roll_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the account count, debt and roll rate for each stage transition between consecutive month ends.

    Accounts missing at the next month end move to ``Retirada``. Months with no data for the next month are excluded.
    """
    month = col("month")
    next_month = col("next_month")
    states = get_month_end_states(snapshots).withColumn(
        "from_stage", if_blank(col("stage"), NO_STAGE)
    )
    account_window = Window.partitionBy("account").orderBy(month)
    is_retained = lead(month).over(account_window) == next_month
    transitions = (
        states.withColumn(
            "to_stage",
            when(is_retained, lead("from_stage").over(account_window)).otherwise(
                WITHDRAWN
            ),
        )
        .filter(next_month == add_months(month, 1))
        .groupBy(format_month(month).alias("mes"), "from_stage", "to_stage")
        .agg(count("*").alias("n_accounts"), total(col("debt")).alias("debt"))
    )
    return transitions.withColumn(
        "roll_rate", _compute_account_share("mes", "from_stage")
    )


def compute_absorption_probabilities(rates: DataFrame, months: int = 12) -> DataFrame:
    """Compute each stage's cumulative write-off and withdrawal probabilities for horizons of 1 to ``months``.

    The pooled rates from :func:`compute_roll_rates` form a Markov chain with those two absorbing stages. Stages are
    free text with unbounded cardinality, so the chain is iterated with joins instead of a matrix on the driver.
    """
    pooled = rates.groupBy("from_stage", "to_stage").agg(
        F.sum("n_accounts").alias("n_accounts")
    )
    is_absorbing = col("from_stage").isin(*_ABSORBING_STAGES.values())
    transitions = pooled.select(
        "from_stage",
        when(is_absorbing, col("from_stage")).otherwise(col("to_stage")).alias("stage"),
        _compute_account_share("from_stage").alias("chance"),
    )
    transitions = truncate_lineage(transitions)

    # first_passage holds the probabilities of first reaching an absorbing stage in exactly months_ahead transitions.
    indicators = [
        (col("stage") == stage).cast("double").alias(name)
        for name, stage in _ABSORBING_STAGES.items()
    ]
    one_step = transitions.select(
        "from_stage", "chance", lit(0).alias("months_ahead"), *indicators
    )
    first_passage = _propagate_probabilities_backward(one_step)
    for _ in range(months - 1):
        multi_step = (
            transitions.filter(~col("stage").isin(*_ABSORBING_STAGES.values()))
            .join(first_passage, "stage")
            .drop("stage")
        )
        first_passage = _propagate_probabilities_backward(
            one_step.unionByName(multi_step)
        )

    horizon = explode(sequence("months_ahead", lit(months)))
    grouped = first_passage.withColumn("months_ahead", horizon).groupBy(
        "stage", "months_ahead"
    )
    # Decimal sums are order-independent, so rounding error cannot make a probability decrease as the horizon grows.
    cumulative_probs = (
        F.sum(floor(col(name).cast("decimal(20,18)"), lit(14)))
        for name in _ABSORBING_STAGES
    )
    return grouped.agg(
        *(
            prob.cast("double").alias(name)
            for prob, name in zip(cumulative_probs, _ABSORBING_STAGES)
        )
    )


def _propagate_probabilities_backward(paths: DataFrame) -> DataFrame:
    grouped = paths.groupBy(
        col("from_stage").alias("stage"),
        (col("months_ahead") + 1).alias("months_ahead"),
    )
    return grouped.agg(
        *(F.sum(col("chance") * col(name)).alias(name) for name in _ABSORBING_STAGES)
    )


def _compute_account_share(*partition_columns: str) -> Column:
    return col("n_accounts") / F.sum("n_accounts").over(
        Window.partitionBy(*partition_columns)
    )
