"""Agent worklist assignment and productivity metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    greatest,
    lit,
    when,
    zeroifnull,
)

from dunlake.functions.dates import format_month
from dunlake.functions.money import total
from dunlake.operators.ranking import with_global_row_number
from dunlake.operators.skew import LookupTable
from dunlake.plans.dialer.agents import parse_sessions, compute_worked_time
from dunlake.plans.dialer.calls import enrich_calls, deduplicate_calls
from dunlake.plans.payments.recovery import attribute_to_calls
from dunlake.plans.portfolio.debtors import PERSON, aggregate_collectable_debts


def get_active_agents(logins: DataFrame, run_date: date) -> DataFrame:
    """Return the agents who worked on any of the seven days before ``run_date``."""
    in_last_week = col("work_day").between(
        lit(run_date - timedelta(days=7)), lit(run_date - timedelta(days=1))
    )
    return parse_sessions(logins).filter(in_last_week).select("agent_id").distinct()


def assign_worklists(portfolio: DataFrame, agents: DataFrame) -> DataFrame:
    """Assign all of a debtor's accounts to one agent, with ``place`` as the debtor's position in the worklist.

    Debtors are sorted by descending debt and assigned round-robin, reversing direction each round (snake order), to
    balance worklist length and total debt. If there are no agents, they form one worklist with a null ``agent_id``.
    """
    n_slots = max(agents.count(), 1)
    agent_lookup = LookupTable(
        with_global_row_number(agents, ["agent_id"], "seat"), ["seat"]
    )
    debtor_index = col("position") - 1
    round_no = call_function("div", debtor_index, lit(n_slots))
    offset = debtor_index % n_slots
    ranked = with_global_row_number(
        aggregate_collectable_debts(portfolio), [desc("debt"), PERSON]
    )
    assigned = ranked.withColumns(
        {
            "seat": when(round_no % 2 == 0, offset + 1).otherwise(n_slots - offset),
            "place": round_no + 1,
        }
    )
    return agent_lookup.join(assigned, "left").select(
        "agent_id", "place", PERSON, "n_accounts", "debt"
    )


def compute_agent_productivity(
    logins: DataFrame, calls: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate logged-in time, handled calls, occupancy and attributed payments by agent and month."""
    worked_time = compute_worked_time(logins).select(
        "agent_id", col("work_day").alias("day"), "worked_minutes"
    )
    handled_calls = deduplicate_calls(
        enrich_calls(calls), "agent_id", "call_day", "length_sec"
    ).withColumnRenamed("call_day", "day")
    payments = attribute_to_calls(calls, ledger).select(
        "agent_id", col("paid_on").alias("day"), "amount"
    )
    events = worked_time.unionByName(
        handled_calls, allowMissingColumns=True
    ).unionByName(payments, allowMissingColumns=True)
    # The dialer records a missing call duration as a negative value.
    talk_seconds = F.sum(greatest("length_sec", lit(0)))
    return (
        events.filter(col("agent_id").isNotNull())
        .groupBy("agent_id", format_month(col("day")).alias("mes"))
        .agg(
            zeroifnull(F.sum("worked_minutes")).alias("worked_minutes"),
            count("call_id").alias("n_calls"),
            talk_seconds.alias("talk_seconds"),
            (talk_seconds / (F.sum("worked_minutes") * 60)).alias("occupancy"),
            count("amount").alias("n_payments"),
            total(col("amount")).alias("collected"),
        )
    )
