"""Debtor analytics: debt concentration, shared phones and potential duplicate debtors."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    size,
    when,
    zeroifnull,
)

from dunlake.functions.accounts import account_key
from dunlake.functions.names import clean_name
from dunlake.operators.components import connected_components
from dunlake.operators.contacts import collect_smallest_values, unpivot_phones
from dunlake.operators.ranking import (
    RANGE_ID,
    SEQUENCE,
    first_row_per_key,
    partition_by_range,
    running_sums,
)
from dunlake.operators.similarity import find_similar_pairs
from dunlake.operators.skew import LookupTable
from dunlake.plans.campaigns.eligibility import (
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.schemas import PHONE_SLOTS, SLOTS_AND_OWN_LINE

PERSON = "identificacion"

# A phone shared by more debtors than this is treated as a placeholder or business number.
_MAX_FAMILY_SIZE = 5

# A debtor gets the first tier whose threshold exceeds the share of total debt held by higher-ranked debtors.
_TIER_SHARES = {"A": Fraction("0.80"), "B": Fraction("0.95")}


def aggregate_collectable_debts(portfolio: DataFrame) -> DataFrame:
    """Aggregate collectable accounts and debt per debtor, deduplicating each account to its highest-balance row."""
    accounts = first_row_per_key(
        _filter_with_person_id(filter_eligible_rows(portfolio)),
        ["account"],
        build_balance_ordering(),
    )
    return accounts.groupBy(PERSON).agg(
        count("*").alias("n_accounts"), F.sum("deuda_real").alias("debt")
    )


def compute_debt_concentration(portfolio: DataFrame) -> DataFrame:
    """Rank debtors by collectable debt, adding a running total and an A, B or C tier."""
    partitioned = partition_by_range(
        aggregate_collectable_debts(portfolio), [desc("debt"), PERSON]
    )
    ranked = running_sums(
        partitioned,
        [],
        [SEQUENCE],
        {"position": lit(1), "running_debt": col("debt")},
        col(RANGE_ID),
    )

    total_debt = partitioned.select(zeroifnull(F.sum("debt"))).first()[0]
    preceding_debt = col("running_debt") - col("debt")
    thresholds = {
        name: math.ceil(total_debt * share) for name, share in _TIER_SHARES.items()
    }
    tier = coalesce(
        *(
            when(preceding_debt < threshold, name)
            for name, threshold in thresholds.items()
        ),
        lit("C")
    )
    return ranked.select(
        PERSON, "n_accounts", "debt", "position", "running_debt", tier.alias("tier")
    )


def find_shared_phones(portfolio: DataFrame) -> DataFrame:
    """Return phones shared by multiple debtors, labeled ``family`` (up to five debtors) or ``suspect`` (more)."""
    debtor_rows = _filter_with_person_id(portfolio).withColumn(
        "account", account_key(col("cuenta"))
    )
    by_phone = unpivot_phones(debtor_rows, SLOTS_AND_OWN_LINE).groupBy(
        col("contact").alias("phone")
    )
    counts = by_phone.agg(
        count_distinct(PERSON).alias("n_persons"),
        count_distinct("account").alias("n_accounts"),
    )
    kind = when(col("n_persons") <= _MAX_FAMILY_SIZE, "family").otherwise("suspect")
    return counts.filter(col("n_persons") > 1).withColumn("kind", kind)


def assign_households(portfolio: DataFrame) -> DataFrame:
    """Group debtors into households: connected components over family phones, keyed by their lowest person ID."""
    debtor_rows = _filter_with_person_id(portfolio)
    # Collecting one ID beyond the maximum family size is enough to detect a placeholder number, however widely shared.
    phone_holders = collect_smallest_values(
        unpivot_phones(debtor_rows, PHONE_SLOTS),
        "contact",
        col(PERSON),
        _MAX_FAMILY_SIZE + 1,
        "holders",
    )
    family_phones = phone_holders.filter(size("holders").between(2, _MAX_FAMILY_SIZE))
    edges = family_phones.select(
        get("holders", 0).alias("head"),
        explode(F.slice("holders", 2, _MAX_FAMILY_SIZE)),
    )

    members = connected_components(edges).withColumnRenamed("node", PERSON)
    component_stats = members.groupBy("component").agg(
        F.min(PERSON).alias("lowest"), count("*").alias("n_members")
    )
    household_members = LookupTable(component_stats, ["component"]).join(members)
    return (
        debtor_rows.select(PERSON)
        .distinct()
        .join(household_members, PERSON, "left")
        .select(
            PERSON,
            coalesce("lowest", PERSON).alias("household_id"),
            coalesce("n_members", lit(1)).alias("household_size"),
        )
    )


def find_similar_names(portfolio: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find likely misspellings: pairs of cleaned names with a trigram similarity of at least ``threshold``."""
    names = (
        portfolio.select("nombrecompleto")
        .distinct()
        .select(clean_name(col("nombrecompleto")))
    )
    return find_similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")


def _filter_with_person_id(df: DataFrame) -> DataFrame:
    return df.filter(col(PERSON) != "")
