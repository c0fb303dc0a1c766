"""Tests for portfolio rosters, data quality checks and debtor analysis."""

import pytest

from dunlake.operators.skew import HOT_KEY_ROWS_SETTING
from dunlake.plans.portfolio import debtors, quality, queries, rosters
from dunlake.plans.portfolio.sql import CONTACT_CLEANER
from tests.support import (
    run_sql,
    table,
    brute_force_similar_pairs,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def portfolio(spark):
    return lambda *overrides: table(spark, "portfolio", *overrides)


def test_roster_consolidates_phones_across_account_rows(portfolio):
    df = portfolio(
        {"celular4": "6010000000", "celular5": "3000000000"},
        {"cuenta": "1-0", "fijo2": "3100000001"},
    )
    actual = collect_sorted_tuples(
        rosters.build_phone_roster(df),
        "phone1",
        "phone2",
        "phone3",
        "n_movil",
        "fijo",
        "signature",
    )
    assert actual == [("3100000001", "6010000000", "", 1, "SI TIENE", "1233333333333")]


def test_long_account_list_is_chunked_without_data_loss(either_spark):
    accounts = [str(number) for number in range(300)]
    df = table(
        either_spark, "portfolio", *({"cuenta": account} for account in accounts * 2)
    )
    expected = ";".join(sorted(f"{account}_" for account in accounts))
    chunks = [
        text
        for _, text in collect_sorted_tuples(
            rosters.build_chunked_account_roster(df, 128), "piece", "cuentas"
        )
    ]
    assert [chunk.count("_") for chunk in chunks] == [128, 128, 44] and ";".join(
        chunks
    ) == expected
    assert values(rosters.build_account_roster(df), "cuentas") == [expected]


@pytest.mark.parametrize("n_partitions", [4, 64])
def test_account_list_chunking_is_independent_of_partitioning_and_skew(
    spark, n_partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(HOT_KEY_ROWS_SETTING, 4)
    accounts = {"hot": "abcdefg", "two": "hi", "four": "jklm"}
    df = table(
        session,
        "portfolio",
        *(
            {"identificacion": debtor, "cuenta": account}
            for debtor in accounts
            for account in accounts[debtor]
        ),
    )
    assert collect_sorted_tuples(rosters.build_chunked_account_roster(df, 3)) == [
        ("four", 1, "j_;k_;l_"),
        ("four", 2, "m_"),
        ("hot", 1, "a_;b_;c_"),
        ("hot", 2, "d_;e_;f_"),
        ("hot", 3, "g_"),
        ("two", 1, "h_;i_"),
    ]


def test_payable_only_excludes_paid_rows_and_null_references(portfolio):
    overrides = [
        {"cuenta": "1"},
        {"cuenta": "2", "tipo_pago": "Pago Total"},
        {"cuenta": "3", "referencia": None},
    ]
    df = portfolio(*(override | {"celular1": "3100000001"} for override in overrides))
    assert values(rosters.build_phone_roster(df), "cuenta") == ["1", "2", "3"]
    assert values(rosters.build_phone_roster(df, payable_only=True), "cuenta") == ["1"]


def test_failing_row_is_reported_once_with_all_failed_checks(portfolio):
    valid_row = {
        "fecha_vencimiento": "1/1/2024",
        "linea_min": "3100000001",
        "email2": "a@example.com",
    }
    df = portfolio(
        valid_row,
        valid_row | {"cuenta": "1.0", "marca": None},
        valid_row | {"cuenta": "-"},
    )
    actual = collect_sorted_tuples(
        quality.find_failing_rows(df), "row_id", "failed_checks"
    )
    assert actual == [(2, "unknown_stage,repeated_account"), (3, "missing_account")]


def test_duplicate_account_balances_are_compared_numerically(portfolio):
    df = portfolio(
        {},
        {"cuenta": "11"},
        {"cuenta": "1-0", "mod_init_cta": "1000.00"},
        {"mod_init_cta": None},
    )
    actual = collect_sorted_tuples(
        quality.find_duplicate_account_rows(df),
        "row_id",
        "cruce_docs",
        "ordinal",
        "balances_differ",
    )
    assert actual == [
        (1, "10-1", 1, False),
        (3, "10-1", 2, False),
        (4, "10-1", 3, False),
    ]


def test_debt_tier_ends_exactly_at_cumulative_share_threshold(portfolio):
    debts = {"a": "80", "b": "15", "c": "5"}
    df = portfolio(
        *(
            {"identificacion": debtor, "cuenta": debtor, "mod_init_cta": debt}
            for debtor, debt in debts.items()
        )
    )
    actual = collect_sorted_tuples(
        debtors.compute_debt_concentration(df), "position", "running_debt", "tier"
    )
    assert actual == [(1, 80, "A"), (2, 95, "B"), (3, 100, "C")]


def test_households_link_shared_phones_transitively_and_ignore_placeholders(portfolio):
    owners = {"3100000001": "ab", "3100000002": "bc", "3111111111": "cdefgh"}
    df = portfolio(
        *(
            {"identificacion": debtor, "celular1": phone}
            for phone in owners
            for debtor in owners[phone]
        )
    )
    assert collect_sorted_tuples(debtors.assign_households(df)) == [
        (debtor, "a", 3) for debtor in "abc"
    ] + [(debtor, debtor, 1) for debtor in "defgh"]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_names_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = run_sql(data_dir, CONTACT_CLEANER)["nombrecompleto"].to_pylist()
    assert collect_sorted_tuples(
        queries.similar_debtor_names(spark, data_dir)
    ) == sorted(brute_force_similar_pairs(names, 0.8))
