"""Tests for account history derived from daily snapshots, and the persisted master and history tables."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from dunlake.functions.sql import ORIGINS, amount, day
from dunlake.operators.columns import MissingColumnsError
from dunlake.plans.history import (
    audit,
    flow,
    master,
    monthly,
    queries,
    roll_rates,
    sql,
    states,
)
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from tests.support import (
    assert_same_table,
    frame,
    run_sql,
    collect_shuffle_stats,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def snapshots(spark):
    return lambda *overrides: table(spark, "assignment_snapshots", *overrides)


def make_january_snapshots(*days, **overrides):
    return [{"c57": f"{day_of_month}/1/2024", **overrides} for day_of_month in days]


def test_daily_states_shuffle_fewer_bytes_than_dedup_by_account_and_day(
    spark, sample_dir
):
    snapshots_df = read_table(spark, sample_dir, "assignment_snapshots")
    states_df = states.get_daily_states(snapshots_df)
    baseline_df = states.get_latest_records(
        states.snapshot_rows(snapshots_df).select(*states_df.columns)
    )
    n_bytes, n_baseline_bytes = (
        sum(shuffle.n_bytes for shuffle in collect_shuffle_stats(df))
        for df in (states_df, baseline_df)
    )
    assert 0 < n_bytes < 0.7 * n_baseline_bytes


def test_daily_states_keep_latest_record_among_duplicate_and_incomplete_rows(
    either_spark,
):
    invalid_rows = [
        *make_january_snapshots(2, c2=None),
        *make_january_snapshots(2, c2=".-"),
        {"c57": None},
        *make_january_snapshots(2, c3=None),
    ] * 20
    duplicate_rows = make_january_snapshots(2, row_id=100, c9="5") * 20
    other_rows = [
        *make_january_snapshots(3),
        *make_january_snapshots(3, c2="1-0", c3="RR", c9=None, c13=None),
        *make_january_snapshots(3, 4, row_id=None),
    ]
    states_df = states.get_daily_states(
        table(
            either_spark,
            "assignment_snapshots",
            *other_rows,
            *duplicate_rows,
            *invalid_rows,
        )
    )
    assert collect_sorted_tuples(
        states_df, "account", "snapshot_day", "row_id", "origen", "stage", "debt"
    ) == [
        ("10", date(2024, 1, 2), 100, "BSCS", "30", 5),
        ("10", date(2024, 1, 3), 2, "RR", None, None),
        ("10", date(2024, 1, 4), None, "BSCS", "30", 1000),
    ]


def test_hot_account_is_reduced_before_the_shuffle(spread_spark):
    snapshots_df = table(
        spread_spark,
        "assignment_snapshots",
        *make_january_snapshots(2, 3) * 200,
        *make_january_snapshots(2, 3, c2="11"),
    )
    assert (
        max(
            shuffle.n_rows
            for shuffle in collect_shuffle_stats(states.get_daily_states(snapshots_df))
        )
        < 200
    )


def test_daily_states_error_lists_missing_columns(snapshots):
    with pytest.raises(MissingColumnsError, match="c2, c9"):
        states.get_daily_states(snapshots().drop("c2", "c9"))


def test_monthly_control_distinguishes_gap_from_withdrawal(snapshots):
    snapshots_df = snapshots(
        *make_january_snapshots(5, 3, 2),
        *make_january_snapshots(2, c9="7", c26="2024-02-03"),
        *make_january_snapshots(8, c2="11", c7="Y"),
    )
    [row] = monthly.monthly_control(snapshots_df, date(2024, 2, 1)).collect()
    assert (
        "".join(row[f"dia_{day_of_month}"][:1] or "." for day_of_month in range(1, 11))
        == ".AA.ARRR.."
    )
    assert (row.fecha_ingreso, row.fecha_retiro) == (date(2024, 1, 2), date(2024, 1, 6))
    assert (
        row.dias_asignada,
        row.dias_retirada,
        row.dias_de_mora,
        row.valor_deuda,
    ) == (3, 3, -2, 7)


def test_day_without_snapshots_does_not_end_spell(snapshots):
    snapshots_df = snapshots(
        *make_january_snapshots(4, 5, 8, 10), *make_january_snapshots(9, c2="11")
    )
    assert collect_sorted_tuples(
        flow.spells(snapshots_df), "account", "spell_no", "n_days", "is_open"
    ) == [
        ("10", 1, 3, False),
        ("10", 2, 1, True),
        ("11", 1, 1, False),
    ]
    flow_counts = [
        row[1:]
        for row in collect_sorted_tuples(
            flow.daily_flow(snapshots_df),
            "snapshot_day",
            "n_new",
            "n_returned",
            "n_left",
        )
    ]
    assert flow_counts == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1), (0, 1, 1)]


@pytest.mark.parametrize("job", [flow.spells, flow.daily_flow])
def test_accounts_are_shuffled_once(spark, sample_dir, job):
    shuffles = collect_shuffle_stats(
        job(read_table(spark, sample_dir, "assignment_snapshots"))
    )
    assert [
        shuffle.keys
        for shuffle in shuffles
        if "account" in shuffle.columns and shuffle.n_rows
    ] == [["account"]]


def test_spell_closing_debt_uses_latest_record_even_if_unparseable(either_spark):
    duplicate_rows = make_january_snapshots(2, row_id=100, c9="5") * 20
    first_account_rows = [
        *make_january_snapshots(2, 3, 4),
        *make_january_snapshots(4, c9="?"),
        *make_january_snapshots(8, c9=None),
        *make_january_snapshots(10, c9="6"),
        *make_january_snapshots(11, c9="7"),
    ]
    second_account_rows = [
        *make_january_snapshots(5, c2="11", row_id=None),
        *make_january_snapshots(9, c2="11"),
    ]
    null_key_rows = [*make_january_snapshots(12, c2=None), {"c57": None}]
    spells_df = flow.spells(
        table(
            either_spark,
            "assignment_snapshots",
            *duplicate_rows,
            *first_account_rows,
            *second_account_rows,
            *null_key_rows,
        )
    )
    assert [
        (*row[:2], row[2].day, row[3].day, *row[4:])
        for row in collect_sorted_tuples(spells_df)
    ] == [
        ("10", 1, 2, 4, 3, 5, None, False),
        ("10", 2, 8, 8, 1, None, None, False),
        ("10", 3, 10, 11, 2, 6, 7, True),
        ("11", 1, 5, 5, 1, None, None, False),
        ("11", 2, 9, 9, 1, 1000, 1000, False),
    ]


def test_debt_bridge_reconciles_opening_and_closing_balances(snapshots):
    debts_by_date = {
        "29/12/2023": {"left": "1", "paid": "50", "junk": "200"},
        "31/1/2024": {"paid": "20", "junk": "?", "new": "7"},
    }
    snapshots_df = snapshots(
        *(
            {"c57": month_end, "c2": account, "c9": debt}
            for month_end in debts_by_date
            for account, debt in debts_by_date[month_end].items()
        )
    )
    assert collect_sorted_tuples(
        flow.compute_debt_bridge(snapshots_df).drop("origen")
    ) == [
        ("2023-12", 0, 251, 0, 0, 0, 0, 251),
        ("2024-01", 251, 7, 1, 0, 30, -200, 27),
    ]


def test_audit_counts_a_correction_as_late_and_its_original_as_replaced(snapshots):
    snapshots_df = snapshots(
        *make_january_snapshots(2),
        {"c57": "junk"},
        *make_january_snapshots(2, 3, file_name="b.csv"),
    )
    audit_df = audit.audit_snapshot_files(snapshots_df).drop("first_day", "last_day")
    assert collect_sorted_tuples(audit_df) == [
        ("a.csv", 2, 1, 0, 1),
        ("b.csv", 2, 0, 1, 0),
    ]


def test_roll_rates_require_snapshot_in_next_month(snapshots):
    december_rows = [{"c57": "29/12/2023", "c2": account} for account in ("10", "11")]
    snapshots_df = snapshots(
        {"c57": "31/10/2023"},
        *december_rows,
        *make_january_snapshots(30, c2="11"),
        *make_january_snapshots(31, c13="150"),
    )
    assert collect_sorted_tuples(
        roll_rates.compute_roll_rates(snapshots_df), "mes", "to_stage", "roll_rate"
    ) == [
        ("2023-12", "120 - 180", 0.5),
        ("2023-12", "Retirada", 0.5),
    ]


def test_absorption_probabilities_compound_rates_and_ignore_exits_from_absorbing_stages(
    spark,
):
    transitions = [
        ("30", "30", 2),
        ("30", "Castigo", 1),
        ("30", "60", 1),
        ("Castigo", "Retirada", 5),
    ]
    transitions_df = frame(
        spark, "from_stage string, to_stage string, n_accounts bigint", transitions
    )
    assert collect_sorted_tuples(
        roll_rates.compute_absorption_probabilities(transitions_df, months=3)
    ) == [
        ("30", 1, 0.25, 0),
        ("30", 2, 0.375, 0),
        ("30", 3, 0.4375, 0),
        *(("Castigo", n, 1, 0) for n in (1, 2, 3)),
    ]


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_debt_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = f"""SELECT strftime({day("c57")}, '%Y-%m') AS mes, c3, list_sort(list({amount("c9")}))
        FROM assignment_snapshots WHERE c3 IN {ORIGINS} AND mes IS NOT NULL AND {amount("c9")} IS NOT NULL
        GROUP BY 1, 2"""
    actual = collect_sorted_tuples(queries.approx_debt_quantiles(spark, data_dir))
    groups = collect_sorted_tuples(run_sql(data_dir, query))
    assert [row[:3] for row in actual] == [
        (month, origin, len(debts)) for month, origin, debts in groups
    ]
    for row, (_, _, debts) in zip(actual, groups):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            lower_rank = bisect_left(debts, value) / len(debts)
            upper_rank = bisect_right(debts, value) / len(debts)
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.002 <= quantile <= upper_rank + 0.002
            )


@pytest.mark.parametrize(
    "load, read, statement",
    [
        pytest.param(
            master.load_master,
            master.read_master,
            sql.ACCOUNT_MASTER_UPSERT,
            id="master",
        ),
        pytest.param(
            master.load_history,
            master.read_history,
            sql.ACCOUNT_STATE_HISTORY,
            id="history",
        ),
    ],
)
def test_loads_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, load, read, statement
):
    snapshots_df = read_table(spark, awkward_dir, "assignment_snapshots")
    for file_names in (["4.csv", "1.csv"], ["3.csv", "0.csv", "2.csv"], ["1.csv"]):
        load(
            TableStore(spark, str(tmp_path)),
            snapshots_df.filter(snapshots_df.file_name.isin(file_names)),
        )
    assert_same_table(
        read(TableStore(spark, str(tmp_path))).toArrow(),
        run_sql(awkward_dir, statement),
    )


def test_late_correction_merges_versions_across_months(spark, snapshots, tmp_path):
    store = TableStore(spark, str(tmp_path))
    master.load_history(
        store,
        snapshots(
            {"c57": "29/12/2023"},
            *make_january_snapshots(2, c9="5"),
            *make_january_snapshots(3),
        ),
    )
    assert master.read_history(store).count() == 3
    master.load_history(store, snapshots(*make_january_snapshots(2, row_id=9)))
    assert collect_sorted_tuples(
        master.read_history(store), "valid_from", "valid_to", "n_days"
    ) == [(date(2023, 12, 29), None, 3)]
