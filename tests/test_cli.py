"""Tests for CLI commands: form validation, previews, ingestion and jobs that use the ingested tables."""

from datetime import datetime
from pathlib import Path

import pytest

from dunlake.catalog import get_all_queries
from dunlake.cli import build_parser, main
from dunlake.plans.history.master import read_master
from dunlake.plans.landing import land
from dunlake.plans.morning.run import read_completed_steps
from dunlake.plans.morning.sql import MORNING_RUN_RESTART
from dunlake.plans.outreach.sql import DAILY_CONTACT_PLAN
from dunlake.plans.payments.sql import PROMISE_OUTCOMES
from dunlake.sources.exports import Destination
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from tests.support import (
    RUN_TIME,
    STAMP,
    assert_same_table,
    read_export,
    run_sql,
    table,
    collect_sorted_tuples,
    write_source_file,
)


@pytest.fixture
def dunlake(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main(list(map(str, args))) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_cli


@pytest.fixture
def small_portfolio(spark, tmp_path):
    df = table(
        spark,
        "portfolio",
        {
            "celular1": "3100000001",
            "mod_init_cta": "1234567",
            "nombrecompleto": "Muñoz",
        },
    )
    return write_source_file(
        tmp_path / "portfolio.csv", df.toArrow(), encoding="latin-1"
    )


def test_every_query_has_a_cli_command():
    parser = build_parser()
    assert all(
        parser.parse_args(["query", name, "--tables", "x"]).run
        for name in get_all_queries()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert not [name for name in get_all_queries() if f"`{name}`" not in docs]


def test_rejects_invalid_stage(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "export",
                "sms",
                "portfolio.csv",
                "--out",
                "out",
                "--stages",
                "CASTIGO",
                "3O",
            ]
        )
    assert "invalid choice: '3o'" in capsys.readouterr().err


def test_invalid_input_exits_with_error_message(dunlake, small_portfolio, tmp_path):
    out_args = "--out", tmp_path / "out"
    assert "Missing columns: c1, c2" in dunlake(
        "export", "base", small_portfolio, *out_args, exit_code=1
    )
    assert "does not exist" in dunlake(
        "export", "ivr", tmp_path / "none.csv", *out_args, exit_code=1
    )
    assert "1..50" in dunlake(
        "export", "ivr", small_portfolio, *out_args, "--files", 0, exit_code=1
    )
    assert not (tmp_path / "out").exists()


def test_count_and_preview_write_no_files(dunlake, small_portfolio, tmp_path):
    assert "|portfolio.csv|ISO-8859-1|2|1|" in dunlake(
        "count", small_portfolio
    ).replace(" ", "")
    assert "|debt|Total|$0|$1.234.567|" in dunlake(
        "preview", "sms", small_portfolio
    ).replace(" ", "")
    assert [path.name for path in tmp_path.iterdir()] == ["portfolio.csv"]


def test_form_runs_only_when_valid(dunlake, small_portfolio, tmp_path):
    out_args = "--out", tmp_path / "out", "--run-time", RUN_TIME
    form_args = "form", small_portfolio, *out_args, "--channel", "SMS", "--stages", 30
    assert (
        "no_selection" in dunlake(*form_args, exit_code=1)
        and not (tmp_path / "out").exists()
    )
    assert (
        dunlake(*form_args, "--origins", "BSCS")
        == f"1\t{tmp_path}/out/SMS_MULTIMARCA_{STAMP}\n"
    )
    assert [record["Nombre_Completo"] for record in read_export(tmp_path / "out")] == [
        "MUÑOZ"
    ]


def test_forms_command_reports_validation_results(dunlake, awkward_dir, tmp_path):
    report = dunlake("forms", "--tables", awkward_dir, "--out", tmp_path)
    assert (
        report.count("|ok") == len(list(tmp_path.iterdir())) == 5
        and "bad_range" in report
    )


def test_morning_run_on_source_files(dunlake, spark, deliveries, sample_dir, tmp_path):
    input_args = (
        "--assignment",
        deliveries / "raw_assignment.csv",
        "--portfolio",
        deliveries / "portfolio.csv",
    )
    history_args = "--history", deliveries / "archive/historico"
    dunlake(
        "morning", *input_args, *history_args, "--out", tmp_path, "--run-time", RUN_TIME
    )
    steps_df = read_completed_steps(spark, Destination(str(tmp_path), RUN_TIME))
    assert collect_sorted_tuples(steps_df, "job", "n_rows") == collect_sorted_tuples(
        run_sql(sample_dir, MORNING_RUN_RESTART), "job", "n_rows"
    )


def test_query_on_ingested_files_matches_reference_sql(
    dunlake, spark, deliveries, sample_dir, tmp_path
):
    table_args = "--tables", tmp_path / "tables"
    dunlake("land", "portfolio", deliveries / "portfolio.csv", *table_args)
    dunlake("land", "payment_feeds", deliveries / "payments", *table_args)
    assert (
        dunlake("land", "payment_feeds", deliveries / "payments", *table_args)
        == "0\tpayment_feeds\n"
    )
    assert "already holds" in dunlake(
        "land", "portfolio", deliveries / "portfolio.csv", *table_args, exit_code=1
    )
    dunlake(
        "query",
        "promise_outcomes",
        *table_args,
        "--run-time",
        RUN_TIME,
        "--save",
        tmp_path / "result",
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        run_sql(sample_dir, PROMISE_OUTCOMES),
    )


@pytest.mark.parametrize("name", ["call_results", "agent_logins"])
def test_ingested_logs_are_cast_to_schema(
    spark, deliveries, sample_dir, tmp_path, name
):
    land(spark, name, str(deliveries / f"{name}.csv"), str(tmp_path))
    expected_df = read_table(spark, sample_dir, name).replace("", None)
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), name)
    ) == collect_sorted_tuples(expected_df)


def test_ingestion_fails_on_missing_call_id(spark, tmp_path):
    calls_df = table(
        spark, "call_results", {"call_id": None, "call_time": datetime(2024, 1, 1)}
    )
    with pytest.raises(Exception, match="Unreadable call_id in record 1"):
        land(
            spark,
            "call_results",
            write_source_file(tmp_path / "calls.csv", calls_df.toArrow(), ","),
            str(tmp_path),
        )


def test_late_arriving_snapshot_updates_master(dunlake, spark, tmp_path):
    table_args = ("--tables", tmp_path / "tables")
    store_args = ("--store-dir", tmp_path / "store")
    last_row_id = "0"
    for file_name, debt in [("b.csv", "1000"), ("a.csv", "7")]:
        snapshot_df = table(
            spark, "assignment_snapshots", {"c57": "2/1/2024", "c9": debt}
        )
        write_source_file(tmp_path / "in" / file_name, snapshot_df.toArrow())
        assert dunlake(
            "land", "assignment_snapshots", tmp_path / "in", *table_args
        ).startswith("1\t")
        last_row_id = dunlake(
            "load", "master", *table_args, *store_args, "--after-row", last_row_id
        ).split()[-1]
    assert collect_sorted_tuples(
        read_master(TableStore(spark, str(tmp_path / "store"))), "account", "debt"
    ) == [("10", 7)]
    assert len(dunlake("unused", *store_args).splitlines()) == 1


def test_lead_scoring_requires_stored_model(dunlake, sample_dir, tmp_path):
    dir_args = "--tables", sample_dir, "--store-dir", tmp_path
    assert "Nothing has been loaded" in dunlake(
        "score", "leads", *dir_args, exit_code=1
    )
    dunlake("query", "call_answer_model", *dir_args)
    assert "score" in dunlake("score", "leads", *dir_args, "--at", RUN_TIME)


def test_form_and_stage_lists_apply_date_flash_and_placeholder_options(
    dunlake, spark, tmp_path
):
    rows = [
        {
            "cuenta": "1",
            "celular1": "3100000001",
            "email1": "a@own.example",
            "fecha_vencimiento": "15/1/2024",
        },
        {
            "cuenta": "2",
            "celular1": "3100000002",
            "email1": "b@example.com",
            "identificacion": "2",
        },
    ]
    path = write_source_file(
        tmp_path / "portfolio.csv", table(spark, "portfolio", *rows).toArrow()
    )
    form_args = ("form", path, "--stages", 30, "--origins", "BSCS")
    due_args = ("--due-on", "2024-01-15")
    dunlake(
        *form_args, "--channel", "SMS", "--flash", *due_args, "--out", tmp_path / "sms"
    )
    [record] = read_export(tmp_path / "sms")
    assert (record["Cuenta_Next"], record["Canal"]) == ("1", "SMS_FLASH")
    dunlake(
        *form_args,
        "--channel",
        "EMAIL",
        "--placeholders",
        "@own.",
        "--out",
        tmp_path / "email",
    )
    assert [record["Cuenta_Next"] for record in read_export(tmp_path / "email")] == [
        "2"
    ]
    for job in ("six-slots", "person-phones", "three-phones"):
        stdout = dunlake(
            "export",
            job,
            path,
            "--separator",
            ";",
            "--stage",
            30,
            *due_args,
            "--out",
            tmp_path,
        )
        assert stdout.startswith("1\t")


def test_morning_run_applies_flash_and_placeholder_options(
    dunlake, spark, deliveries, tmp_path
):
    rows = [
        {"cuenta": "1", "celular1": "3100000001", "email1": "a@own.example"},
        {"cuenta": "2", "email1": "b@example.com", "identificacion": "2"},
    ]
    portfolio_path = write_source_file(
        tmp_path / "portfolio.csv", table(spark, "portfolio", *rows).toArrow()
    )
    input_args = (
        "--assignment",
        deliveries / "raw_assignment.csv",
        "--history",
        deliveries / "archive/historico",
    )
    out_args = "--out", tmp_path / "out", "--run-time", RUN_TIME
    dunlake(
        "morning",
        *input_args,
        "--portfolio",
        portfolio_path,
        *out_args,
        "--flash",
        "--placeholders",
        "@own.",
    )
    [sms], [email] = (
        read_export(next((tmp_path / "out").glob(f"{channel}_*")))
        for channel in ("SMS", "EMAIL")
    )
    assert (sms["Cuenta_Next"], sms["Canal"], email["Cuenta_Next"]) == (
        "1",
        "SMS_FLASH",
        "2",
    )


def test_export_fails_on_lines_with_extra_fields_unless_quarantined(dunlake, tmp_path):
    (tmp_path / "a.csv").write_text(
        "identificacion;cuenta;marca\n1;10;30\n1;11;30\n2;2;0;30\n"
    )
    export_args = (
        "export",
        "account-roster",
        tmp_path / "a.csv",
        "--out",
        tmp_path / "out",
        "--accounts-per-row",
        1,
    )
    assert "a.csv:4" in dunlake(*export_args, exit_code=1)
    dunlake(*export_args, "--set-aside", tmp_path / "aside")
    assert sorted(record["Fila"] for record in read_export(tmp_path / "out")) == [
        "1",
        "2",
    ]
    assert read_export(tmp_path / "aside") == [
        {"file_path": "a.csv", "line_no": "4", "line": "2;2;0;30"}
    ]


def test_plan_exports_selected_contacts_by_channel(dunlake, sample_dir, tmp_path):
    plan_args = (
        "plan",
        "--tables",
        sample_dir,
        "--out",
        tmp_path,
        "--run-time",
        RUN_TIME,
    )
    assert "EMAIL" in dunlake(*plan_args, "--preview") and not list(tmp_path.iterdir())
    dunlake(*plan_args, "--files", 2)
    contact_columns = {
        "EMAIL": "Dato_Contacto",
        "SMS": "Dato_Contacto",
        "IVR": "PHONE NUMBER",
        "BOT": "CELULAR",
    }
    exported = [
        (channel, record[column].strip())
        for channel, column in contact_columns.items()
        for record in read_export(next(tmp_path.glob(f"{channel}_*")))
    ]
    assert sorted(exported) == collect_sorted_tuples(
        run_sql(sample_dir, DAILY_CONTACT_PLAN), "channel", "contact"
    )
