"""End-to-end tests for every CLI export, checking output directories, headers, rows and sort order."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from dunlake.cli import main
from dunlake.functions.sql import PRODUCT_CALLS
from dunlake.plans.archive import sql as archive
from dunlake.plans.assignment import sql as assignment
from dunlake.plans.campaigns import sql as campaigns
from dunlake.plans.dialer import sql as dialer
from dunlake.plans.history import sql as history
from dunlake.plans.payments import sql as payments
from dunlake.plans.portfolio import sql as portfolio
from tests.support import (
    RUN_TIME,
    STAMP,
    list_export_files,
    read_export,
    run_sql,
    collect_sorted_tuples,
)

EXPECTED_HEADER = (
    "Identificacion,Cuenta_Next,Cuenta,Fecha_Asignacion,Edad_Mora,CRM,Saldo_Asignado,Segmento,Form_Moneda,"
    "Nombre_Completo,Rango,Referencia,Min,Dato_Contacto,Canal,Hora_Envio,Hora_Real,Fecha_Envio"
)

export = pytest.mark.export


@pytest.fixture(scope="module")
def runs(request, spark, deliveries, tmp_path_factory):
    """Run the selected tests' export commands concurrently, since each one leaves most cores idle."""

    def run_exports(markers, out_dir):
        for job, *args in (marker.args for marker in reversed(markers)):
            input_path, *options = (
                str(arg).format(deliveries=deliveries, out=out_dir) for arg in args
            )
            out_args = [
                "--out",
                str(out_dir),
                "--run-time",
                RUN_TIME.isoformat(),
                "--files",
                "3",
            ]
            assert (
                main(["export", job, str(deliveries / input_path), *out_args, *options])
                == 0
            )
        return out_dir

    commands = {
        item: markers
        for item in request.session.items
        if (markers := list(item.iter_markers("export")))
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            item: pool.submit(run_exports, markers, tmp_path_factory.mktemp("out"))
            for item, markers in commands.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def out_dir(request, runs):
    return runs[request.node].result()


@pytest.fixture
def written(sample_dir, out_dir):
    def verify_export(
        prefix, query, *, header=None, separator=",", empty_cols=(), ignored_cols=()
    ):
        """Assert the export matches ``query``, excluding ``empty_cols`` and ``ignored_cols``; return its records."""
        export_dir = out_dir / f"{prefix}{STAMP}"
        records = read_export(export_dir, separator)
        assert (
            header in (None, ",".join(records[0]))
            and len(list_export_files(export_dir)) <= 3
        )
        assert not any(record[name] for record in records for name in empty_cols)
        actual = [
            [
                value
                for name, value in record.items()
                if name not in (*empty_cols, *ignored_cols)
            ]
            for record in records
        ]
        expected = collect_sorted_tuples(run_sql(sample_dir, query))
        assert sorted(actual) == sorted(
            ["" if value is None else str(value) for value in row] for row in expected
        )
        return records

    return verify_export


def make_numbered_headers(template, first, last):
    return ",".join(template.format(number) for number in range(first, last + 1))


def is_sorted_by(records, *columns):
    keys = [[record[column] for column in columns] for record in records]
    return keys == sorted(keys)


@export("sms", "portfolio.csv", "--templates", "{deliveries}/sms_templates.csv")
def test_sms(written, deliveries, sample_dir):
    message_header = make_numbered_headers("SMS_{}", 1, 21)
    header = f"{EXPECTED_HEADER},DCTO,DEUDA_REAL,FLP,PRODUCTO,plan,fechapromesa,TIPO_PAGO,SMS_0,{message_header}"
    message_cols = message_header.split(",")
    records = written(
        "SMS_MULTIMARCA_",
        campaigns.SMS_CAMPAIGN,
        header=header,
        empty_cols=["SMS_0"],
        ignored_cols=message_cols,
    )
    recipients = {
        (record["Cuenta_Next"], record["Dato_Contacto"]): record for record in records
    }
    for row in run_sql(sample_dir, campaigns.SMS_MESSAGES).to_pylist():
        assert recipients[row["cuenta_next"], row["dato_contacto"]][
            row["template_name"]
        ] == (row["message"] or "")


@export("email", "portfolio.csv")
def test_email(written):
    header = f"{EXPECTED_HEADER},descuento,DEUDA_REAL,FLP"
    records = written("EMAIL_Multimarca_", campaigns.EMAIL_CAMPAIGN, header=header)
    assert is_sorted_by(records, "CRM", "Dato_Contacto", "Edad_Mora", "Canal")


@export("ivr", "portfolio.csv")
def test_ivr(written):
    header = (
        "VENDOR LEAD CODE,SOURCE ID,PHONE NUMBER,TITLE,FIRST NAME,**,LAST NAME,FECHA_ASIGNACION,FECHA_CONTACTO,"
        "MONTO_INICIAL,DESCUENTO"
    )
    records = written("IVR_", campaigns.IVR_CAMPAIGN, header=header, empty_cols=["**"])
    assert is_sorted_by(records[::-1], "FECHA_CONTACTO", "FIRST NAME", "PHONE NUMBER")


@export("ivr", "portfolio.csv", "--plan", "Equipo", "--by-phone")
def test_ivr_for_single_plan_sorted_by_phone(out_dir):
    records = read_export(out_dir)
    assert records and is_sorted_by(records, "PHONE NUMBER")


@export(
    "ivr",
    "portfolio.csv",
    "--legacy",
    "--discount",
    "Sin Descuento",
    "--phone-kind",
    "Fijo",
)
def test_legacy_ivr(written):
    header = (
        "Telefono 1,Telefono 2,Telefono 3,**,cc,CRM Origen,**2,CUENTA,MARCA,FLP,FECHA_ASIGNACION,FECHA_CONTACTO,"
        "MONTO_INICIAL,DESCUENTO"
    )
    empty_cols = ["Telefono 2", "Telefono 3", "**", "**2"]
    records = written(
        "IVR_", campaigns.IVR_LEGACY_CAMPAIGN, header=header, empty_cols=empty_cols
    )
    assert is_sorted_by(records[::-1], "FECHA_CONTACTO", "MARCA", "Telefono 1")


@export("bots", "portfolio.csv")
def test_bots(written):
    unused_headers = "VENCIMIENTO,PRODUCTO,FIJO,TELEFONO3,DEMOGRAFICOS1,DEMORAFICOS2"
    header = (
        f"NOMBRE CAMPANA,IDENTIFICACION,NOMBRE COMPLETO,APELLIDO COMPLETO,CELULAR,MONTO,{unused_headers},"
        "MARCA,FLP,Producto_,cuenta,DCTO_"
    )
    empty_cols = ["APELLIDO COMPLETO", *unused_headers.split(",")]
    single_phone_records = written(
        "BOT_SinglePhone_",
        campaigns.BOT_SINGLE_PHONE_CAMPAIGN,
        header=header,
        empty_cols=empty_cols,
    )
    assert is_sorted_by(single_phone_records, "IDENTIFICACION", "cuenta")
    keys = [
        record["order_filter"]
        for record in written("BOT_MultiPhone_", campaigns.BOT_MULTI_PHONE_CAMPAIGN)
    ]
    assert keys == sorted(keys, key=lambda key: (len(key), key), reverse=True)


@export("six-slots", "portfolio.csv", "--stage", 30)
@export("person-phones", "portfolio.csv", "--stage", 30)
@export("three-phones", "portfolio_by_commas.csv", "--stage", 30)
def test_single_stage_lists(written):
    assert is_sorted_by(
        written("BOT_Marca_TREINTA_", campaigns.BOT_SIX_SLOT_CAMPAIGN), "Identificacion"
    )
    phones = written("BOT_Personas_Marca_TREINTA_", campaigns.BOT_PERSON_PHONE_LIST)
    assert is_sorted_by(
        [record | {"filtro": int(record["filtro"])} for record in phones],
        "identificacion",
        "filtro",
    )
    written("SMS_Marca_TREINTA_", campaigns.SMS_THREE_PHONE_LIST)


@export(
    "retail", "retail_credits.csv", "--groups", "Rotativo", "Paso Firme", "Mayor a 360"
)
def test_retail_credits(written):
    records = written(
        "IVR_Retail_",
        campaigns.RETAIL_IVR_CAMPAIGN,
        separator=";",
        empty_cols=["TITLE", "**"],
    )
    assert list(records[0])[2:6] == ["PHONE NUMBER", "TITLE", "FIRST NAME", "**"]
    assert is_sorted_by(records[::-1], "PHONE NUMBER")


@export("phone-roster", "portfolio.csv")
@export("account-roster", "portfolio.csv")
def test_rosters(written):
    records = written(
        "REORDENACION_Numeros_Contacto_",
        f"SELECT * EXCLUDE signature FROM ({portfolio.PHONE_ROSTER})",
    )
    phone_counts = [
        (int(record["No.Movil"]), int(record["No.Fijo"])) for record in records
    ]
    assert phone_counts == sorted(phone_counts, reverse=True)
    written(
        "REORDENACION_Cuentas_",
        portfolio.ACCOUNT_ROSTER,
        header="Identificacion,Cuentas",
    )


@export("contacts", "portfolio.csv")
@export("quarantine", "portfolio.csv")
def test_clean_contacts_and_quarantine(written):
    written(
        "Reporte_Contactos_",
        f"SELECT * EXCLUDE row_id FROM ({portfolio.CONTACT_CLEANER})",
    )
    quarantine_query = (
        f"SELECT * EXCLUDE row_id FROM ({portfolio.PORTFOLIO_QUARANTINE})"
    )
    written(
        "CARTERA_Cuarentena_", quarantine_query, separator=";", ignored_cols=["row_id"]
    )


@export("base", "raw_assignment.csv")
def test_base_is_split_by_route(written):
    for route in ("MULTIMARCA", "Castigo_ASCARD", "Castigo_multiorigen"):
        query = f"""SELECT {make_numbered_headers("raw.c{}", 1, 51)}, active_lines, stage, account, debt_text, segment, band
            FROM ({assignment.ASSIGNMENT_BASE}) JOIN raw_assignment AS raw USING (row_id) WHERE route = '{route}'"""
        written(
            f"BASE_Planilla_{route}_",
            query,
            header=make_numbered_headers("{}_", 1, 57),
            separator=";",
        )


@export("written-off", "raw_assignment.csv")
def test_written_off_split_reconciles_with_totals(written, out_dir):
    totals = written("BASE_Totales_", assignment.WRITTEN_OFF_SPLIT)
    for route in ("MULTIMARCA", "castigo"):
        actual = [
            (record["3_"], record["53_"])
            for record in read_export(out_dir / f"BASE_Planilla_{route}{STAMP}")
        ]
        groups = [total for total in totals if total["route"] == route]
        assert Counter(actual) == {
            (group["origen"], group["stage"]): int(group["n_rows"]) for group in groups
        }


@export("lines", "raw_assignment.csv")
def test_valid_and_repaired_phone_lines(written):
    written("ACTIVE_LINES_valido_", assignment.VALID_LINES)
    written("ACTIVE_LINES_NO_valido_", assignment.REPAIRED_LINES)


@export("repaired-rows", "raw_assignment.csv")
@export("load-sheet", "{out}/BASE_Reparada_" + STAMP)
def test_builds_load_sheet_from_repaired_rows(written):
    repaired_query = f"SELECT * EXCLUDE (row_id, was_broken) FROM ({assignment.ASSIGNMENT_ROW_REPAIR})"
    written(
        "BASE_Reparada_",
        repaired_query,
        header=make_numbered_headers("{}_", 1, 56),
        separator=";",
    )
    records = written(
        "BASE_Cargue_",
        f"SELECT * EXCLUDE row_id FROM ({assignment.LOAD_SHEET})",
        separator=";",
    )
    assert is_sorted_by(records, "21_")


@export("pieces", "raw_assignment.csv")
def test_chunks_preserve_all_rows_in_source_order(deliveries, out_dir):
    header, *lines = (deliveries / "raw_assignment.csv").read_text().splitlines()
    chunks = [path.read_text().splitlines() for path in list_export_files(out_dir)]
    size = len(lines) // 3
    assert chunks == [
        [header, *lines[:size]],
        [header, *lines[size : 2 * size]],
        [header, *lines[2 * size :]],
    ]


@export("monthly-control", "snapshots")
def test_monthly_control(written):
    query = f"""SELECT * REPLACE (
        replace(CAST(valor_deuda AS TEXT), '.', ',') AS valor_deuda,
        strftime(fecha_ingreso, '%-d/%m/%Y') AS fecha_ingreso, strftime(fecha_retiro, '%-d/%m/%Y') AS fecha_retiro
    ) FROM ({history.MONTHLY_ASSIGNMENT_CONTROL})"""
    records = written(
        "BD_Multimarca_Resumen_", query, separator=";", ignored_cols=["Date_min"]
    )
    assert ",".join(records[0]).endswith(
        f"FILTRO REFERENCIA,Date_min,{make_numbered_headers('Dia_{}', 1, 31)}"
    )
    assert all(
        record["FECHA INGRESO"].startswith(f"{record['Date_min']}/")
        for record in records
    )


@export("payments", "payments")
def test_payments(written):
    for feed in ("FO", "RR", "PYR", "PYR_ASC"):
        query = f"""SELECT cuenta, pago, fecha_aplicacion, archivo
            FROM ({payments.PAYMENT_CONSOLIDATION}) WHERE archivo = '{feed}'"""
        written(f"PAGOS_{feed}_", query, header="CUENTA,PAGO,FECHA_APLICACION,ARCHIVO")


@export("merged", "archive/historico")
@export("marks", "archive/marcas")
@export("new-accounts", "portfolio.csv", "--history", "{deliveries}/archive/historico")
def test_archive(written):
    written(
        "HISTORICO_",
        f"SELECT * EXCLUDE (file_path, line_no) FROM ({archive.MERGE_EXPORT_FILES})",
        separator=";",
    )
    relative_path_select = (
        "SELECT * REPLACE (replace(file_path, 'historico/', '') AS file_path)"
    )
    written(
        "HISTORICO_Cuarentena_",
        f"{relative_path_select} FROM ({archive.DAMAGED_EXPORT_LINES})",
        separator=";",
    )
    header = "CUENTA,CRM Origen,Edad de Deuda,POTENCIAL_MARK,PREPOTENCIAL_MARK,WRITE_MARK,TYPE_ID"
    written(
        "DTO_Base_General",
        f"SELECT * EXCLUDE (file_path, line_no) FROM ({archive.ACCOUNT_MARKS})",
        header=header,
    )
    new_accounts_query = f"SELECT * EXCLUDE row_id FROM portfolio SEMI JOIN ({archive.NEW_ACCOUNTS}) USING (row_id)"
    written("CUENTAS_Nuevas_", new_accounts_query)


@export("logins", "agent_logins.csv")
@export("tagged-calls", "call_results.csv")
def test_logins_and_tagged_calls(written):
    written("LOGUEO_", dialer.LOGIN_CLEANUP)
    tagged_select = "SELECT * EXCLUDE (call_day, account, effective), if(effective, 'Efectivo', 'No efectivo')"
    written("LLAMADAS_", f"{tagged_select} FROM ({PRODUCT_CALLS})")
