"""Tests for campaign eligibility, phone and email selection, and amounts due."""

from datetime import date
from decimal import Decimal

import pytest

from dunlake.operators.columns import MissingColumnsError
from dunlake.plans.campaigns import (
    audiences,
    bots,
    email,
    forms,
    ivr,
    retail,
    sms,
    stage_lists,
    summary,
)
from dunlake.plans.campaigns.eligibility import CampaignSpec, filter_eligible_rows
from dunlake.plans.campaigns.wordings import DEFAULT_TEMPLATES
from dunlake.rules import Channel, Discount, PhoneKind
from dunlake.schemas import PHONE_SLOTS
from dunlake.sources.tables import read_table
from tests.support import (
    RUN_TIME,
    STAMP,
    list_export_files,
    read_export,
    table,
    collect_sorted_tuples,
    values,
)

ONE, TWO, THREE, FOUR = (f"310000000{n}" for n in range(1, 5))
LANDLINE = "6012345678"


@pytest.fixture
def portfolio(spark):
    return lambda *overrides: table(spark, "portfolio", *overrides)


def test_applies_each_eligibility_rule(portfolio):
    eligible = [
        {},
        {"tipo_pago": "Pago Parcial"},
        {"origen": "RR", "cuenta": "1-2", "referencia": None},
    ]
    ineligible = [
        {"tipo_pago": "Pago Total"},
        {"referencia": ""},
        {"cuenta": "-"},
        {"marca": "CASTIGO"},
        {"origen": None},
        {"mod_init_cta": "0.99"},
        {"mod_init_cta": "999999999.01"},
        {"mod_init_cta": "$ 90000"},
    ]
    actual = collect_sorted_tuples(
        filter_eligible_rows(portfolio(*eligible, *ineligible)), "row_id", "referencia"
    )
    assert actual == [(1, "9000"), (2, "9000"), (3, "12")]


@pytest.mark.parametrize(
    "spec, expected",
    [
        (CampaignSpec(stages=["60"]), [2]),
        (CampaignSpec(origins=["BSCS"]), [1]),
        (CampaignSpec(discount=Discount.WITH), [2]),
        (CampaignSpec(discount=Discount.WITHOUT), [1]),
        (CampaignSpec(min_amount=60_000, max_amount=100_000), [2]),
        (CampaignSpec(plan="Equipo"), [2]),
        (CampaignSpec(due_on=date(2024, 1, 5)), [2]),
        (CampaignSpec(assigned_before=date(2024, 1, 1)), [2]),
    ],
)
def test_applies_each_campaign_spec_filter(portfolio, spec, expected):
    overrides = {
        "marca": "60",
        "origen": "SGA",
        "descuento": "50",
        "mod_init_cta": "100000",
        "nombre_plan": "Equipo",
    }
    dates = {"fecha_vencimiento": "5/1/2024 0:00", "fecha_asignacion": "2023-12-31"}
    df = portfolio({"fecha_asignacion": "1/1/2024"}, overrides | dates)
    assert values(filter_eligible_rows(df, spec), "row_id") == expected


@pytest.mark.parametrize(
    "choices",
    [{"stages": "30"}, {"discount": "todo"}, {"min_amount": 9, "max_amount": 9}],
)
def test_campaign_spec_rejects_invalid_options(choices):
    with pytest.raises((TypeError, ValueError)):
        CampaignSpec(**choices)


@pytest.mark.parametrize(
    "choices",
    [{"groups": "Rotativo"}, {"groups": ["Rotativo"], "min_fee": 9, "max_fee": 1}],
)
def test_retail_spec_rejects_invalid_options(choices):
    with pytest.raises((TypeError, ValueError)):
        retail.RetailSpec(**choices)


def test_campaign_reports_all_missing_required_columns(portfolio):
    with pytest.raises(MissingColumnsError, match="marca, celular3"):
        sms.build_sms_list(portfolio().drop("marca", "celular3", "email1"), RUN_TIME)


def test_campaign_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    df = email.build_email_list(
        read_table(spark, sample_dir, "portfolio"),
        RUN_TIME,
        CampaignSpec(stages=["30", "60"]),
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert (
        "In(marca, [30,60])" in plan
        and "celular1" not in plan
        and plan.count("+- Exchange") == 1
    )


def test_sms_list_deduplicates_by_account_and_mobile(portfolio):
    df = portfolio(
        {"celular1": ONE, "celular2": TWO, "celular3": LANDLINE, "fijo1": THREE},
        {
            "cuenta": "1-0",
            "celular9": ONE,
            "celular10": ONE,
            "mod_init_cta": "90000",
            "descuento": "30",
        },
    )
    actual = collect_sorted_tuples(
        sms.build_sms_list(df, RUN_TIME, flash=True),
        "dato_contacto",
        "form_moneda",
        "canal",
        "hora_real",
    )
    assert actual == [
        (ONE, "$ 63,000", "SMS_FLASH", "09:30"),
        (TWO, "$ 1,000", "SMS_FLASH", "09:30"),
    ]


def test_default_templates_include_reference_and_amount(portfolio):
    recipients_df = sms.build_sms_list(
        portfolio({"celular1": ONE, "descuento": "10%"}), RUN_TIME
    )
    messages = values(sms.fill_messages(recipients_df, DEFAULT_TEMPLATES), "message")
    assert len(set(messages)) == 21 and all(
        "9000" in text and "$ 900" in text and "{" not in text for text in messages
    )


def test_emails_are_lowercased_before_deduplication(portfolio):
    df = portfolio(
        {"email1": "Ana@example.com"},
        {"email1": "ana@EXAMPLE.com"},
        {"email1": "x@acreedor.example"},
    )
    assert values(
        email.build_email_list(df, RUN_TIME, placeholders=["acreedor"]), "dato_contacto"
    ) == ["ana@example.com"]


def test_ivr_list_deduplicates_phones_by_highest_balance_then_lowest_account(portfolio):
    df = portfolio(
        {"cuenta": "3-", "celular1": ONE, "fijo1": LANDLINE},
        {"cuenta": "20-", "linea_min": LANDLINE},
        {"cuenta": "9", "fijo3": ONE, "mod_init_cta": "1001", "descuento": "90"},
    )
    assert collect_sorted_tuples(
        ivr.build_ivr_list(df), "phone_number", "source_id"
    ) == [(ONE, "9"), (LANDLINE, "20-")]
    assert values(
        ivr.build_ivr_list(df, CampaignSpec(phone_kind=PhoneKind.MOBILE)),
        "phone_number",
    ) == [ONE]


def test_bot_list_selects_lowest_account_with_a_phone(portfolio):
    eleven_phones = {
        slot: str(3200000020 - n) for n, slot in enumerate(PHONE_SLOTS[:11])
    }
    df = portfolio(
        {"cuenta": "1"},
        {"cuenta": "10", "celular1": FOUR, "celular2": TWO},
        {"cuenta": "10", "celular1": THREE, "fijo1": LANDLINE, "fijo2": TWO},
        {"cuenta": "2", "celular1": ONE},
        {"identificacion": "2", **eleven_phones},
    )
    actual = collect_sorted_tuples(
        bots.build_multi_phone_list(df),
        "identificacion",
        "phone_number",
        "phone_number_2",
        "phone_number_3",
    )
    assert actual[:2] == [("1", TWO, THREE, FOUR), ("1", LANDLINE, "", "")]
    assert [phone for row in actual[2:] for phone in row[1:]] == sorted(
        eleven_phones.values()
    )[:9]


def test_phones_are_ranked_per_person_across_accounts(portfolio):
    df = portfolio(
        {"celular1": TWO}, {"cuenta": "11", "celular1": TWO, "celular2": "3000000000"}
    )
    actual = collect_sorted_tuples(
        stage_lists.build_person_phone_list(df, "30"),
        "cuenta_next",
        "filtro",
        "phone2",
        "phone3",
    )
    assert actual == [("10", 2, TWO, ""), ("11", 1, TWO, ""), ("11", 2, TWO, "")]


def test_three_phone_list_deduplicates_phones(portfolio):
    df = portfolio(
        {"celular1": ONE, "celular2": TWO},
        {"cuenta": "1.1", "celular1": ONE, "mod_init_cta": "2000"},
    )
    actual = collect_sorted_tuples(
        stage_lists.build_three_phone_list(df, "30"), "cuenta", "phone1", "phone2"
    )
    assert actual == [("10", TWO, None), ("11", ONE, None)]


def test_mobile_account_can_be_restricted_to_its_own_line(portfolio):
    phones = {"celular1": ONE, "celular2": TWO}
    df = portfolio(
        {"cuenta": "own", "linea_min": ONE, **phones},
        {"cuenta": "junk", "linea_min": "x", **phones},
        {"cuenta": "home", "linea_min": ONE, "origen": "RR", **phones},
    )
    assert collect_sorted_tuples(audiences.get_own_line_phones(df)) == [
        ("home", ONE, True),
        ("home", TWO, False),
        ("own", ONE, True),
    ]


@pytest.mark.parametrize(
    "channel, records",
    [(Channel.SMS, 2), (Channel.EMAIL, 2), (Channel.IVR, 4), (Channel.BOT, 3)],
)
def test_summary_counts_account_once_in_its_highest_debt_group(
    portfolio, channel, records
):
    df = portfolio(
        {
            "celular1": ONE,
            "fijo1": LANDLINE,
            "linea_min": THREE,
            "email1": "a@example.com",
        },
        {
            "celular1": TWO,
            "email1": "b@example.com",
            "marca": "60",
            "mod_init_cta": "2000.9",
            "descuento": "50",
        },
    )
    cells = {
        (stage, origin): metrics
        for stage, origin, *metrics in collect_sorted_tuples(
            summary.summarize_campaign(df, channel)
        )
    }
    assert len(cells) == 60 and cells["Total", "Total"] == [1, 2000, records]
    assert (cells["60", "BSCS"], cells["30", "Total"], cells["0", "RR"]) == (
        [1, 2000, 1],
        [0, 0, records - 1],
        [0] * 3,
    )


@pytest.mark.parametrize(
    "choices, expected",
    [
        ({}, ["Brigada", "Honorarios", "Sin clasificar"]),
        ({"client_type": retail.ClientType.FEES}, ["Honorarios", "Sin clasificar"]),
        ({"benefit": Discount.WITH}, ["Brigada"]),
        ({"client_type": retail.ClientType.BRIGADE, "benefit": Discount.WITHOUT}, []),
        ({"phone_kind": PhoneKind.LANDLINE}, ["Honorarios"]),
        ({"min_fee": 101}, []),
    ],
)
def test_applies_retail_spec_filters(spark, choices, expected):
    credits_df = table(
        spark,
        "retail_credits",
        {"dias_mora": "360", "telefono2": LANDLINE},
        {"dias_mora": "361", "telefono1": ONE},
        {"dias_mora": "366", "telefono1": TWO},
        {"dias_mora": "366", "telefono1": THREE, "ultimo_perfil_mes": None},
    )
    leads_df = retail.build_retail_list(
        credits_df, retail.RetailSpec(["Rotativo"], **choices)
    )
    assert collect_sorted_tuples(leads_df, "tipo_de_cliente", "honorarios") == [
        (client_type, Decimal(100)) for client_type in expected
    ]


def test_run_forms_writes_per_request_directories_idempotently(
    spark, portfolio, tmp_path
):
    form = {
        "stages": ["30"],
        "origins": ["BSCS"],
        "benefits": "Todo",
        "phone_kind": "Fijo",
        "n_files": 2,
    }
    requests_df = table(
        spark,
        "campaign_requests",
        form | {"request_id": 1, "channel": "BOT"},
        form
        | {
            "request_id": 2,
            "channel": "SMS",
            "min_amount": "900",
            "max_amount": "1000",
        },
        form
        | {
            "request_id": 3,
            "channel": "SMS",
            "min_amount": "1000",
            "max_amount": "900",
        },
    )
    portfolio_df = portfolio({"celular1": ONE, "celular2": TWO, "fijo1": LANDLINE})
    for _ in range(2):
        assert collect_sorted_tuples(
            forms.run_forms(requests_df, portfolio_df, str(tmp_path), RUN_TIME)
        ) == [
            (1, "BOT", "ok", 1, 1, 1000),
            (2, "SMS", "ok", 2, 1, 2000),
            (3, "SMS", "bad_range", None, None, None),
        ]
        assert {
            str(path.relative_to(tmp_path)): len(read_export(path))
            for path in tmp_path.glob("*/*")
        } == {
            f"request_1/BOT_SinglePhone_{STAMP}": 1,
            f"request_1/BOT_MultiPhone_{STAMP}": 1,
            f"request_2/SMS_MULTIMARCA_{STAMP}": 2,
        }
        assert len(list_export_files(tmp_path / "request_2")) <= 2
