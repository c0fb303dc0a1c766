"""Tests for column functions against hand-computed values. The mojibake names are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from dunlake.functions import (
    accounts,
    dates,
    emails,
    money,
    names,
    phones,
    stages,
    text,
)
from dunlake.functions.messages import Template, billed_parts, message
from dunlake.rules import PRODUCT_LABELS, PhoneKind
from tests.support import frame

TEXT_CASES = {
    "amount": (
        text.read_amount,
        {
            " 90 ": Decimal(90),
            "-0.5": Decimal("-0.5"),
            "007": Decimal(7),
            "999999999999.99": Decimal("999999999999.99"),
            **dict.fromkeys(
                [
                    "1000000000000",
                    "1.234,50",
                    "$ 90000",
                    "1.2E+07",
                    "+5",
                    "5.",
                    "5.123",
                    "5\n",
                    "٥",
                    "",
                    None,
                ]
            ),
        },
    ),
    "integer": (
        text.read_integer,
        {" -12 ": -12, "999999999": 999999999, "1000000000": None, "8.0": None},
    ),
    "date": (
        text.read_date,
        {
            **dict.fromkeys(
                ["2024-02-09", " 9/2/2024 junk", "09/02/2024", "2024-02-09 08:00"],
                date(2024, 2, 9),
            ),
            **dict.fromkeys(
                [
                    "29/2/2023",
                    "2024-2-9",
                    "9/2/24",
                    "31/12/1899",
                    "2100-01-01",
                    "2024-02-09T08",
                    "",
                    None,
                ]
            ),
        },
    ),
    "account key": (
        accounts.account_key,
        {"0.07-1": "0071", ".-": None, "1 ": "1 ", None: None},
    ),
    "clean account": (accounts.clean_account, {"1.2-3-": "1.23", "-": ""}),
    "strip letters": (accounts.strip_letters, {"M31*0": "310", "m3Ñ": "m3Ñ"}),
    "reference label": (
        accounts.reference_label,
        {"1234": "Con referencia", "123": "Sin Referencia"},
    ),
    "mobile": (
        partial(phones.is_phone, kind=PhoneKind.MOBILE),
        {
            **dict.fromkeys(["3000000009", "3599999999"], True),
            **dict.fromkeys(
                [
                    "3000000008",
                    "3600000000",
                    "6012345678",
                    "310000000A",
                    "3100000001\n",
                    "31",
                ],
                False,
            ),
        },
    ),
    "landline": (
        partial(phones.is_phone, kind=PhoneKind.LANDLINE),
        {
            "6010000009": True,
            "6089999999": True,
            "6010000008": False,
            "3100000001": False,
        },
    ),
    "wide phone": (
        phones.is_wide_phone,
        {"3000000000": True, "6010000000": True, "6009999999": False},
    ),
    "old landline": (
        phones.is_old_landline,
        {"2345678": True, "42345678": True, "234567": False, "234567A": False},
    ),
    "area": (
        phones.area_digit,
        {
            "VALLE/CALI": "2",
            "MEDELLÍN": "4",
            "": "1",
            None: "1",
            "valle": None,
            "/CALI": None,
        },
    ),
    "discount": (
        money.discount_percent,
        {
            **dict.fromkeys([None, "", "N/A", "0%"], 0),
            "15%": 15,
            " 12.5 %": Decimal("12.5"),
            "100": 100,
            **dict.fromkeys(["100.01", "-5", "15%%", "15% ", "n/a"]),
        },
    ),
    "has discount": (
        money.has_discount,
        {**dict.fromkeys([None, "", "0", "0%", "N/A"], False), "0.0": True},
    ),
    "clean name": (
        names.clean_name,
        {
            "Sr. Israel Rojas": "ISRAEL ROJAS",
            "SEÑORA Ana  Muñoz": "ANA MUÑOZ",
            " sr/sra señor(a) Eva $Gil ": "EVA GIL",
            "Ana Sr. Gil": "ANA SR GIL",
            "Srana": "SRANA",
            "Sra": "",
            "Strauß": "STRAUSS",
            None: None,
        },
    ),
    "speakable name": (
        names.speakable_name,
        {
            "Señor MUÃ‘OZ": "MUNOZ",
            "PEÃƒÂ‘A GARCÃƒÂ\u008dA": "PENA GARCIA",
            "¿José 2 Núñez?": "JOSÉ NÚNEZ",
            None: None,
        },
    ),
    "usable address": (
        partial(emails.is_usable_email, further_placeholders=["Acreedor"]),
        {
            "a@example.com": True,
            "000@00xcom.co": True,
            **dict.fromkeys(
                ["notiene@example.com", "sin arroba", "a@acreedor.example"], False
            ),
        },
    ),
    "address channel": (
        emails.email_channel,
        {"a@example.com": "EMAIL", "a@example.com b@example.com": "DELIMITAR"},
    ),
    "scrubbed address": (
        emails.scrub_email,
        {
            "1. A@Example.com; 9. <b@example.com>": "a@example.com b@example.com",
            "NoUsa": "0",
            "11. . a": "1. a",
        },
    ),
    "product": (
        partial(text.recode, labels=PRODUCT_LABELS),
        {"RR": "Hogar", "OTRO": "OTRO", None: None},
    ),
    "billed parts": (
        billed_parts,
        {
            "ñ" * 160: 1,
            "a" * 161: 2,
            "a" * 307: 3,
            "€" + "a" * 159: 2,
            "á" * 70: 1,
            "á" + "a" * 70: 2,
            "😀" * 36: 2,
        },
    ),
    "base segment": (
        stages.assignment_segment,
        {" 84": "Personas", "81": "Negocios", None: "Negocios"},
    ),
    "history segment": (
        stages.history_segment,
        {"81": "Personas", " 84": "Negocios", None: "Negocios"},
    ),
}

AMOUNT_CASES = {
    "band": (
        money.debt_band,
        {
            "-1": "1 Menos a 20 mil",
            "20000": "1 Menos a 20 mil",
            "20000.01": "2 Entre 20 a 50 mil",
            "2000001": "9.1 Mayor a 2 millones",
            None: None,
        },
    ),
    "currency": (
        lambda amount: money.currency(money.truncate_to_pesos(amount)),
        {"1234567.9": "$ 1,234,567", None: None},
    ),
    "points": (
        lambda amount: money.format_thousands(money.truncate_to_pesos(amount), "."),
        {"-1234.9": "-1.234", "-0.5": "0"},
    ),
    "decimal comma": (money.decimal_comma, {"12345678.5": "12345678,50"}),
}


def evaluate_column(spark, schema, rows, column_expr):
    df = frame(spark, schema, rows)
    return df.select(column_expr).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("function, expected", TEXT_CASES.values(), ids=TEXT_CASES)
def test_text_function_returns_expected_values(spark, function, expected):
    actual = evaluate_column(spark, "x string", zip(expected), function(col("x")))
    assert dict(zip(expected, actual)) == expected


@pytest.mark.parametrize("function, expected", AMOUNT_CASES.values(), ids=AMOUNT_CASES)
def test_amount_function_returns_expected_values(spark, function, expected):
    actual = evaluate_column(
        spark, "x string", zip(expected), function(text.read_amount(col("x")))
    )
    assert dict(zip(expected, actual)) == expected


def test_amount_due_is_exact_and_truncated_toward_zero(spark):
    cases = {
        ("90", "30"): 63,
        ("1000.75", "N/A"): 1000,
        ("3000000000", None): 3000000000,
        ("-99", "50"): -49,
    }
    amount_due = money.amount_due(
        text.read_amount(col("balance")), money.discount_percent(col("off"))
    )
    assert evaluate_column(
        spark, "balance string, off string", [*cases, ("90", "junk")], amount_due
    ) == [*cases.values(), None]


def test_legacy_landlines_are_normalized_with_area_code(spark):
    normalized = phones.normalize_landline(col("number"), col("area"))
    legacy_rows = [("2345678", "2"), ("42345678", "8")]
    assert evaluate_column(
        spark, "number string, area string", legacy_rows, normalized
    ) == ["6022345678", "6042345678"]


def test_first_matching_flag_determines_stage(spark):
    cases = {
        ("SGA", "Y", "Y", "Y", "N"): "Churn",
        ("OTRO", "Y", "Y", "Y", "N"): "Castigo",
        ("ASCARD", "N", "Y", "Y", "N"): "Preprovision",
        ("BSCS", "N", "N", "N", "Y"): "Potencial a Castigar",
        ("BSCS", None, "N", "N", "Y"): "60",
    }
    schema = "c3 string, c5 string, c6 string, c7 string, c43 string, c13 string"
    assert evaluate_column(
        spark, schema, [(*case, "60") for case in cases], stages.assignment_stage()
    ) == list(cases.values())


def test_message_substitutes_values_literally(spark):
    template = Template("SMS_1", "{referencia} {otro} {{referencia}}", "{dcto} menos")
    rows = [("RR", "{dcto}$1", None), ("ASCARD", None, "30"), ("ASCARD", "9", None)]
    actual = evaluate_column(
        spark, "crm string, referencia string, dcto string", rows, message(template)
    )
    assert actual == ["{dcto}$1 {otro} {{dcto}$1}", "30 menos", None]


def test_periods_ignore_dst_transition_in_session_time_zone(spark):
    hour = timedelta(hours=1)
    period_start = dates.period_start(dates.period_number(col("time"), hour), hour)
    assert evaluate_column(
        spark, "time timestamp_ntz", [(datetime(2023, 9, 3, 0, 30),)], period_start
    ) == [datetime(2023, 9, 3)]
