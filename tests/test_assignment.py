"""Tests for assignment repair, routing, phones, chunking and the contact book. The malformed rows are synthetic."""

from collections import Counter

import pytest

from dunlake.plans.assignment import base, contact_book, lines, repair, split
from dunlake.sources.store import TableStore
from tests.support import table, collect_sorted_tuples, values


@pytest.fixture
def raw(spark):
    return lambda *overrides: table(spark, "raw_assignment", *overrides)


def test_routes_rows_with_missing_stage_or_origin(raw):
    df = raw(
        {"c13": None},
        {"c7": "Y", "c3": "ASCARD"},
        {"c7": "Y", "c3": None, "c52": "1", "c53": "", "c56": "2"},
    )
    assert collect_sorted_tuples(
        base.classify_assignments(df), "row_id", "route", "active_lines"
    ) == [
        (1, "MULTIMARCA", ""),
        (2, "Castigo_ASCARD", ""),
        (3, "Castigo_multiorigen", "1,2"),
    ]


def test_realigns_trailing_fields_embedded_in_address(raw):
    merged_fields = ";".join(
        ['Calle "5', " Centro", "", "", "ACTIVADA", *[""] * 30, "1, 2,,4", "surplus"]
    )
    df = raw(
        {"c17": merged_fields, "c56": "old"},
        {"c17": "Calle 5; piso 2", "c18": "Centro", "c56": "old"},
    )
    assert collect_sorted_tuples(
        repair.repair_rows(df),
        "row_id",
        "was_broken",
        "c17",
        "c18",
        "c52",
        "c53",
        "c54",
        "c56",
    ) == [
        (1, True, 'Calle "5', " Centro", "1", "2", None, None),
        (2, False, "Calle 5; piso 2", "Centro", None, None, None, "old"),
    ]
    assert collect_sorted_tuples(
        repair.build_upload_sheet(df), "row_id", "c21", "cuenta_copia"
    ) == [(1, "ACTIVADA", "10")]


def test_extracts_tagged_phones_for_person_with_highest_debt(raw):
    df = raw(
        {"c28": "M3000000000", "c47": "m3100000001"},
        {"c1": "cc1.2", "c9": "2000", "c56": "3000000000*"},
    )
    upload_df = lines.build_contact_upload(lines.extract_valid_phones(df))
    assert collect_sorted_tuples(upload_df, "identificacion", "cruice") == [
        ("12", "103000000000")
    ]


def test_legacy_landline_repair_requires_known_location(raw):
    df = raw(
        {"c47": "234 5678", "c22": "VALLE/CALI"},
        {"c47": "2345678"},
        {"c47": "42345678", "c22": "OTRO"},
    )
    assert values(lines.repair_legacy_landlines(df), "dato") == [
        "6012345678",
        "6022345678",
    ]


@pytest.mark.parametrize("n_rows, sizes", [(11, {1: 3, 2: 3, 3: 5}), (2, {3: 2})])
def test_assigns_remainder_to_last_chunk(spark, n_rows, sizes):
    assert (
        Counter(
            values(
                split.assign_chunks(spark.range(n_rows).toDF("row_id"), 3), "file_no"
            )
        )
        == sizes
    )


def test_creditor_phone_upsert_is_idempotent(spark, raw, tmp_path):
    portfolio_df = table(
        spark, "portfolio", {"celular1": "3100000001", "fijo1": "6012345678"}
    )
    contact_book.add_portfolio_phones(TableStore(spark, str(tmp_path)), portfolio_df)
    assignment_df = raw({"c28": "3100000002", "c47": "2345678"})
    for _ in range(2):
        contact_book.upsert_creditor_phones(
            TableStore(spark, str(tmp_path)), assignment_df
        )
        assert collect_sorted_tuples(
            contact_book.read_contact_book(TableStore(spark, str(tmp_path)))
        ) == [
            ("10", "3100000001", "portfolio", False),
            ("10", "3100000002", "valid", True),
            ("10", "6012345678", "portfolio", True),
        ]
