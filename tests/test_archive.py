"""Tests for parsing archived files with varying headers and encodings. The malformed lines are synthetic."""

import pytest

from dunlake.plans.archive import counts, earlier_exports, marks, sql
from dunlake.sources.lines import read_lines
from tests.support import (
    assert_same_table,
    run_sql,
    table,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def file_of(spark):
    def make_lines_df(*raw_lines):
        rows = (
            {"file_path": "a.csv", "line_no": n, "raw_line": line}
            for n, line in enumerate(raw_lines, 1)
        )
        return table(spark, "archive_lines", *rows)

    return make_lines_df


def test_flags_malformed_lines(file_of):
    header = b'Marca;"CUENTA";cuenta'
    lines_df = file_of(
        b"\xef\xbb\xbf" + header, b'"";"a;""b""";2', b"", header, b"30;1", b'30;a"b;2'
    )
    assert collect_sorted_tuples(
        earlier_exports.parse_export_records(lines_df),
        "line_no",
        "damage",
        "marca",
        "cuenta",
    ) == [
        (2, None, None, 'a;"b"'),
        (5, "wrong_field_count", None, None),
        (6, "bad_quotes", None, None),
    ]


def test_whole_file_falls_back_to_latin_1_on_invalid_utf8(file_of):
    lines_df = file_of(b"cuenta", "ñ".encode(), b"", "ñ".encode("latin-1"))
    assert values(earlier_exports.parse_export_records(lines_df), "cuenta") == [
        "Ã±",
        "ñ",
    ]
    assert collect_sorted_tuples(counts.count_records(lines_df)) == [
        ("a.csv", "ISO-8859-1", 4, 2, 9)
    ]


def test_parses_long_quoted_field_without_truncation(file_of):
    lines_df = file_of(b"cuenta", b'"' + b'a;""' * 200_000 + b'"')
    assert values(earlier_exports.parse_export_records(lines_df), "cuenta") == [
        'a;"' * 200_000
    ]


def test_filter_new_accounts_compares_keys_without_normalization(spark, file_of):
    portfolio_df = table(
        spark,
        "portfolio",
        *({"cuenta": account} for account in ["007", "7", "7", "", None]),
    )
    new_accounts_df = earlier_exports.filter_new_accounts(
        portfolio_df, file_of(b"cuenta;marca", b"007;30", b";30")
    )
    assert values(new_accounts_df, "row_id") == [2, 3, 4, 5]


def test_results_from_archive_files_match_reference_sql(spark, sample_dir, deliveries):
    lines_df = read_lines(spark, str(deliveries / "archive"))
    merged_df = earlier_exports.parse_export_records(
        lines_df.filter("file_path LIKE 'historico/%'")
    ).filter("damage IS NULL")
    for actual_df, query in [
        (
            counts.count_records(lines_df),
            f"SELECT * EXCLUDE n_bytes FROM ({sql.FILE_RECORD_COUNTS})",
        ),
        (
            marks.extract_account_flags(lines_df.filter("file_path LIKE 'marcas/%'")),
            sql.ACCOUNT_MARKS,
        ),
        (merged_df, sql.MERGE_EXPORT_FILES),
    ]:
        expected = run_sql(sample_dir, query)
        assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)
