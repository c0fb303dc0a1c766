"""Test WARC round trips, and the merged index against an in-memory sort. All pages and URLs are synthetic."""

import gzip
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dunlake.llm import queries, sql
from dunlake.llm.capture_index import (
    get_capture_history,
    merge_index,
    merge_runs,
    read_manifest,
    url_key,
)
from dunlake.llm.warc import parse_record, read_captures, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, frame, collect_sorted_tuples

# This local time does not exist in the test session's time zone.
CRAWL_TIME = datetime(2024, 9, 8, 0, 30)


def write_test_archive(spark, tmp_path, rows, **options):
    pages = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string, seen timestamp_ntz", rows)
    )
    archive_dir = str(tmp_path / "web archive")
    write_archives(pages, archive_dir, col("seen"), **options)
    return archive_dir


@given(
    st.lists(
        st.lists(st.text("abc", max_size=3).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTP://user@WWW.Example.org:80/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("https://m.example.org:8080", "org,example,m:8080)/"),
        ("example.org/é b\r\n", "org,example)/%c3%a9%20b%0d%0a"),
        ("", ")/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spread_spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS[2:], "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"]
    rows = [
        (n, f"http://example.org/{n}\r\nPage-ID: 7", html, CRAWL_TIME)
        for n, html in enumerate(payloads, 100)
    ]
    rows += [
        (1, None, None, None),
        (2, "", "", CRAWL_TIME),
        (2, "", "", CRAWL_TIME),
        (None, None, "", CRAWL_TIME),
        (-5, "x", "a", CRAWL_TIME),
    ]
    archive_dir = write_test_archive(spread_spark, tmp_path, rows)
    records = read_captures(
        merge_index(spread_spark, archive_dir), archive_dir
    ).toArrow()
    assert collect_sorted_tuples(
        records, "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    ) == [
        (-5, "revisit", 100 + payloads.index("a"), 1, None),
        (1, "revisit", 2, 0, None),
        *[(2, "response", None, 0, b"")] * 2,
        *(
            (n, "response", None, len(html.encode()), html.encode())
            for n, html in enumerate(payloads, 100)
        ),
        (None, "response", None, 0, b""),
    ]
    assert collect_sorted_tuples(records, "page_id", "url", "date")[1:3] == [
        (1, "about:blank", "1970-01-01T00:00:00Z"),
        (2, "about:blank", "2024-09-08T00:30:00Z"),
    ]


def test_writes_standard_warc_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    rows = [
        (n, "http://example.org", html, CRAWL_TIME)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_test_archive(spark, tmp_path, rows, min_revisit_bytes=3, archive_bytes=1)
    decompressed = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    records = sorted(decompressed, key=lambda record: parse_record(record)["page_id"])
    assert [parse_record(record)["refers_to"] for record in records] == [
        None,
        None,
        3,
        None,
    ]
    assert records[3].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and records[
        3
    ].endswith(b"\r\n\r\nabc\r\n\r\n")
    assert b"sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5" in records[3]
    assert (
        records[3].split(b"\r\n")[2].replace(b"Record-ID", b"Refers-To") in records[2]
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        # Intentionally corrupt the payload so the digest check fails.
        parse_record(records[3].replace(b"\nabc\r", b"\nabd\r"))


def test_merged_index_is_sorted_and_splits_skewed_url_across_partitions(
    spark, tmp_path
):
    urls = [
        "https://example.org/hot" if n % 2 else f"http://host{n % 37}.example.net/"
        for n in range(3_000)
    ]
    rows = [
        (n, url, str(n), CRAWL_TIME - timedelta(hours=n)) for n, url in enumerate(urls)
    ]
    archive_dir = write_test_archive(spark, tmp_path, rows, archive_bytes=60_000)
    # Simulate an orphan file left by a failed task.
    (tmp_path / "web archive" / "unlisted.cdx").write_text(
        "org,example)/hot 20240101000000 1 response X gone 0 1\n"
    )
    assert read_manifest(spark, archive_dir).count() > 10

    index = merge_index(spark, archive_dir, captures_per_part=200).toArrow()
    actual = index.to_pylist()
    expected = sorted(
        (url_key(url), f"{crawl_time:%Y%m%d%H%M%S}", n)
        for n, url, _, crawl_time in rows
    )
    assert [
        (row["url_key"], row["timestamp"], row["page_id"]) for row in actual
    ] == expected
    assert [(row["part"], row["place"]) for row in actual] == sorted(
        {(row["part"], row["place"]) for row in actual}
    )
    assert max(row["place"] for row in actual) < 1_000
    history = get_capture_history(
        spark.createDataFrame(index), "http://www.example.org/hot/"
    ).collect()
    assert [row.page_id for row in history] == list(range(2_999, 0, -2))


def test_sample_pages(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, "pages", sql.ARCHIVED_PAGES)
    assert_same_table(queries.archived_pages(spark, sample_dir).toArrow(), expected)


def test_empty_input(spark, tmp_path):
    archive_dir = write_test_archive(spark, tmp_path, [])
    assert (
        collect_sorted_tuples(
            read_captures(merge_index(spark, archive_dir), archive_dir)
        )
        == []
    )
