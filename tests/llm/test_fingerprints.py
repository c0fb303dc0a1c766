"""Test multiset fingerprints against a reference built on integer sums, and check their algebraic properties."""

import struct
from hashlib import shake_128

import pytest

from dunlake.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    add_paragraphs,
    remove_paragraphs,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import frame, collect_sorted_tuples


def reference_fingerprint(text):
    hash_sums, sign_sums = [0] * 32, [0] * 128
    for paragraph in filter(None, (text or "").split("\n")):
        digest = shake_128(paragraph.encode()).digest(144)
        hash_sums = [
            (total + value) % 2**32
            for total, value in zip(hash_sums, struct.unpack("<32I", digest[:128]))
        ]
        signs = f"{int.from_bytes(digest[128:]):0128b}"
        sign_sums = [
            (total + 2 * int(sign) - 1) % 2**16 for total, sign in zip(sign_sums, signs)
        ]
    return struct.pack("<32I128H", *hash_sums, *sign_sums)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "again\n" * 33_000]
    actual = documents(spark, texts).select("doc_id", fingerprint("text"))
    assert collect_sorted_tuples(actual) == [
        (n, reference_fingerprint(text)) for n, text in enumerate(texts)
    ]


def test_incremental_updates_do_not_require_original_text(spark):
    edits = frame(
        spark,
        "n int, known binary, inserted string, deleted string",
        [
            (0, reference_fingerprint("a\nb\nb"), "c\na", "b"),
            (1, None, "a", None),
            (2, reference_fingerprint("a"), None, "a"),
        ],
    )
    actual = edits.select(
        "n", remove_paragraphs(add_paragraphs("known", "inserted"), "deleted")
    )
    assert collect_sorted_tuples(actual) == [
        (0, reference_fingerprint("a\na\nb\nc")),
        (1, reference_fingerprint("a")),
        (2, bytes(384)),
    ]


def test_similarity_reflects_paragraph_overlap(spark):
    pairs = [
        ("a\nb\nc", "c\n\nb\na\n"),
        (None, ""),
        ("a", "a\na"),
        ("a", ""),
        (make_paragraphs(range(100)), make_paragraphs(range(50, 150))),
        (make_paragraphs(range(100)), make_paragraphs(range(100, 200))),
    ]
    df = frame(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    actual = [
        value
        for _, value in collect_sorted_tuples(
            df.select(
                "n", fingerprint_similarity(fingerprint("one"), fingerprint("other"))
            )
        )
    ]
    assert actual[:4] == [1, 1, 127 / 128, 0]
    assert actual[4:] == pytest.approx([0.5, 0], abs=0.2)


def test_empty_input(spark):
    assert collect_sorted_tuples(documents(spark, []).select(fingerprint("text"))) == []
