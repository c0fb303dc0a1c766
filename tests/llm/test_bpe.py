"""Test prefix-table BPE encoding against tiktoken, and decoding with round trips."""

import struct
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlake.llm import bpe, queries
from dunlake.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    Vocabulary,
    decode_ids,
    encode_documents,
    build_prefix_table,
    ids_from_prefix_table,
)
from dunlake.llm.splitting import build_splitter
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import frame, collect_sorted_tuples

VOCABULARY = Vocabulary.load(queries.BYTE_RANKS)
CODEC = Codec(VOCABULARY)
TEXTS = st.text(st.sampled_from("aabehlnst  \n'1=é日😀"), max_size=40)


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    def encode(text):
        ids = encoding.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


expected_ids = build_reference_encoder(VOCABULARY)


def test_edge_case_and_duplicate_rows_round_trip(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    encoded = encode_documents(
        docs.union(docs).coalesce(2), VOCABULARY, with_decoded=True
    )
    expected = [
        (n, expected_ids(text), *[(text or "").encode()] * 2)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_tuples(
        encoded.withColumn("again", decode_ids("ids", VOCABULARY))
    ) == sorted(2 * expected)


def test_null_id_and_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT bigint(NULL) AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_tuples(encode_documents(docs, VOCABULARY)) == [
        (None, expected_ids("a�b"))
    ]


def test_newly_assigned_code_points_match_tiktoken(spark):
    code_points = [
        *VOCABULARY.replaced,
        *range(0x20, 0xD800, 37),
        *range(0xE000, 0x110000, 997),
    ]
    text = "".join(f" {chr(point)}'s a{chr(point)}1" for point in code_points)
    assert collect_sorted_tuples(
        encode_documents(documents(spark, [text]), VOCABULARY)
    ) == [(0, expected_ids(text))]
    assert CODEC.read_table(CODEC.revise(b"", text)) == expected_ids(text)


def test_substitute_characters_affect_splits_but_not_output_text():
    assert build_splitter(SPLIT_PATTERN, {})("añb c") == ["añb", " c"]
    assert build_splitter(SPLIT_PATTERN, {ord("ñ"): "#"})("añb c") == [
        "a",
        "ñ",
        "b",
        " c",
    ]


def test_sample_documents(spark, sample_dir):
    encoded = [
        (row["doc_id"], expected_ids(row["text"]), row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in encoded
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(prefix, removed, inserted, suffix):
    updated = CODEC.revise(
        CODEC.revise(b"", prefix + removed + suffix), prefix + inserted + suffix
    )
    assert updated == CODEC.revise(b"", prefix + inserted + suffix)
    assert (
        CODEC.read_table(updated)
        == CODEC.encode(prefix + inserted + suffix)
        == expected_ids(prefix + inserted + suffix)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, text):
    ranked = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(ranked)}, ".+")
    assert Codec(vocabulary).encode(text) == build_reference_encoder(vocabulary)(text)


@pytest.mark.parametrize(
    "edited, n_computed",
    [("one tooth three", 4), ("one two threefold", 4), ("one two thr", 0)],
)
def test_recomputes_only_entries_near_edit(monkeypatch, edited, n_computed):
    table = CODEC.revise(b"", "one two three")
    extend = CODEC.extend
    computed_counts = []

    def spy_extend(last, data):
        computed_counts.append(len(data) - len(last))
        return extend(last, data)

    monkeypatch.setattr(CODEC, "extend", spy_extend)
    assert (
        CODEC.read_table(CODEC.revise(table, edited)) == expected_ids(edited)
        and sum(computed_counts) == n_computed
    )


@pytest.mark.parametrize("unit", ["a", "=", " ", "7", "ab", "é", "日本", "😀", "qzxjv"])
def test_short_and_long_words_in_one_batch(unit):
    texts = [unit * n for n in [*range(70), 5_000]]
    assert CODEC.encode_all(texts).to_pylist() == list(map(expected_ids, texts))


def test_multilingual_vocabulary(sample_dir):
    vocabulary = Vocabulary.load("byte_bpe_multi_50k.tiktoken")
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert Codec(vocabulary).encode_all(texts).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_pair_cache_eviction_does_not_change_ids(monkeypatch, sample_dir):
    monkeypatch.setattr(bpe, "_MOST_REMEMBERED", 3)
    text = max(
        (row["text"] for row in read_sample_rows(sample_dir, "documents")), key=len
    )
    assert Codec(VOCABULARY).encode(text) == expected_ids(text)


def test_prefix_tables_update_when_text_changes(spark):
    versions = [(0, "a  b", "a  bc "), (1, None, "new"), (2, "gone", None)]
    df = frame(spark, "n int, before string, after string", versions).coalesce(1)
    updated = build_prefix_table(
        "after", VOCABULARY, earlier=build_prefix_table("before", VOCABULARY)
    )
    actual = df.select("n", ids_from_prefix_table(updated, VOCABULARY))
    assert collect_sorted_tuples(actual) == [
        (n, expected_ids(text)) for n, _, text in versions
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(encode_documents(documents(spark, []), VOCABULARY)) == []
    )
