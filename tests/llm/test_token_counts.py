"""Test that token counts match encoding each full text with the model's own tokenizer library."""

from collections import Counter
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dunlake.llm import queries
from dunlake.llm.piece_counters import load_counter
from dunlake.llm.token_counts import count_tokens
from dunlake.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import frame, collect_sorted_tuples

MODEL = SentencePieceProcessor(model_proto=read_vocabulary(queries.PIECE_MODEL))


def count_bytes_and_tokens(text):
    return len((text or "").encode()), len(MODEL.encode(text or ""))


@pytest.mark.parametrize("most_common", [0, 3, 500_000])
def test_edge_case_counts_are_independent_of_broadcast_size(spark, most_common):
    actual = count_tokens(
        documents(spark, EDGE_CASE_TEXTS), queries.PIECE_MODEL, most_common
    )
    assert collect_sorted_tuples(actual) == [
        (n, *count_bytes_and_tokens(text)) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_sample_documents(spark, sample_dir):
    expected = [
        (row["doc_id"], *count_bytes_and_tokens(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, sample_dir)) == sorted(
        (*row, row[2] > 4096) for row in expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_models(spark, sample_dir, name):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    whitespace_cases = [
        "".join(parts)
        for parts in product(
            ["a", "'s", " ", "\n", "\xa0", "\u3000", "<|endoftext|>"], repeat=4
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_cases,
        *(row["text"] for row in read_sample_rows(sample_dir, "documents")[:50]),
    ]
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    actual = count_tokens(documents(spark, texts), name, most_common=200)
    assert collect_sorted_tuples(actual, "doc_id", "n_tokens") == list(
        enumerate(map(len, encoded))
    )


def test_rejects_tokenizer_with_multi_word_tokens(tmp_path):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="on its own"):
        load_counter(str(tmp_path / "phrases.json"))


def test_rows_with_duplicate_ids_are_counted_separately(spark):
    rows = [
        *[(1, "the cat")] * 20_000,
        (1, "the other cat"),
        (None, "a"),
        (None, None),
        (None, None),
    ]
    actual = count_tokens(
        frame(spark, "doc_id long, text string", rows),
        queries.PIECE_MODEL,
        most_common=2,
    )
    assert Counter(collect_sorted_tuples(actual)) == Counter(
        (doc_id, *count_bytes_and_tokens(text)) for doc_id, text in rows
    )


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(count_tokens(documents(spark, []), queries.PIECE_MODEL))
        == []
    )
