"""Test the pipeline on a sample corpus seeded with synthetic spam, duplicates and edge-case rows."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dunlake.sources.scratch import stage_as_parquet
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

JUNK, COPY, NEAR_COPY = 9_001, 9_002, 9_003


@pytest.fixture(scope="module")
def corpus(sample_dir, tmp_path_factory):
    docs = read_sample_rows(sample_dir, "documents")
    labels = read_sample_rows(sample_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    base_text = max(
        (row["text"] for row in docs if row["doc_id"] in high_quality_ids), key=len
    )
    synthetic_docs = [
        (JUNK, "Buy " * 300),
        (COPY, base_text),
        (NEAR_COPY, f"{base_text} End."),
        (None, base_text[:900]),
    ]
    rows = [
        *docs,
        docs[0],
        *(
            {"doc_id": n, "text": text}
            for n, text in [*synthetic_docs, *enumerate(EDGE_CASE_TEXTS, 10_000)]
        ),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    pq.write_table(
        pa.Table.from_pylist([row | extra_columns for row in rows]),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    results = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_as_parquet(stage(spark, results[-1], corpus)))
    assert all(result.columns == results[0].columns for result in results[:-1])

    raw, accepted, deduped, mixed = (
        Counter(collect_sorted_tuples(result, "doc_id", "text"))
        for result in results[:-1]
    )
    assert (
        deduped <= accepted <= raw
        and set(mixed) <= set(deduped)
        and set(deduped.values()) == {1}
    )
    accepted_ids, deduped_ids = (
        {doc_id for doc_id, _ in rows} for rows in (accepted, deduped)
    )
    assert JUNK not in accepted_ids and {COPY, NEAR_COPY} <= accepted_ids - deduped_ids
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(corpus, "labels")
        if row["quality"] == 1
    }
    assert len(high_quality_ids & accepted_ids) >= 0.98 * len(high_quality_ids)

    words_before, words_after = (
        sum(len((text or "").split()) for _, text in rows.elements())
        for rows in (deduped, mixed)
    )
    max_doc_words = max(len((text or "").split()) for _, text in deduped)
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=max_doc_words)
        and max(mixed.values()) == 2
    )
    digests = Counter(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in mixed.elements()
    )
    assert (
        Counter(collect_sorted_tuples(results[-1], "doc_id", "decoded_sha256"))
        == digests
    )


def test_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
