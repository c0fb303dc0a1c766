"""Test SimHash against a bit-by-bit reference, and its clusters against a brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dunlake.llm import queries, simhash
from dunlake.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    choose_partitions,
    group_correlated_bits,
    bit_mask,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_tuples, values


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_clusters(fingerprints):
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    similar_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= 4)
    return reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in similar_pairs]
    )


def test_fingerprints_of_edge_case_texts(spark):
    actual = collect_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", simhash.simhash("text"))
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in EDGE_CASE_TEXTS
    ]


def test_sample_documents(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    component_ids = brute_force_clusters(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_tuples(queries.simhash_duplicates(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize("thresholds", [None, (2, 1)])
def test_finds_all_near_duplicates_when_buckets_are_split(
    spread_spark, monkeypatch, thresholds
):
    if thresholds:
        partitions = [
            Partition((*range(start, start + 3),), (*range(start + 3, start + 32),), n)
            for start, n in zip((0, 32), thresholds)
        ]
        monkeypatch.setattr(simhash, "choose_partitions", lambda *_: partitions)
    rng = random.Random(0)
    base = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    neighbors = [
        value ^ bit_mask(rng.sample(range(64), 4 + n % 2))
        for n, value in enumerate(base)
    ]
    dense_cluster = [
        base[0] ^ bit_mask(rng.sample(range(0, 64, 3), 5)) for _ in range(300)
    ]
    fingerprints = dict(
        enumerate([*neighbors, *dense_cluster, *[base[1]] * 300, *base])
    )
    df = frame(spread_spark, "doc_id long, fingerprint long", fingerprints.items())
    actual = simhash.group_fingerprints(df, block_rows=60)
    assert dict(
        collect_sorted_tuples(actual, "doc_id", "component_id")
    ) == brute_force_clusters(fingerprints)


def test_threshold_allocation_minimizes_cost():
    costs = (
        np.random.default_rng(0).exponential(size=(20, 3, 5)).cumsum(axis=2).tolist()
    )
    choices = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) + 3 == 5
    ]
    for table in costs:
        totals = [
            (sum(row[n] for row, n in zip(table, choice) if n >= 0), choice)
            for choice in choices
        ]
        assert allocate_thresholds(table, 4)[1] == min(totals)[1]


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(12) % 3
    grouping = group_correlated_bits((group_ids[:, None] == group_ids).astype(float), 3)
    assert sorted(map(sorted, grouping)) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


def test_constant_bits_are_excluded_from_partitions(spark):
    rng = random.Random(0)
    constant_bits = range(0, 64, 4)
    rows = [
        ((rng.getrandbits(64) - 2**63) | bit_mask(constant_bits),) for _ in range(5_000)
    ]
    partitions = choose_partitions(frame(spark, "fingerprint long", rows), 4, 3)
    assert sorted(partition.threshold for partition in partitions) == [0, 1, 1]
    assert not {
        bit for partition in partitions for bit in partition.routing + partition.rest
    } & set(constant_bits)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c d e"),
        (2, "A  b\nc d e"),
        (2, "A  b\nc d e"),
        (7, ""),
        (6, None),
        (8, "other"),
        (None, "other"),
    ]
    docs = with_conflicting_columns(frame(spark, "doc_id long, text string", rows))
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and values(deduped, "doc_id") == [
        2,
        6,
        8,
        None,
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(simhash.drop_near_duplicates(documents(spark, []))) == []
    )
