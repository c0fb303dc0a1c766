"""Test embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from dunlake.llm.embedding_dedup import default_probes, group_similar_embeddings
from dunlake.llm.spherical_kmeans import nearest_cells, normalize_rows
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples


def table(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", rows)
    )


def make_vectors_with_similarity(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_counts_each_edge_once_when_skewed_cells_are_split(spread_spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(120, 16)))
    duplicates = np.repeat(base[:1], 80, axis=0)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(make_vectors_with_similarity(rng, chain[-1], 0.92))
    vectors = np.vstack(
        [
            base,
            3 * duplicates,
            make_vectors_with_similarity(rng, duplicates, 0.99),
            make_vectors_with_similarity(rng, duplicates, 0.95),
            *chain,
        ]
    )
    actual = group_similar_embeddings(
        table(spread_spark, enumerate(vectors.tolist())),
        n_cells=5,
        n_probes=3,
        block_rows=30,
    )
    assert collect_sorted_tuples(actual) == brute_force_dedup(vectors)


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_with_similarity(rng, base[:1_000], 0.901),
            make_vectors_with_similarity(rng, base[1_000:], 0.899),
        ]
    )
    actual = np.array(
        collect_sorted_tuples(
            group_similar_embeddings(table(spark, enumerate(vectors.tolist())), 0.9),
            "vec_id",
            "n_links",
        )
    )
    expected = np.array([n_links for _, n_links, _, _ in brute_force_dedup(vectors)])
    assert (actual[:, 1] <= expected).all()
    assert actual[:, 1].sum() >= 0.9 * expected.sum() == 1_800


@pytest.mark.parametrize("n_cells", [400, 2_400, 13_000, 65_536])
def test_default_probes_maintain_recall_with_many_cells(n_cells):
    rng = np.random.default_rng(3)
    centroids = normalize_rows(rng.normal(size=(n_cells, 64)))
    unit_vectors = normalize_rows(rng.normal(size=(600, 64)))
    neighbors = make_vectors_with_similarity(rng, unit_vectors, 0.9)
    vector_cells, neighbor_cells = (
        nearest_cells(rows, centroids, default_probes(n_cells))
        for rows in (unit_vectors, neighbors)
    )
    assert (vector_cells[:, :, None] == neighbor_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.9


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [1.0, 0.1, 0.0]),
        (40, [0.0, 1.0]),
        (40, [0.0, 1.0]),
        (41, [0.0, 2.0]),
        (42, [0.0, -1.0]),
    ]
    assert collect_sorted_tuples(group_similar_embeddings(table(spark, rows))) == [
        *((n, 0, n, True) for n in range(14)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 2, 40, True),
        (41, 2, 40, False),
        (42, 0, 42, True),
        (None, 0, None, True),
    ]


def test_empty_input(spark):
    assert collect_sorted_tuples(group_similar_embeddings(table(spark, []))) == []
