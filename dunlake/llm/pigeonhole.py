"""Plan a Hamming search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into partitions, and give each a threshold of at least -1. If the sum of (threshold + 1) exceeds the
search distance, any two fingerprints within that distance are within the threshold in some partition. Every such plan
finds all pairs, so the statistics collected here affect only the cost of the search.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlake.llm.batches import sum_over_rows

Bits = tuple[int, ...]

N_BITS = 64

_PARTITION_COUNTS = (2, 3, 4)
_HISTOGRAM_BITS = 8
# Cost of shuffling and of looking up one fingerprint, relative to verifying one candidate.
_SHUFFLE_COST, _LOOKUP_COST = 50, 3


class Partition(NamedTuple):
    """A set of bits with a Hamming distance ``threshold``. ``routing`` bits select a bucket; tasks probe the rest."""

    routing: Bits
    rest: Bits
    threshold: int


def bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)


def enumerate_bit_flips(bits: Bits, max_flips: int) -> list[Bits]:
    """Return all combinations of up to ``max_flips`` of the bits."""
    return [flips for n in range(max_flips + 1) for flips in combinations(bits, n)]


def choose_partitions(
    distinct_df: DataFrame, max_distance: int, n_routing_bits: int
) -> list[Partition]:
    """Choose the lowest-cost partitions and thresholds for the ``fingerprint`` column, using two full scans."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        signs = 2 * _bit_matrix(batch) - 1
        return signs.T @ signs

    gram_matrix = sum_over_rows(distinct_df, compute_gram_matrix, (N_BITS, N_BITS))
    n_rows = gram_matrix[0, 0]
    groupings = [
        group_correlated_bits(np.abs(gram_matrix), n) for n in _PARTITION_COUNTS
    ]
    distance_cdfs = _estimate_distance_cdfs(
        distinct_df, [bits for grouping in groupings for bits in grouping]
    )

    def make_partition(bits: Bits, threshold: int) -> Partition:
        # The bits added to a partition last are the least correlated, so they distribute rows most evenly.
        split = max(0, len(bits) - n_routing_bits)
        return Partition(bits[split:], bits[:split], threshold)

    def cost_per_row(bits: Bits, threshold: int) -> float:
        n_copies = (
            1 + _hamming_ball_size(min(len(bits), n_routing_bits), threshold)
        ) / 2
        n_candidates = n_rows * distance_cdfs[bits][min(threshold, len(bits))] / 2
        return (
            _SHUFFLE_COST * n_copies
            + _LOOKUP_COST * _hamming_ball_size(len(bits), threshold)
            + n_candidates
        )

    plans = []
    for grouping in groupings:
        costs = [
            [cost_per_row(bits, threshold) for threshold in range(max_distance + 1)]
            for bits in grouping
        ]
        total_cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append(
            (
                total_cost,
                [
                    make_partition(*pair)
                    for pair in zip(grouping, thresholds)
                    if pair[1] >= 0
                ],
            )
        )
    return min(plans)[1]


def group_correlated_bits(correlation: np.ndarray, n_partitions: int) -> list[Bits]:
    """Build partitions of nearly equal width, greedily adding the unassigned bit most correlated with each.

    This concentrates the skew in a few partitions, which can then be given low thresholds or be skipped.
    """
    unassigned = list(range(len(correlation)))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, given ``costs[p][t]`` for threshold ``t`` in partition ``p``.

    Threshold ``t`` covers ``t + 1`` differing bits, and -1 covers none at no cost. Dynamic programming tracks the
    cheapest way to cover each number of bits with the partitions processed so far.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_coverage = [0.0, *partition_costs]
        best = {
            covered: min(
                (
                    cost + cost_by_coverage[covered - prev_covered],
                    (*thresholds, covered - prev_covered - 1),
                )
                for prev_covered, (cost, thresholds) in best.items()
                if prev_covered <= covered
            )
            for covered in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n) for n in range(radius + 1))


def _bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS) & 1).astype(
        np.float64
    )


def _estimate_distance_cdfs(
    distinct_df: DataFrame, partitions: Sequence[Bits]
) -> dict[Bits, np.ndarray]:
    """Estimate the CDF of pairwise Hamming distances within each partition.

    Uses exact histograms of 8-bit chunks, and assumes that the chunks are independent.
    """
    chunks = [
        (bits, bits[i : i + _HISTOGRAM_BITS])
        for bits in partitions
        for i in range(0, len(bits), _HISTOGRAM_BITS)
    ]
    place_values = np.zeros((N_BITS, len(chunks)))
    values = np.arange(1 << _HISTOGRAM_BITS)
    for chunk_idx, (_, chunk) in enumerate(chunks):
        place_values[chunk, chunk_idx] = 1 << np.arange(len(chunk))

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        chunk_values = (_bit_matrix(batch) @ place_values).astype(np.int64)
        return np.array(
            [np.bincount(column, minlength=len(values)) for column in chunk_values.T]
        )

    distances = np.bitwise_count(values[:, None] ^ values).ravel()
    distance_pmfs: dict[Bits, list[np.ndarray]] = {bits: [] for bits in partitions}
    for (bits, _), counts in zip(
        chunks,
        sum_over_rows(distinct_df, compute_histograms, (len(chunks), len(values))),
    ):
        probs = counts / max(1, counts.sum())
        distance_pmfs[bits].append(
            np.bincount(distances, np.outer(probs, probs).ravel())
        )
    return {
        bits: np.cumsum(reduce(np.convolve, chunk_pmfs))
        for bits, chunk_pmfs in distance_pmfs.items()
    }
