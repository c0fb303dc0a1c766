"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are deduplicated before the search, oversized buckets are split across tasks, and each task emits a
spanning forest instead of all matching pairs. Large groups of exact or near duplicates therefore do not cause skew.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64
from xxhash import xxh64_intdigest

from dunlake.llm.batches import map_texts, segment_positions, chunk_by_size, split_words
from dunlake.llm.linking import group_into_tiles, union_edges
from dunlake.llm.packing import pack_rows, unpack_rows
from dunlake.llm.pigeonhole import (
    N_BITS,
    Partition,
    choose_partitions,
    enumerate_bit_flips,
    bit_mask,
)
from dunlake.operators.components import connected_components
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import stage_as_parquet

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_CANDIDATES_AT_ONCE = 1 << 20


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit fingerprint whose bits are those set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return map_texts(
        text,
        lambda texts: pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words))),
        "long",
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, the :func:`simhash` of ``text``, and its group from :func:`group_fingerprints`."""
    return group_fingerprints(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`simhash_groups`, with columns unchanged.

    Null and empty texts are duplicates of each other. If several rows share a retained id, the one whose text sorts
    first is kept. Rows with a null id cannot be distinguished, so all of them are kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    packed_rows = pack_rows(
        docs.join(canonical_ids, "doc_id", "left_semi"), doc_id=col("doc_id")
    )
    deduplicated = unpack_rows(first_row_per_key(packed_rows, ["doc_id"], ["row.text"]))
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, block_rows: int = 100_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``, and the search is exact. A
    task holds at most about ``2 * block_rows`` fingerprints. Duplicate rows are preserved, a null fingerprint is
    treated as 0, and ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    Empty input gives an empty result.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"The distance must lie in 0..{N_BITS - 1}, not {max_distance}"
        )
    docs = stage_as_parquet(
        df.select("doc_id", coalesce("fingerprint", lit(0)).alias("fingerprint"))
    )
    fingerprints = stage_as_parquet(
        docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    edges = _find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, block_rows
    )

    with_components = fingerprints.join(
        connected_components(edges), col("fingerprint") == col("node"), "left"
    )
    duplicates = with_components.filter(col("node").isNotNull() | (col("n") > 1))
    group = coalesce("component", "fingerprint").alias("group")
    members = stage_as_parquet(duplicates.select("fingerprint", "first", group))
    canonical_ids = LookupTable(
        members.groupBy("group").agg(F.min("first").alias("smallest")), ["group"]
    )
    groups = LookupTable(
        canonical_ids.join(members).select("fingerprint", "smallest"), ["fingerprint"]
    )
    return groups.join(docs, "left").select(
        *docs.columns, coalesce("smallest", "doc_id").alias("component_id")
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    words = split_words(texts)
    widths = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    first_words = np.repeat(
        np.cumsum(words.per_text) - words.per_text, shingle_counts
    ) + segment_positions(shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1

    data = words.data.tobytes()
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _SHINGLES_AT_ONCE):
        chunk = slice(offset, offset + _SHINGLES_AT_ONCE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes[chunk] = [
            xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans
        ]
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's shingle hashes.

    Eight bit positions are counted at once, one per byte of a 64-bit word, in chunks of 255 hashes to avoid overflow.
    """
    n_chunks = -(-shingle_counts // 255)
    bit_counts = np.zeros((len(shingle_counts), 8, 8), np.int64)
    chunk_starts = np.repeat(
        np.cumsum(shingle_counts) - shingle_counts, n_chunks
    ) + 255 * segment_positions(n_chunks)
    non_empty = np.flatnonzero(shingle_counts)
    for bit in range(8):
        chunk_sums = (
            np.add.reduceat(hashes >> bit & 0x0101010101010101, chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bit_counts[non_empty, :, bit] = np.add.reduceat(
            chunk_sums, (np.cumsum(n_chunks) - n_chunks)[non_empty], dtype=np.int64
        )
    is_set = 2 * bit_counts.reshape(-1, N_BITS) > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view(np.int64).ravel()


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Given distinct fingerprints, return edges that connect all within ``max_distance``, directly or transitively."""
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Buckets also receive probes from neighbouring buckets, so target a size well below block_rows.
    n_routing_bits = math.ceil(
        math.log2(max(2 * n_tasks, 16 * fingerprints.count() / block_rows))
    )
    partitions = choose_partitions(fingerprints, max_distance, n_routing_bits)

    probes = []
    for partition_index, partition in enumerate(partitions):
        for flipped in enumerate_bit_flips(partition.routing, partition.threshold):
            probes.append(
                f"({partition_index}, {bit_mask(partition.routing)}L, {bit_mask(flipped)}L)"
            )
    routed = fingerprints.select(
        "fingerprint",
        expr(f"inline(array({', '.join(probes)})) AS (part, routing, flipped)"),
    )
    home_bucket = col("fingerprint").bitwiseAND(col("routing"))
    bucket = home_bucket.bitwiseXOR(col("flipped"))
    # Each pair of neighbouring buckets only needs to be probed in one direction.
    entries = routed.filter(xxhash64(bucket) <= xxhash64(home_bucket)).select(
        "part", bucket.alias("bucket"), "fingerprint"
    )

    def find_tile_edges(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        hashes = tile["fingerprint"].to_numpy()
        roots = np.arange(len(hashes))
        for left, right in _iter_candidate_pairs(
            hashes, partitions[key[0].as_py()], key[1].as_py()
        ):
            is_match = _count_bits(hashes[left] ^ hashes[right]) <= max_distance
            union_edges(roots, left[is_match], right[is_match])
        return pa.table({"fingerprint": hashes, "root": hashes[roots]}).filter(
            hashes != hashes[roots]
        )

    tiles = group_into_tiles(entries, ["part", "bucket"], "fingerprint", block_rows)
    return tiles.applyInArrow(find_tile_edges, "fingerprint long, root long")


def _iter_candidate_pairs(
    fingerprints: np.ndarray, partition: Partition, bucket: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, member) index pairs within the partition's distance threshold.

    Members are the fingerprints whose routing bits equal ``bucket``.
    """
    routing_distances = _count_bits(fingerprints & bit_mask(partition.routing) ^ bucket)
    keys = fingerprints & bit_mask(partition.rest)
    order = np.argsort(keys)
    members = order[routing_distances[order] == 0]
    member_keys = keys[members]
    # Compare each member only with later members, so that each pair of members is emitted once.
    first_candidate = np.zeros(len(fingerprints), np.int64)
    first_candidate[members] = np.arange(1, len(members) + 1)

    for flipped in enumerate_bit_flips(partition.rest, partition.threshold):
        probes = order[routing_distances[order] + len(flipped) <= partition.threshold]
        probe_keys = keys[probes] ^ bit_mask(flipped)
        starts = np.maximum(
            np.searchsorted(member_keys, probe_keys), first_candidate[probes]
        )
        sizes = np.maximum(
            np.searchsorted(member_keys, probe_keys, "right") - starts, 0
        )
        for chunk in chunk_by_size(sizes, _CANDIDATES_AT_ONCE) if sizes.any() else ():
            candidates = np.repeat(starts[chunk], sizes[chunk]) + segment_positions(
                sizes[chunk]
            )
            yield np.repeat(probes[chunk], sizes[chunk]), members[candidates]


def _count_bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
