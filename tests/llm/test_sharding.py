"""Test Hilbert curve invariants, shard balance and shard pruning."""

from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from dunlake.llm import queries
from dunlake.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_tuples


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{n}" for n in range(n_axes)]
    cells = list(product(range(1 << bits), repeat=n_axes))
    points = frame(spark, ", ".join(f"{axis} int" for axis in axes), cells).selectExpr(
        "*", "array(*) AS cell"
    )
    traversal = collect_sorted_tuples(
        with_hilbert_index(points, axes, bits), "curve_index", "cell"
    )
    assert [index for index, _ in traversal] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(traversal)
    )


def test_filter_on_either_dimension_prunes_most_shards(spread_spark, tmp_path):
    rows = [(n, f"source{n % 16:02}", 2 ** (n // 16)) for n in range(256)]
    docs = frame(spread_spark, "doc_id long, source string, size long", rows)
    write_shards(assign_shards(docs, ["source", "size"], 16), str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [shard["slot"] for shard in shards] == [list(range(16))] * 16
    for name, value in (("source", "source05"), ("size", 1024)):
        assert (
            sum(min(shard[name]) <= value <= max(shard[name]) for shard in shards) == 4
        )


def test_sample_documents(spark, spread_spark, sample_dir):
    sharded = queries.document_shards(spark, sample_dir)
    assert "Python" not in get_physical_plan(sharded)
    actual = collect_sorted_tuples(sharded)
    texts = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_sample_rows(sample_dir, "documents")
    )
    assert [row[:4] for row in actual] == [
        (doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in texts
    ]
    assert_balanced_and_contiguous([row[4:6] for row in actual], 8)
    assert sorted(actual, key=lambda row: row[4:6]) == sorted(
        actual, key=lambda row: (row[7], row[0])
    )
    assert (
        collect_sorted_tuples(queries.document_shards(spread_spark, sample_dir))
        == actual
    )


def test_nulls_duplicates_and_skewed_key(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "hot", None)
    ] * 40
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string, lang string", rows)
    )
    sharded = assign_shards(docs, ["text", "lang", "odd.name"], 7, bits=4).toArrow()
    assert_balanced_and_contiguous(collect_sorted_tuples(sharded, "shard", "slot"), 7)
    passthrough_columns = [
        name for name in docs.columns if name not in ("shard", "slot")
    ]
    assert collect_sorted_tuples(
        sharded, *passthrough_columns
    ) == collect_sorted_tuples(docs.toArrow(), *passthrough_columns)


@pytest.mark.parametrize("ids, places", [([], []), ([1, 2], [(0, 0), (4, 0)])])
def test_fewer_rows_than_shards(spark, ids, places):
    sharded = assign_shards(
        frame(spark, "doc_id long", zip(ids)), ["doc_id"], 8, bits=2
    )
    assert collect_sorted_tuples(sharded, "shard", "slot") == places
