"""Token counting from a pre-token vocabulary, without encoding whole documents.

A pre-token is a span of text that the tokenizer encodes independently of its context. Each distinct pre-token is
encoded once to get its piece count. A document's token count is then the sum of frequency times piece count over its
distinct pre-tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from dunlake.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from dunlake.llm.piece_counters import PieceCounter, load_counter
from dunlake.sources.scratch import stage_as_parquet

_MAX_COMMON_PRE_TOKEN_BYTES = 48
_BATCH_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 256 << 10
_REPLICATION_CHUNK_SIZE = 1 << 14


def count_tokens(
    docs: DataFrame, model_path: str, most_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a SentencePiece or ``.json`` model.

    No special tokens are added. Piece counts for up to ``most_common`` frequent pre-tokens of at most 48 bytes are
    broadcast for a map-side join. The rest go through a shuffle join, which therefore has no hot keys. The result is
    exact for any value of ``most_common``.

    A null or empty ``text`` has zero bytes and tokens, and texts may be any length. Duplicate rows and rows that share
    a ``doc_id``, including null, each get their own count. Other columns are ignored. Empty input gives an empty
    result.
    """
    counter = load_counter(model_path)
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("doc_id", "text").alias("version"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        to_utf8_bytes(counter.prepared(col("text"))).alias("text"),
    )
    vocabulary = stage_as_parquet(
        _with_piece_counts(_count_pre_tokens(texts, type(counter)), counter)
    )
    partial_counts = _compute_partial_counts(
        texts,
        type(counter),
        docs.sparkSession.sparkContext.broadcast(
            _collect_most_common(vocabulary, most_common)
        ),
    )
    # Subtotals have a null pre-token. Salt their join key with the row hash so they do not all land in one partition.
    salted = partial_counts.withColumn(
        "salt", when(col("pre_token").isNull(), col("version")).otherwise(0)
    )
    # Generate this side's zero salt with explode, because the optimizer would remove a literal from the join key.
    piece_counts = vocabulary.select(
        "pre_token", "n_pieces", explode(array(lit(0).cast("long"))).alias("salt")
    )
    totals = (
        salted.join(piece_counts, ["pre_token", "salt"], "left")
        .groupBy("doc_id", "version")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("n_rows"),
            F.sum(col("times") * coalesce("n_pieces", lit(1))).alias("total"),
        )
    )
    return _replicate_rows(totals).select(
        "doc_id", "n_bytes", expr("total div n_rows").alias("n_tokens")
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``n_rows`` times, exploding in two steps to bound array size for large duplicate groups."""
    n_rows = col("n_rows")
    chunk_start = col("first")
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), n_rows, lit(_REPLICATION_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        "copy",
        explode(
            sequence(
                chunk_start, least(chunk_start + _REPLICATION_CHUNK_SIZE - 1, n_rows)
            )
        ),
    )


def _pre_tokens(
    texts: pa.Array, kind: type[PieceCounter]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pre-tokens in order, dictionary-encoded, and the number of pre-tokens per text."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(kind.starts(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _count_pre_tokens(texts: DataFrame, kind: type[PieceCounter]) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            pre_tokens, _ = _pre_tokens(batch["text"], kind)
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary,
                    "times": np.bincount(pre_tokens.indices.to_numpy()),
                }
            )

    batch_counts = texts.select("text").mapInArrow(
        count_per_batch, "pre_token binary, times long"
    )
    return batch_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))


def _with_piece_counts(pre_tokens: DataFrame, counter: PieceCounter) -> DataFrame:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "pre_token", _ENCODE_BATCH_BYTES):
            yield batch.append_column(
                "n_pieces",
                pa.array(counter.count(batch["pre_token"].to_pylist()), pa.int32()),
            )

    return pre_tokens.mapInArrow(
        count_pieces, "pre_token binary, times long, n_pieces int"
    )


def _collect_most_common(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, using a frequency histogram to avoid a sort."""
    frequency_bin = floor(4 * log2("times"))
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    histogram = sorted(
        short_pre_tokens.groupBy(frequency_bin.alias("level")).count().collect(),
        reverse=True,
    )
    cumulative_counts = np.cumsum([n for _, n in histogram])
    selected_bins = [
        row.level for row, total in zip(histogram, cumulative_counts) if total <= limit
    ]
    return (
        short_pre_tokens.filter(frequency_bin.isin(selected_bins))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _compute_partial_counts(
    texts: DataFrame, kind: type[PieceCounter], common_vocabulary: Broadcast
) -> DataFrame:
    """For each row, emit one piece-count subtotal for its common pre-tokens and the frequency of each other pre-token.

    Only subtotals have a non-null ``n_bytes``, so counting that column gives the number of input rows.
    """

    def count_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            pre_tokens, pre_token_counts = _pre_tokens(batch["text"], kind)
            row_indices = np.repeat(np.arange(batch.num_rows), pre_token_counts)
            packed_keys, frequencies = np.unique(
                row_indices << 32 | pre_tokens.indices.to_numpy(), return_counts=True
            )
            row_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF

            vocabulary_indices = pc.index_in(
                pre_tokens.dictionary, value_set=common_vocabulary.value["pre_token"]
            )
            piece_counts = (
                common_vocabulary.value["n_pieces"]
                .take(vocabulary_indices)
                .fill_null(-1)
                .to_numpy()[codes]
            )
            subtotals = np.bincount(
                row_indices, frequencies * np.maximum(piece_counts, 0), batch.num_rows
            ).astype(np.int64)
            rare_indices = np.flatnonzero(piece_counts < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_bytes": batch["n_bytes"],
                    "pre_token": pa.nulls(batch.num_rows, pa.binary()),
                    "times": subtotals,
                }
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices[rare_indices]),
                    "version": batch["version"].take(row_indices[rare_indices]),
                    "n_bytes": pa.nulls(len(rare_indices), pa.int64()),
                    "pre_token": pre_tokens.dictionary.take(codes[rare_indices]),
                    "times": frequencies[rare_indices],
                }
            )

    return texts.mapInArrow(
        count_per_row,
        "doc_id long, version long, n_bytes long, pre_token binary, times long",
    )
