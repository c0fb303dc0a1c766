"""Byte-level BPE using dynamic programming over prefixes (based on Berglund and van der Merwe, 2023).

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes. So
exactly one token ending at a given byte is compatible with the last token of the preceding prefix. A *prefix table*
stores that token for every byte, and backtracking through it yields the encoding. An entry depends only on the
preceding bytes of its own pre-token, so an append computes only the new entries, and an edit recomputes only those
from the edit to the end of its pre-token.

Token ids and prefix tables are packed as little-endian uint32, the format that training code memory-maps.
"""

import base64
import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from os.path import commonprefix
from typing import Any, Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from dunlake.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from dunlake.llm.lockstep import NO_TOKEN, LockstepEncoder
from dunlake.llm.splitting import build_splitter, stand_ins
from dunlake.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

_MOST_REMEMBERED = 400_000
# Larger batches re-encode fewer pre-tokens, but a worker needs about 20 times the batch size in memory.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and a split pattern that must cover every character.

    The pattern's letter and digit classes follow the installed tiktoken; see :mod:`dunlake.llm.splitting`.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    replaced: dict[int, str] = field(default_factory=stand_ins, repr=False)

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ") for line in read_vocabulary(path).splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )


class _BoundedCache(dict):
    """Memoization cache that is cleared when full to bound memory usage."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Any) -> Any:
        value = self._compute(key)
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        self[key] = value
        return value


class Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._split = build_splitter(vocabulary.pattern, vocabulary.replaced)
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        self._endings = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._token_array = pa.array(self._tokens, pa.binary())
        self._steps_of = _BoundedCache(self._merge_steps)
        self._fits = _BoundedCache(self._stay_apart)
        self._lockstep = LockstepEncoder(
            self._token_array, self._fits.__getitem__, self.extend
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        return self.encode_all([text])[0].as_py()

    def encode_all(self, texts: Sequence[str]) -> pa.Array:
        """Encode a non-empty batch of texts. Each distinct pre-token is encoded only once."""
        split_texts = [pa.array(self._split(text), pa.string()) for text in texts]
        pre_tokens = pa.concat_arrays(split_texts).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._lockstep.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return unflatten_bytes(ids, offsets[np.cumsum([0, *map(len, split_texts)])])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        packed, offsets = flatten_bytes(ids)
        data, token_offsets = flatten_bytes(
            self._token_array.take(np.frombuffer(packed, "<u4"))
        )
        return unflatten_bytes(data, token_offsets[offsets // ID_BYTES])

    def extend(self, entries: list[int], data: bytes) -> list[int]:
        """Complete a pre-token's prefix table in place, starting from ``entries``, which may be empty."""
        is_compatible, n_filled = self._fits, len(entries)
        # Matches are ordered by end position, longest first.
        for end, (token, length) in self._endings.iter(data.decode("latin-1")):
            if (
                end == n_filled
                and is_compatible[
                    (NO_TOKEN if length > end else entries[end - length]) << 32 | token
                ]
            ):
                entries.append(token)
                n_filled += 1
        return entries

    def revise(self, table: bytes, text: str) -> bytes:
        """Build a text's prefix table incrementally, reusing unchanged entries from a previous version's table."""
        entries = np.frombuffer(table, "<u4").tolist()
        old = self._pre_tokens(self._spelled(entries))
        new = self._pre_tokens(text)
        n_leading = len(commonprefix([old, new]))
        n_trailing = len(commonprefix([old[n_leading:][::-1], new[n_leading:][::-1]]))
        prefix_len = sum(map(len, new[:n_leading]))
        suffix_len = sum(map(len, new[len(new) - n_trailing :]))

        updated = entries[:prefix_len]
        for i in range(n_leading, len(new) - n_trailing):
            n_reused = (
                len(commonprefix([old[i], new[i]])) if i == n_leading < len(old) else 0
            )
            updated += self.extend(entries[prefix_len : prefix_len + n_reused], new[i])
        return _pack_ids(updated + entries[len(entries) - suffix_len :])

    def read_table(self, table: bytes) -> bytes:
        """Recover a text's packed token ids from its prefix table."""
        entries = np.frombuffer(table, "<u4").tolist()
        ids = []
        start = 0
        for data in self._pre_tokens(self._spelled(entries)):
            ids += (
                [self._ranks[data]]
                if data in self._ranks
                else self._walk_back(entries[start : start + len(data)])
            )
            start += len(data)
        return _pack_ids(ids)

    def _walk_back(self, entries: Sequence[int]) -> list[int]:
        ids, end = [], len(entries)
        while end:
            ids.append(entries[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check that a token encodes to itself and no merge joins it to the valid token in the upper 32 bits."""
        prev_token, token = divmod(packed_pair, 1 << 32)
        right_steps = self._steps_of[token]
        if prev_token == NO_TOKEN or not right_steps:
            return bool(right_steps)
        left_steps = self._steps_of[prev_token]
        left_idx = 0
        right_idx = 0
        while left_idx < len(left_steps):
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self._ranks.get(left_tail + right_head, math.inf)
            # On a rank tie, the leftmost pair merges first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_rank <= right_rank
                else (left_idx, right_idx + 1)
            )
        return True

    def _merge_steps(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next rank, first part, last part) for each merge step of a token; empty if it is unreachable."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        steps = []
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            rank, i = min(merges)
            steps.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [self._tokens[rank]]
        return [*steps, (math.inf, parts[0], parts[0])] if len(parts) == 1 else []

    def _pre_tokens(self, text: str) -> list[bytes]:
        return [pre_token.encode() for pre_token in self._split(text)]

    def _spelled(self, entries: Sequence[int]) -> str:
        return bytes(self._tokens[token][-1] for token in entries).decode()


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id`` and ``ids``. Adds no special tokens and needs no shuffle.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. Null or empty text yields no
    ids, invalid UTF-8 is replaced with U+FFFD, and runtime is linear in text length, even for a single long word.
    Duplicate rows and rows with a null ``doc_id`` are encoded as usual. Other columns are ignored, and empty input
    yields an empty result.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            texts = batch["text"].dictionary_encode()
            ids = codec.encode_all(_decode_texts(texts.dictionary)).take(texts.indices)
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = (
        "doc_id long, ids binary, decoded binary"
        if with_decoded
        else "doc_id long, ids binary"
    )
    return docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(encode_partition, schema)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; empty for null. The result is valid UTF-8 unless the ids were split mid-character."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(vocabulary).decode, batches)

    return arrow_udf(decode_batches, "binary")(coalesce(ids, lit(b"")))


def build_prefix_table(
    text: Column | str, vocabulary: Vocabulary, earlier: Column | str | None = None
) -> Column:
    """Build a text's prefix table. Given an ``earlier`` version's table, recompute only the entries near the change.

    Null is treated as empty text in both ``text`` and ``earlier``.
    """

    def update_tables(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for tables, texts in batches:
            yield pa.array(
                map(codec.revise, tables.to_pylist(), _decode_texts(texts)), pa.binary()
            )

    previous_table = lit(b"") if earlier is None else coalesce(earlier, lit(b""))
    return arrow_udf(update_tables, "binary")(previous_table, to_utf8_bytes(text))


def ids_from_prefix_table(table: Column | str, vocabulary: Vocabulary) -> Column:
    """Recover a text's packed token ids from its prefix table; empty for null."""

    def read_tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for tables in batches:
            yield pa.array(map(codec.read_table, tables.to_pylist()), pa.binary())

    return arrow_udf(read_tables, "binary")(coalesce(table, lit(b"")))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
