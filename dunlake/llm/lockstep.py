"""The prefix dynamic program of :mod:`dunlake.llm.bpe`, vectorised over pre-tokens, one byte position at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dunlake.llm.batches import unflatten_bytes, flatten_bytes, segment_positions

NO_TOKEN = -1

# Too few pre-tokens exceed this length to benefit from vectorisation, so their tables are completed individually.
_SHARED_PLACES = 32


class LockstepEncoder:
    """A batch encoder of pre-tokens, for a vocabulary of ``tokens`` ordered by id.

    ``can_follow`` takes ``prev_token << 32 | token`` and returns whether the token may follow the previous one, or come
    first if that is ``NO_TOKEN``. ``extend`` completes the prefix table of one pre-token from its first entries.
    """

    def __init__(
        self,
        tokens: pa.Array,
        can_follow: Callable[[int], bool],
        extend: Callable[[list[int], bytes], list[int]],
    ) -> None:
        data, offsets = flatten_bytes(tokens)
        self._fits = can_follow
        self._extend = extend
        self._lengths = np.diff(offsets)

        # A trie of the reversed tokens. Each level stores its nodes' incoming edges and their token ids, if any.
        self._trie: list[tuple[pa.Array, np.ndarray]] = []
        nodes = np.zeros(len(tokens), np.int64)
        for depth in range(1, self._lengths.max() + 1):
            ids = np.flatnonzero(self._lengths >= depth)
            terminal_ids = np.flatnonzero(self._lengths == depth)
            edges, nodes[ids] = np.unique(
                nodes[ids] << 8 | data[offsets[ids + 1] - depth], return_inverse=True
            )
            node_tokens = np.full(len(edges), NO_TOKEN)
            node_tokens[nodes[terminal_ids]] = terminal_ids
            self._trie.append((pa.array(edges), node_tokens))
        self._next_shorter = self._longest_endings(data, offsets[1:], self._lengths - 1)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens as token ids. An exact vocabulary match gives that token, even if no merges produce it."""
        data, offsets = flatten_bytes(pre_tokens)
        sizes = np.diff(offsets)
        last_ids = self._longest_endings(
            data, np.arange(1, len(data) + 1), segment_positions(sizes) + 1
        )
        starts = offsets[:-1][sizes > 0]
        ends = offsets[1:][sizes > 0]
        is_split = self._lengths[last_ids[ends - 1]] < ends - starts
        self._settle(last_ids, data, starts[is_split], ends[is_split])

        is_token_end = np.zeros(len(data), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_ids[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ids = last_ids[is_token_end].astype("<u4")
        return unflatten_bytes(
            ids.view(np.uint8),
            np.append(0, np.cumsum(is_token_end))[offsets] * ids.itemsize,
        )

    def _longest_endings(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Find the longest token of at most ``max_lengths`` bytes that ends at each offset in ``ends``."""
        longest = np.full(len(ends), NO_TOKEN)
        active = np.flatnonzero(max_lengths > 0)
        nodes = np.zeros(len(active), np.int64)
        for depth, (edges, node_tokens) in enumerate(self._trie, 1):
            children = (
                pc.index_in(pa.array(nodes << 8 | data[ends[active] - depth]), edges)
                .fill_null(-1)
                .to_numpy()
            )
            is_token = (children >= 0) & (node_tokens[children] != NO_TOKEN)
            longest[active[is_token]] = node_tokens[children[is_token]]
            still_active = (children >= 0) & (max_lengths[active] > depth)
            active = active[still_active]
            nodes = children[still_active].astype(np.int64)
            if not len(active):
                break
        return longest

    def _settle(
        self,
        last_ids: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Build prefix tables in place by shortening each longest suffix match until it can follow its predecessor."""
        for position in range(_SHARED_PLACES):
            pending = starts + position
            while len(pending):
                lengths = self._lengths[last_ids[pending]]
                prev_ids = np.where(
                    lengths > position, NO_TOKEN, last_ids[pending - lengths]
                )
                pairs = pa.array(prev_ids << 32 | last_ids[pending]).dictionary_encode()
                is_valid = np.fromiter(
                    map(self._fits, pairs.dictionary.to_numpy().tolist()), bool
                )
                pending = pending[~is_valid[pairs.indices.to_numpy()]]
                last_ids[pending] = self._next_shorter[last_ids[pending]]
            still_active = ends - starts > position + 1
            starts = starts[still_active]
            ends = ends[still_active]

        for lo, hi in zip(starts.tolist(), ends.tolist()):
            last_ids[lo:hi] = self._extend(
                last_ids[lo : lo + _SHARED_PLACES].tolist(), data[lo:hi].tobytes()
            )
