"""A fixed-size cache from words to token IDs, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.llm.texts import to_byte_buffers, expand_ranges

TOKEN_TYPE = np.dtype("<u4")
# Each slot stores a word shorter than KEY_BYTES bytes, its length, and up to SLOT_IDS token IDs.
KEY_BYTES, SLOT_IDS = 24, 11
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_KEY_BYTE_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)


@dataclass(frozen=True)
class IdLists:
    """A ragged array of token IDs: word ``i`` has ``counts[i]`` IDs at ``starts[i]`` in ``pool``."""

    pool: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def in_a_row(cls, ids: np.ndarray, counts: np.ndarray) -> IdLists:
        return cls(ids, np.cumsum(counts) - counts, counts)

    @classmethod
    def of(cls, id_lists: Sequence[Sequence[int]]) -> IdLists:
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return cls.in_a_row(
            np.fromiter(chain.from_iterable(id_lists), TOKEN_TYPE), counts
        )

    @classmethod
    def merged(cls, *parts: tuple[np.ndarray, IdLists]) -> IdLists:
        """Merge ``(indices, id_lists)`` pairs whose indices cover every position exactly once."""
        starts, counts = np.empty(
            (2, sum(len(indices) for indices, _ in parts)), np.int64
        )
        pool_offset = 0
        for indices, id_lists in parts:
            starts[indices], counts[indices] = (
                id_lists.starts + pool_offset,
                id_lists.counts,
            )
            pool_offset += len(id_lists.pool)
        return cls(
            np.concatenate([id_lists.pool for _, id_lists in parts]), starts, counts
        )

    def take(self, indices: np.ndarray) -> IdLists:
        return IdLists(self.pool, self.starts.take(indices), self.counts.take(indices))

    def flat(self) -> np.ndarray:
        return self.pool.take(expand_ranges(self.starts, self.counts))


class WordCache:
    """A direct-mapped cache: each word hashes to one slot, and lookups compare the full key.

    Eviction is second-chance: a new word replaces an entry unless that entry was hit since the last
    eviction attempt, so frequent words are not displaced by rare ones. Words too long for a slot
    are never cached.
    """

    def __init__(self, slots: int, greatest_id: int) -> None:
        self._keys = np.zeros((slots, KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, SLOT_IDS), np.min_scalar_type(greatest_id))
        self._counts = np.zeros(slots, np.uint8)
        self._was_used = np.zeros(slots, bool)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], IdLists]
    ) -> IdLists:
        """Return the token IDs of each word, calling ``encode`` for cache misses."""
        keys, fits_key = _to_cache_keys(words)
        hashes = (keys ^ keys >> 29) @ _HASH_MULTIPLIERS
        slots = ((hashes >> 32) * len(self._keys) >> 32).view(np.int64)
        diff0, diff1, diff2 = (self._keys.take(slots, axis=0) ^ keys).T
        is_miss = (diff0 | diff1 | diff2).astype(bool)
        hits = np.flatnonzero(~is_miss)
        misses = np.flatnonzero(is_miss)
        cached = self._read(slots[hits])
        encoded = encode(words.take(misses))
        cacheable = np.flatnonzero(fits_key[misses] & (encoded.counts <= SLOT_IDS))
        self._offer(
            slots[misses[cacheable]], keys[misses[cacheable]], encoded.take(cacheable)
        )
        return IdLists.merged((hits, cached), (misses, encoded))

    def _read(self, slots: np.ndarray) -> IdLists:
        self._was_used[slots] = True
        starts = np.arange(len(slots)) * SLOT_IDS
        return IdLists(
            self._ids.take(slots, axis=0).ravel(), starts, self._counts.take(slots)
        )

    def _offer(self, slots: np.ndarray, keys: np.ndarray, id_lists: IdLists) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        is_evictable = ~self._was_used[slots]
        self._was_used[slots] = False
        slots = slots[is_evictable]
        admitted = id_lists.take(first_indices[is_evictable])
        self._keys[slots], self._counts[slots] = (
            keys[first_indices[is_evictable]],
            admitted.counts,
        )
        self._ids.put(expand_ranges(slots * SLOT_IDS, admitted.counts), admitted.flat())


def _to_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width keys (word bytes, zero padding, length) and a mask of words that fit."""
    data, offsets = to_byte_buffers(words)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[offsets[:-1]]
    keys.view(np.uint64)[:] &= _KEY_BYTE_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < KEY_BYTES
