"""Length-limited canonical Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from kerbside.llm.texts import run_starts
from kerbside.llm.vocabularies import TOKEN_TYPE

# A code must fit in four bytes even when it starts up to seven bits into the first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, with no code longer than ``max_bits``.

    Unused ids get length 0. If two ids have the same count, the lower id never gets the shorter
    code. Uses the package-merge algorithm (Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes", 1990).
    """
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids don't fit in codes of {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_count]
    merged = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        candidates = np.r_[weights, merged[:-1:2] + merged[1::2]]
        order = np.argsort(candidates, kind="stable")
        merged = candidates[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, fully defined by its code lengths.

    Codes are assigned in order of length, then id. Each byte is written most significant bit first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            TOKEN_TYPE
        )
        self._width = int(lengths.max(initial=1))
        self._shares = 1 << (self._width - lengths[self._in_order].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = np.cumsum(self._shares) - self._shares
        return codes << (64 - self._width)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the bit offset of each id. Every id must have a code.

        Each sequence delimited by ``offsets`` must be non-empty, and starts on a byte boundary.
        """
        widths = self.lengths.take(ids).astype(np.int64)
        widths[offsets[1:] - 1] += -np.add.reduceat(widths, offsets[:-1]) % 8
        cumulative_bits = np.cumulative_sum(widths, include_initial=True)
        bit_offsets = cumulative_bits[:-1]
        # At least one code starts in every 32-bit word, and it ends in that word or the next.
        shifted = self.codes.take(ids) >> (bit_offsets & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(shifted, run_starts(bit_offsets >> 5))
        words = np.pad(packed >> 32, (0, 1)) | np.pad(packed & 0xFFFFFFFF, (1, 0))
        return (
            words.astype(">u4").view(np.uint8)[: cumulative_bits[-1] // 8],
            bit_offsets,
        )

    def decode(
        self, encoded: bytes, start_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from each bit offset ``start_bits[i]`` and concatenate them.

        Bits outside these runs are not needed. All runs are decoded in lockstep, with one table
        lookup per id.
        """
        id_table, length_table = self._tables
        padded = bytes(encoded) + bytes(3)
        windows = np.ndarray(len(encoded), ">u4", padded, strides=1).astype(np.int64)
        longest_first = np.argsort(-counts, kind="stable")
        bit_offsets = start_bits[longest_first]
        output_offsets = (np.cumsum(counts) - counts)[longest_first]
        ids = np.empty(counts.sum(), TOKEN_TYPE)
        active_run_counts = len(counts) - np.cumsum(np.bincount(counts))[:-1]
        for step, n_active in enumerate(active_run_counts.tolist()):
            bit_offsets = bit_offsets[:n_active]
            lookahead = (
                windows.take(bit_offsets >> 3) << (bit_offsets & 7) & 0xFFFFFFFF
            ) >> (32 - self._width)
            ids[step:][output_offsets[:n_active]] = id_table.take(lookahead)
            bit_offsets += length_table.take(lookahead)
        return ids

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each ``_width``-bit pattern to its leading id and code length."""
        ids = np.repeat(self._in_order, self._shares)
        return ids, self.lengths[ids]
