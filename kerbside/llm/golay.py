"""Generate join keys so that any two 64-bit fingerprints within Hamming distance 4 share a key.

The Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096
codewords. Decoding a word and its one-bit neighbours yields at most six codeword indices. Two words
within distance 2 have a common neighbour, and therefore a common index.

Each fingerprint is split into three segments, with at most four bit errors across them. If one
segment has no errors, another has at most two, so the fingerprints share the first segment's bits
and an index of the second. Otherwise no segment has more than two errors, and they share an index
in all three. This gives about 183 keys of 33 or 36 bits per fingerprint, and two unrelated
fingerprints collide with a probability of one in five million.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
# (shift, width) of each segment. Segments are zero-extended to 23-bit words.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# A key's kind is stored above its low 36 bits: the index of its (exact, decoded) segment pair, or
# len(_PAIRS) for a triple key.
_PAIRS = tuple(permutations(range(3), 2))
_KIND_SHIFT = 3 * INDEX_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _correctable_errors() -> np.ndarray:
    """Return the 2,048 error patterns of up to three bits, indexed by syndrome."""
    bit_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _correctable_errors()
_BIT_SYNDROMES = _syndromes(1 << np.arange(WORD_BITS))


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the fingerprints, and the index of the fingerprint each key belongs to."""
    words = _segments(fingerprints)
    indices = [
        _nearby_indices(word, width)
        for word, (_, width) in zip(words, SEGMENTS, strict=True)
    ]
    key_blocks = [
        (_pair_key(kind, words[exact][:, None], indices[fuzzy]), indices[fuzzy] >= 0)
        for kind, (exact, fuzzy) in enumerate(_PAIRS)
    ]
    a = indices[0][:, :, None, None]
    b = indices[1][:, None, :, None]
    c = indices[2][:, None, None, :]
    key_blocks.append((_triple_key(a, b, c), (a >= 0) & (b >= 0) & (c >= 0)))
    keys = np.concatenate([block[is_valid] for block, is_valid in key_blocks])
    return keys, np.concatenate([np.nonzero(is_valid)[0] for _, is_valid in key_blocks])


def canonical_shared_key(lower: np.ndarray, higher: np.ndarray) -> np.ndarray:
    """Return one shared key for each pair within ``MAX_DISTANCE``. Most such pairs share many."""
    words = _segments(lower)
    errors = _segments(lower ^ higher)
    weights = [np.bitwise_count(error) for error in errors]
    shared_indices = [
        decode(word ^ (error & -error))
        for word, error in zip(words, errors, strict=True)
    ]
    return np.select(
        [(weights[exact] == 0) & (weights[fuzzy] <= 2) for exact, fuzzy in _PAIRS],
        [
            _pair_key(kind, words[exact], shared_indices[fuzzy])
            for kind, (exact, fuzzy) in enumerate(_PAIRS)
        ],
        _triple_key(*shared_indices),
    )


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> shift & (1 << width) - 1 for shift, width in SEGMENTS]


def _nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct codeword indices of each word and its one-bit neighbours.

    The result has six columns and is padded with -1.
    """
    flips = np.r_[0, 1 << np.arange(width)]
    flip_syndromes = np.r_[0, _BIT_SYNDROMES[:width]]
    errors = _ERRORS[_syndromes(words)[:, None] ^ flip_syndromes]
    indices = np.sort((words[:, None] ^ flips ^ errors) >> CHECK_BITS)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:]


def _pair_key(kind: int, word: np.ndarray, index: np.ndarray) -> np.ndarray:
    return kind << _KIND_SHIFT | word << INDEX_BITS | index


def _triple_key(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return len(_PAIRS) << _KIND_SHIFT | a << 2 * INDEX_BITS | b << INDEX_BITS | c
