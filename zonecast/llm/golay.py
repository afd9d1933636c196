"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit segment is within Hamming distance three of exactly one of the 4,096 codewords. Two
fingerprints at distance ``d`` have a midpoint within ``ceil(d / 2)`` bits of both. Decoding all
neighbours of each fingerprint within that radius yields only a few distinct codewords, and both
sets are guaranteed to include the codewords of the midpoint.

A fingerprint has three segments. By the pigeonhole principle, at least ``3 - d`` of them match
exactly. These go into the key undecoded, making keys selective enough for billions of documents.
"""

import math
from itertools import combinations

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
CODE_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Bit offset and width of each segment; the high bits are zero-padded to the code length.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4


def bit_flip_masks(bits: range | list[int], radius: int) -> np.ndarray:
    """Return all masks that set at most ``radius`` of the given bits."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


_CHECKS = _compute_syndromes(np.arange(1 << INDEX_BITS, dtype=np.uint64) << CHECK_BITS)
_ERRORS = bit_flip_masks(range(CODE_BITS), 3)
_ERROR_BY_SYNDROME = _ERRORS[np.argsort(_compute_syndromes(_ERRORS))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    syndromes = _CHECKS[words >> CHECK_BITS] ^ (words & (1 << CHECK_BITS) - 1)
    return (words ^ _ERROR_BY_SYNDROME[syndromes]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and the key count per fingerprint (at most 33 at distance two).

    Fingerprints within Hamming distance ``max_distance`` share at least one key.
    """
    max_errors, keys = max(max_distance, 1), []
    for case_id, fuzzy_segments in enumerate(
        combinations(SEGMENTS, min(max_errors, len(SEGMENTS)))
    ):
        bits = [
            bit
            for offset, width in fuzzy_segments
            for bit in range(offset, offset + width)
        ]
        probes = fingerprints[:, None] ^ bit_flip_masks(bits, math.ceil(max_errors / 2))
        key = np.full(probes.shape, case_id, np.uint64)
        for offset, width in SEGMENTS:
            segment = probes >> offset & (1 << width) - 1
            if (offset, width) in fuzzy_segments:
                key = key << INDEX_BITS | decode(segment)
            else:
                key = key << width | segment
        keys.append(key)
    keys = np.sort(np.hstack(keys))
    is_distinct = np.ones(keys.shape, bool)
    is_distinct[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys[is_distinct], is_distinct.sum(axis=1)
