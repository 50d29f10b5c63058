"""Golay code blocking keys: fingerprints within Hamming distance 3 always share at least one key.

A fingerprint is split into three segments. With three differing bits, either every segment has at
most one, or one segment is identical and another has at most one. Each key therefore combines either
three fuzzy segments, each tolerating one bit error, or one exact segment and one fuzzy segment.

A fuzzy segment is represented by nearby codewords of the perfect (23, 12) Golay code. Every key is
derived from at least 33 bits, so unrelated fingerprints rarely collide, even among billions.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0b1010_1110_0011
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# The words at Hamming distance 1 from any word decode to at most this many codewords.
_MAX_NEARBY_CODEWORDS = 6
_PADDING = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - _CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map syndromes to error patterns. The code is perfect, so each has exactly one pattern of up to three bits."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def find_nearby_codewords(segments: np.ndarray, width: int) -> np.ndarray:
    """Return up to six codeword indices per segment, padded with -1. Segments within Hamming distance 1 share one.

    Segments that differ by one bit have opposite parity. The odd-parity segment emits the codewords of all
    its neighbours, so the even-parity segment only needs to emit its own.
    """
    parity = (np.bitwise_count(segments) & 1).astype(np.int64)
    indices = np.sort(decode(segments[:, None] ^ (parity[:, None] << np.arange(width))))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _PADDING
    return np.sort(indices)[:, -_MAX_NEARBY_CODEWORDS:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of keys and fingerprints, with about fifty keys per signed 64-bit fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [
        find_nearby_codewords(segment, width)
        for segment, (_, width) in zip(segments, _SEGMENTS)
    ]
    families = [
        _combine_indices(_combine_indices(codewords[0], codewords[1]), codewords[2])
    ]
    families += [
        _combine_indices(segments[exact][:, None], codewords[fuzzy])
        for exact, fuzzy in permutations(range(3), 2)
    ]
    keys = np.hstack(
        [
            family * len(families) + family_id
            for family_id, family in enumerate(families)
        ]
    )
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], fingerprints[rows]


def _combine_indices(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Bit-pack every (prefix, codeword index) pair in each row. Padding on either side gives a negative value."""
    packed = prefixes[:, :, None] << _INDEX_BITS | indices[:, None, :]
    return packed.reshape(len(prefixes), prefixes.shape[1] * indices.shape[1])
