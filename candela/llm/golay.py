"""Keys under which near 64-bit fingerprints meet, from the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word lies within three bits of
exactly one codeword. The codewords nearest to a word and to its 23 neighbours
are at most six, and any two words that differ in up to two bits have one of
theirs in common: the codeword nearest to a word between them.

A fingerprint is cut into segments of 23, 23 and 18 bits. Two fingerprints that
differ in at most four bits either differ in up to two bits of each long
segment, and so share a pair of codewords, or have three or four differences in
one long segment and at most one in the rest, which leaves the other long
segment whole, or leaves the short one whole and the long one within one bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: Largest distance at which two fingerprints are certain to share a key.
REACH = 4
SEGMENT = 23
MASK = (1 << SEGMENT) - 1
#: The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
NONE = 0xFFFF


def remainder(word: int) -> int:
    for bit in range(SEGMENT - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the words of each byte, and the error pattern that belongs to each remainder."""
    parts = np.array([[remainder((b << shift) & MASK) for b in range(256)] for shift in (0, 8, 16)], np.uint32)
    errors = np.zeros(1 << 11, np.uint32)
    for weight in range(4):
        for bits in combinations(range(SEGMENT), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return parts, errors


PARTS, ERRORS = tables()
FLIPS = np.array([0, *(1 << b for b in range(SEGMENT))], np.uint32)


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (its upper 12 bits) of the codeword nearest to each 23-bit word."""
    rest = PARTS[0][words & 255] ^ PARTS[1][words >> 8 & 255] ^ PARTS[2][words >> 16]
    return ((words ^ ERRORS[rest]) >> 11).astype(np.uint16)


def codewords(words: np.ndarray) -> np.ndarray:
    """Six columns with the indices of the codewords around each word, unused ones ``NONE``."""
    near = np.sort(nearest(words[:, None] ^ FLIPS), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
    return np.sort(near, axis=1)[:, :6]


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of unsigned 64-bit fingerprints, and the position of the fingerprint each belongs to."""
    a, b, c = prints & MASK, prints >> SEGMENT & MASK, prints >> 2 * SEGMENT
    near_a, near_b = (codewords(x.astype(np.uint32)).astype(np.int64) for x in (a, b))
    a, b, c = (x.astype(np.int64)[:, None] for x in (a, b, c))
    tag = [np.int64(t) << 60 for t in range(5)]
    both = np.where((near_a == NONE)[:, :, None] | (near_b == NONE)[:, None, :], -1,
                    tag[0] | near_a[:, :, None] << 12 | near_b[:, None, :]).reshape(len(prints), -1)
    found = np.concatenate([both, tag[1] | a, tag[2] | b,
                            np.where(near_a == NONE, -1, tag[3] | near_a << 18 | c),
                            np.where(near_b == NONE, -1, tag[4] | near_b << 18 | c)], axis=1)
    used = found >= 0
    return found[used], np.nonzero(used)[0]
