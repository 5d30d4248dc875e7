"""Suffix arrays and common prefixes of a text in memory, by prefix doubling over whole arrays.

A text is an array of bytes that ends in its only 0, which is smaller than every other byte.
"""

from __future__ import annotations

import numpy as np

#: Bytes by which suffixes are ordered first: as many as one whole number holds.
FIRST_BYTES = 8


def _ordered(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` in ascending order, and which of them begin a run of equal keys."""
    place_bits = len(keys).bit_length()
    if key_bits + place_bits <= 64:
        # sorting keys and places as one number is several times faster than sorting places by key
        ordered = np.sort(keys << np.uint64(place_bits) | np.arange(len(keys), dtype=np.uint64))
        places = (ordered & np.uint64((1 << place_bits) - 1)).astype(np.int64)
        ordered >>= np.uint64(place_bits)
    else:
        places = np.argsort(keys)
        ordered = keys[places]
    first = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return places, first


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (uint8, ending in its only 0) in order.

    Suffixes are ranked by their first bytes. Those that are still equal are ordered by the ranks of the
    suffixes that start where these bytes end, and so by twice as many bytes, until none are equal."""
    n, length = len(text), FIRST_BYTES
    padded = np.concatenate([text, np.zeros(FIRST_BYTES, np.uint8)])
    keys = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes, first = _ordered(keys, 8 * FIRST_BYTES)
    ranks, rank_bits = np.zeros(n, np.uint64), n.bit_length()
    places, equal = np.arange(n), suffixes
    while True:
        # equal suffixes have the rank of the first of them
        starts = np.flatnonzero(first)
        ranks[equal] = np.repeat(places[starts], np.diff(starts, append=len(first)))
        several = ~first
        several[:-1] |= ~first[1:]
        several = np.flatnonzero(several)
        places, equal = places[several], equal[several]
        if not len(equal):
            return suffixes
        # they go on after these bytes, as the 0 would tell them apart
        order, first = _ordered(ranks[equal] << np.uint64(rank_bits) | ranks[equal + length], 2 * rank_bits)
        equal, length = equal[order], 2 * length
        suffixes[places] = equal


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix by its start, the length of the prefix it shares with the suffix before it in
    order.

    If both suffixes follow equal bytes, the length is one less than at the start before. Only the
    others are compared, eight bytes at a time."""
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    previous[suffixes[0]] = 0
    # before the whole text stands, as if it were a circle, the 0, which comes before no other suffix
    compared = text[np.arange(-1, n - 1)] != text[previous - 1]
    compared[0] = True
    compared[suffixes[0]] = False
    a = np.flatnonzero(compared)
    b = previous[a]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.ndarray(n, "<u8", padded, strides=(1,))
    lengths = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    while len(left):
        # a comparison ends at the 0, which only one of two suffixes can reach
        apart = eights[a[left] + lengths[left]] ^ eights[b[left] + lengths[left]]
        lowest = apart & (~apart + np.uint64(1))
        shared = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        lengths[left] += shared
        left = left[apart == 0]
    reach = np.zeros(n, np.int64)
    reach[a] = a + lengths
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
