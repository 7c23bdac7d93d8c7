"""Five-word shingles of a text as 64-bit hashes, computed with numpy.

A text is lower-cased and its white space collapsed, so two texts that differ
only in case or spacing have the same shingles.  A text of fewer than five
words is one shingle; a text without a word has none.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a megabyte of text."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    if len(have) <= 1 << 20:
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible xor-shift multiply mix)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array (much faster than numpy's own on short arrays)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_hashes(text: str | None, words: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles."""
    flat = " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")
    if not flat:
        return np.empty(0, np.uint64)
    data = np.frombuffer(flat, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(data)]])
    k = min(words, len(starts))
    starts, ends = starts[:len(starts) - k + 1], ends[k - 1:]
    # a prefix sum of byte * base**position gives any span's polynomial hash
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return distinct(mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts]))
