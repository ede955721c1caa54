"""Hashes of words, shingles and byte strings of a whole text in a few array operations."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls up to a million."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 1 << 20:
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Letters and digits (ASCII in lower case) and all bytes of other characters; 0 separates words.
WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 0
                       for c in range(256)], dtype=np.uint64)


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of the text's UTF-8 form, in order.

    Words are runs of letters and digits; ASCII letters count alike in both cases.
    """
    letters = WORD_BYTES[np.frombuffer(text.encode("utf-8"), dtype=np.uint8)]
    borders = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
    starts, ends = borders[::2], borders[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix_bytes(letters) * powers(BASE, len(letters)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(letters) + 1)[starts]), starts, ends


_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))


def mix_bytes(letters: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for every byte value, so that short strings differ widely."""
    return _SPREAD[letters.astype(np.intp)]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return mix(total)
