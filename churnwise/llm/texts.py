"""Hashes of the words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, so splitting UTF-8 bytes splits the text alike.
"""

from __future__ import annotations

from functools import cache

import numpy as np

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that it has an inverse modulo 2**64
PIECE = 1 << 20  # bytes hashed at once; bounds the memory of the 8-byte products


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def hash_words(data: bytes, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the first byte of every word in ``data``; ``between`` tells which bytes part words."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edge = np.diff(np.concatenate(([True], between[codes], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    hashes = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        begin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, begin + PIECE, side="right")))
        piece = codes[begin:ends[high - 1]]
        size = PIECE if len(piece) <= PIECE else len(piece)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[piece] * _powers(BASE, size)[:len(piece)], out=sums[1:])
        first, last = starts[low:high] - begin, ends[low:high] - begin
        hashes[low:high] = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 2**64), size)[first]
        low = high
    return mix(hashes), starts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``width`` consecutive word hashes, modulo 2**64."""
    count = max(0, len(words) - width + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[offset:offset + count]
    return mix(rolled)
