"""Hashes of words and of byte windows for many texts at once, as numpy array operations.

The texts of a batch are laid end to end. With ``P[i]`` the sum of ``value[byte j] * B**j``
over ``j < i`` (modulo 2**64, ``B`` odd), ``(P[e] - P[s]) * B**-s`` depends only on the bytes
from ``s`` to ``e``, so any number of windows of any length are hashed without a loop.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**i`` and ``B**-i`` for i up to ``n``; sizes are rounded up so that they are reused."""
    return _powers(1 << max(21, int(n).bit_length()))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class WindowHashes:
    """Hashes of windows of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words (digits, letters, everything beyond ASCII), and the values
    to hash, in which A-Z equal a-z."""
    b = np.arange(256)
    upper = (b >= 65) & (b <= 90)
    inside = (b >= 128) | ((b >= 48) & (b <= 57)) | ((b >= 97) & (b <= 122)) | upper
    return inside, BYTE_VALUES[np.where(upper, b + 32, b)]


IN_WORD, WORD_VALUES = _word_bytes()


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and for each text where its words begin
    (with the total at the end)."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\0".join([*raw, b""]) or b"\0", np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return WindowHashes(data, WORD_VALUES).of(starts, ends), np.searchsorted(starts, text_starts)


def shingle_hashes(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash of every run of ``words`` consecutive words.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    hashes, borders = word_hashes(texts)
    counts = np.diff(borders)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(borders[1:], counts) - np.arange(len(hashes))  # words from here to the end of the text
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        total = total * np.uint64(BASE) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(0))
    first = np.zeros(len(hashes), bool)
    first[borders[:-1][counts > 0]] = True
    whole = (left >= words) | first
    return text_of[whole], mix(total[whole])
