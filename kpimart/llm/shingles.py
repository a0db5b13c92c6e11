"""Hashes of the word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
    return table


_IN_WORD = _word_bytes()


class _Powers:
    """Powers of the hash base and of its inverse, up to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            size = max(n, 1 << 20)
            self.up = np.multiply.accumulate(np.full(size, _BASE))
            self.down = np.multiply.accumulate(np.full(size, inverse))
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, in order.

    Words are runs of ASCII letters and digits, in lower case, and of any other
    characters beyond ASCII.
    """
    octets = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(octets) + 2, np.int8)
    inside[1:-1] = _IN_WORD[octets]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _POWERS.upto(len(octets) + 1)
    sums = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum((octets.astype(np.uint64) + _ONE) * up[:len(octets)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_counts(text: str, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of `width` words of a text, as sorted hashes, and how often each occurs.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        hashes = hashes * _BASE + words[k:k + len(hashes)]
    return np.unique(mix(hashes), return_counts=True)
