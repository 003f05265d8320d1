"""Words of UTF-8 texts as numpy arrays: spans, 64-bit hashes and word shingles."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = bytes(32 if x == 32 or 9 <= x <= 13 else x for x in _LOWER)
_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64)] * 2


def powers(n: int) -> list[np.ndarray]:
    """The first n powers, or more, of the hash base and of its inverse modulo 2**64; kept for the longest piece seen."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers[:] = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base)]) for base in (_BASE, _BASE_INVERSE))
    return _powers


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    word = codes != 32
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes))
    sums = np.cumsum((codes + np.uint64(1)) * up[: len(codes)], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order. Words are what stands between ASCII white space; A-Z count as a-z.

    Long texts are hashed in pieces cut at white space, so that memory stays bounded but for one
    very long word. A null text has no words.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(_SPACE)
    found, at = [], 0
    while at < len(data):
        cut = len(data)
        if cut - at > _PIECE:
            cut = data.rfind(b" ", at, at + _PIECE)
            cut = cut if cut > at else data.find(b" ", at + _PIECE)
            cut = cut if cut > at else len(data)
        found.append(_piece_hashes(data[at:cut]))
        at = cut
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; of the whole text if it has fewer words."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = mix(shingles * np.uint64(3) + words[i : i + len(shingles)])
    return np.unique(shingles)
