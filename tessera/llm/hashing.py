"""Vectorised 64-bit hashes of the words and word windows of UTF-8 text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in blocks of about this many bytes, cut between words, so
# that memory stays bounded however long a text is.
BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, kept for the next text."""
    if len(_powers.get("up", ())) < size:
        size = max(size, 1 << 16)
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def blocks(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about BLOCK bytes that end between words."""
    start = 0
    while len(data) - start > BLOCK:
        end = start + BLOCK
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def span_hashes(b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every byte range of ``b``; equal bytes have equal hashes wherever they stand."""
    up, down = _power_tables(len(b) + 1)
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[b] * up[: len(b)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of every whitespace-separated word, in order."""
    found = []
    for block in blocks(data):
        b = np.frombuffer(block, np.uint8)
        up, down = _power_tables(len(b) + 1)
        outside = np.ones(len(b) + 2, np.int8)
        outside[1:-1] = _IS_SPACE[b]
        edges = np.flatnonzero(np.diff(outside))
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[b] * up[: len(b)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` successive words; fewer words form one shingle, none an empty set."""
    if not len(words):
        return words.view(np.int64)
    width = min(size, len(words))
    h = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        h = h * np.uint64(MULTIPLIER) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(h).view(np.int64))
