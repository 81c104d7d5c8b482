"""Hashes of the words and shingles of many texts at once, with numpy.

A text's words are its runs of bytes other than space and the control
characters tab to carriage return. Hashes have 64 bits and are the same in
every process: a polynomial hash of each word's bytes, read off a running
sum, then a mixed sum over the words of a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(data: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Sums from which :func:`span_hash` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from ``starts`` up to ``ends``, wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts and the last ends.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into runs ``first, end`` of at most ``limit`` bytes, or one text."""
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(offsets) - 1)
        yield first, end
        first = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash, A-Z lower-cased, of every word; ``bounds`` start at 0."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.r_[False, inside[:-1]] & ~edge[:-1]
    after = np.r_[inside[1:], False] & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    return text, span_hash(running_hash(data, _LOWER), starts, ends)


def shingles(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the shingles of ``width`` words of whole texts, chunk by chunk.

    Yields the number of the chunk's first text, the bounds of each text's
    hashes, and the hashes in text order with repeats. A text with fewer
    words has one shingle, all its words; a text without words has none.
    """
    data, offsets = utf8(column)
    for first, end in chunks(offsets):
        bounds = offsets[first:end + 1] - offsets[first]
        text, word = words(data[offsets[first]:offsets[end]], bounds)
        n = end - first
        full = max(len(word) - width + 1, 0)
        sums = np.zeros(full, np.uint64)
        for k in range(width):
            sums += word[k:k + full] * _PLACE[k]
        whole = text[:full] == text[width - 1:width - 1 + full]
        owner, value = text[:full][whole], mix(sums[whole])
        count = np.bincount(text, minlength=n)
        short = np.flatnonzero((count > 0) & (count < width))
        if len(short):
            at = np.searchsorted(text, short)
            extra = np.array([(word[a:a + c] * _PLACE[:c]).sum(dtype=np.uint64)
                              for a, c in zip(at, count[short])], np.uint64) + _PLACE[width + count[short]]
            owner, value = np.r_[owner, short], np.r_[value, mix(extra)]
            order = np.argsort(owner, kind="stable")
            owner, value = owner[order], value[order]
        yield first, np.searchsorted(owner, np.arange(n + 1)), value
