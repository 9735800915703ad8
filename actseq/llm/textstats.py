"""Hashed words and n-grams of Arrow string columns, computed on whole buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at a time; a piece only grows beyond it for a longer single word.
PIECE = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_CACHED = _powers(PIECE + 4096)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[slice]:
    """Ranges of rows with about ``size`` bytes of text each, to bound memory; one row at least."""
    offsets, at = buffer_of(texts)[1], 0
    while at < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1, at + 1)
        yield slice(at, to)
        at = to


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, hash, length) arrays of the words between ``breaks``, ASCII white space by default, piece by piece."""
    at = 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        while to < len(data) and not breaks[data[to - 1]]:  # end after a break
            gap = np.flatnonzero(breaks[data[to : to + 4096]])
            to = to + int(gap[0]) + 1 if len(gap) else min(to + 4096, len(data))
        part = data[at:to]
        solid = ~breaks[part]
        edge = np.zeros(len(part) + 1, bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        edge[inside] = True
        edge[0] = edge[-1] = True
        first = solid.copy()
        first[1:] &= edge[1:-1] | ~solid[:-1]
        last = solid.copy()
        last[:-1] &= edge[1:-1] | ~solid[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _CACHED if len(part) < len(_CACHED[0]) else _powers(len(part) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * down[: len(part)])])
        hashes = mixed((sums[ends] - sums[starts]) * up[starts])
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        yield rows, hashes, ends - starts
        at = to

