"""Hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

BLANK = 0x20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3
UNBASE = pow(BASE, -1, 1 << 64)
BLOCK = 4 << 20


def powers(count: int, base: int = BASE) -> np.ndarray:
    """The first powers of the hash base, modulo 2^64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    values = (values ^ (values >> np.uint64(29))) * FACTOR
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of bytes other than the blank (0x20).

    Long texts are hashed in blocks that end between words, so memory beyond
    the result stays bounded.
    """
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > BLOCK:
            end = text.find(b" ", at + BLOCK) + 1 or end
        found.append(_block(text, at, end))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _block(text: bytes, at: int, end: int):
    data = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data != BLANK
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    place[inside[1 + starts[0]:-1] == 0] = 0
    values = data[starts[0]:].astype(np.uint64) + np.uint64(1)
    values *= powers(int((ends - starts).max()))[place]
    values[inside[1 + starts[0]:-1] == 0] = 0
    return starts + at, ends + at, mixed(np.add.reduceat(values, starts - starts[0]))
