"""Cutting texts into passages so that equal stretches of text meet under one key."""

from __future__ import annotations

import numpy as np

# Length of the byte strings whose smallest hash names a passage. Any stretch of `length` bytes
# holds length - ANCHOR + 1 of them, and equal stretches hold the same ones.
ANCHOR = 48
POSITION_BITS = 22
PIECE = 1 << 21  # longer texts are cut into overlapping pieces

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes *= np.uint64(_MULTIPLIERS[1])
    hashes ^= hashes >> np.uint64(29)
    return hashes


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the 48 bytes that start at each position: 32 by doubling five times, then two of those."""
    hashes = _BYTE_VALUES[text]
    size = 1
    for factor in _MULTIPLIERS:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        if size == 4:
            hashes = _mixed(hashes)
        size *= 2
    rest = ANCHOR - size
    return _mixed(hashes[:-rest] * np.uint64(_MULTIPLIERS[3]) + hashes[rest:])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def passages(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, content, start, n) of the passages of a text.

    A passage is a run of n consecutive starts of `length`-byte stretches whose smallest anchor is
    the same one; it spans n + length - 1 bytes. `key` hashes the anchor and `content` the whole
    passage. Two equal stretches, wherever they are, lie in passages with equal keys and at the same
    distance from the anchor. Texts shorter than `length` have no passage.
    """
    found = []
    for first in range(0, max(1, len(text) - length + 1), PIECE):
        piece = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - first), first)
        if len(piece) >= length:
            key, content, start, n = _piece_passages(piece, length)
            found.append((key, content, start + first, n))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _piece_passages(piece: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    hashes = anchor_hashes(piece)
    places = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << POSITION_BITS) - 1)
    anchors = _sliding_minimum((hashes & ~low) | places, length - ANCHOR + 1) & low
    start = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    n = np.diff(np.append(start, len(anchors)))
    last = start + n + length - 1 - ANCHOR
    content = n.astype(np.uint64)
    # The passage is covered by anchors one after the other; the last one ends with it.
    for step in range(0, 2 * length - ANCHOR, ANCHOR):
        content = content * np.uint64(_MULTIPLIERS[2]) + hashes[np.minimum(start + step, last)]
    return hashes[anchors[start]].view(np.int64), _mixed(content).view(np.int64), start, n
