"""Repeated stretches of text, found by merging the Burrows-Wheeler transforms of shards."""

from __future__ import annotations

import numpy as np

STEPS = (5, 4, 2, 1)  # bytes by which one refinement may extend the compared prefix
SEPARATOR = 0  # text bytes are stored plus one; UTF-8 has no byte above 0xF4


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of a shard's rotations in order of their first `depth` bytes or more."""
    n = len(text)
    padded = np.concatenate((text, np.resize(text, 8)))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    size = 8
    while True:
        order = np.argsort(key)
        if size >= depth:
            return order
        in_order = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([False], in_order[1:] != in_order[:-1])))
        key = (rank << np.uint64(32)) | np.roll(rank, -size)
        size *= 2


def transform(text: np.ndarray, order: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """For each rotation in order: the `step` bytes before it, and the place of the rotation they start."""
    ahead = np.zeros(len(order), np.uint64)
    for i in range(step, 0, -1):
        ahead = (ahead << np.uint64(8)) | text[order - i]
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return ahead, place[order - step]


def joined_transforms(shards: list[np.ndarray], orders: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbols, earlier, step): the shards' transforms end to end, in steps as long as 16 bits can number.

    `symbols` numbers the bytes before each rotation in their order; `earlier` is the row they start.
    """
    firsts = np.cumsum([0, *map(len, orders)])
    for step in STEPS:
        if depth % step == 0:
            parts = [transform(shard, order, step) for shard, order in zip(shards, orders)]
            different, symbols = np.unique(np.concatenate([ahead for ahead, _ in parts]), return_inverse=True)
            if len(different) <= 1 << 16:
                break
    earlier = np.concatenate([rows + np.int32(first) for (_, rows), first in zip(parts, firsts)])
    return symbols.astype(np.uint16 if len(different) <= 1 << 16 else np.int64), earlier, step


def merged_blocks(symbols: np.ndarray, earlier: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves the sorted rotations of all shards in `steps` refinements.

    Returns the rows, numbered over the shards laid end to end, whose prefix occurs more than once, in
    merged order, and for each whether a new block of equal prefixes starts there. The shards are not
    sorted again. The interleave starts with one shard after the other, which is right for the empty
    prefix. Taking its rows by the bytes before them gives the interleave of the rotations that start
    at these bytes, right for longer prefixes, and splits the blocks that they tell apart. A row alone
    in its block stays alone, and so do the rotations before it: they are left out of later steps.
    """
    rows = np.arange(len(symbols), dtype=np.int32)
    new_block = np.zeros(len(symbols), bool)
    new_block[:1] = True
    for _ in range(steps):
        block = np.cumsum(new_block, dtype=np.int32)
        ahead = symbols[rows]
        taken = np.argsort(ahead, kind="stable")
        ahead, block = ahead[taken], block[taken]
        rows = earlier[rows[taken]]
        new_block = np.ones(len(rows) + 1, bool)
        new_block[1:-1] = (ahead[1:] != ahead[:-1]) | (block[1:] != block[:-1])
        shared = ~(new_block[:-1] & new_block[1:])
        rows, new_block = rows[shared], new_block[:-1][shared]
    return rows, new_block


def repeated_starts(texts: list[bytes], live: list[int], length: int, shard_bytes: int) -> np.ndarray:
    """Places whose `length` bytes also start at an earlier place.

    Place s of text i counts if s < live[i]; places are numbered over the texts laid end to end, each
    followed by a separator. Texts are dealt out to shards of about `shard_bytes`, at least two and
    at most 255.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.zeros(ends[-1], np.uint8)
    is_live = np.zeros(ends[-1], bool)
    for text, count, end in zip(texts, live, ends.tolist()):
        begin = end - len(text) - 1
        symbols[begin : end - 1] = np.frombuffer(text, np.uint8) + np.uint8(1)
        is_live[begin : begin + count] = True
    n_shards = min(255, max(2, -(-int(ends[-1]) // shard_bytes)))
    cuts = ends[np.searchsorted(ends, ends[-1] * np.arange(1, n_shards) / n_shards)]
    bounds = np.unique(np.concatenate(([0], cuts, [ends[-1]])))

    shards, orders = [], []
    for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shards.append(symbols[begin:end])
        orders.append(sorted_rotations(shards[-1], length))
    joined, earlier, step = joined_transforms(shards, orders, length)
    rows, new_block = merged_blocks(joined, earlier, length // step)
    place = np.concatenate([order + begin for order, begin in zip(orders, bounds.tolist())])[rows]
    block = np.cumsum(new_block)
    counted = is_live[place]
    place, block = place[counted], block[counted]
    if not len(place):
        return place
    first_of_block = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    earliest = np.minimum.reduceat(place, first_of_block)
    repeats = np.repeat(earliest, np.diff(np.append(first_of_block, len(place)))) != place
    return np.sort(place[repeats])
