"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Block:
    """Consecutive words of a batch: their bytes, and where each begins and ends in them."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # row of the batch that each word belongs to
    at: int  # where data begins in the batch


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and the offsets of its rows; null is empty."""
    wide = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """White-space separated words of a binary column, about ``limit`` bytes at a time.

    Blocks end between words, so a very long text is dealt with in several.
    """
    data, offsets = flat(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + limit, end)
        while to < end:  # on to the next gap between words
            gap = np.flatnonzero(SPACE[data[to : to + limit]])
            row_end = int(offsets[np.searchsorted(offsets, to)])
            cut = min(row_end, to + int(gap[0]) if len(gap) else end)
            if len(gap) or row_end <= to + limit:
                to = cut
                break
            to = min(to + limit, end)
        part = data[at:to]
        solid = ~SPACE[part]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = offsets[(offsets > at) & (offsets < to)] - at  # texts meet here without white space
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(start):
            yield Block(part, start, stop, np.searchsorted(offsets, start + at, "right") - 1, at)
        at = to


_MIX = np.random.default_rng(7).integers(0, 1 << 63, (64, 256), np.uint64)


def word_hashes(block: Block) -> np.ndarray:
    """A 64-bit hash of every word, from the value and place of its bytes."""
    length = block.end - block.start
    begins = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begins, length)
    inside = place + np.repeat(block.start, length)
    return np.add.reduceat(_MIX[place & 63, block.data[inside]], begins)
