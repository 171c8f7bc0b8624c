"""Hashes of all words of a text column, computed for many texts at once.

Words are runs of anything but ASCII white space.  A block of texts is one array of
bytes, in which a running sum over weighted bytes gives the hash of every word
without a loop over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WEIGHTS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_WEIGHTS = WEIGHTS[_LOWER]


class Block(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 1`` of a column."""

    first: int
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    hashes: np.ndarray
    starts: np.ndarray  # positions in ``data``
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, inverse))


def blocks(column: pa.Array, lower: bool = False, size: int = 1 << 19) -> Iterator[Block]:
    """Blocks of about ``size`` bytes; a longer text has one of its own.  Null texts have no words."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        edges = offsets[first : last + 1] - offsets[first]
        yield _block(first, edges, everything[offsets[first] : offsets[last]], LOWER_WEIGHTS if lower else WEIGHTS)
        first = last


def _block(first: int, edges: np.ndarray, data: np.ndarray, weights: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text's end also ends a word that its neighbour's first word would continue.
    joints = edges[(inside[edges] & inside[edges + 1])]
    begins[joints] = stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = _powers(1 << max(19, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[data] * up[: len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    return Block(first, np.searchsorted(starts, edges), hashes, starts, ends, data)


def cut_words(column: pa.Array, outside: np.ndarray, letters: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a column in one array, where each begins, where each text begins and ends, and all bytes.

    ``outside`` says which of the 256 bytes separate words; ``letters`` replaces the others.  Null texts have no words.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data, edges = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(outside[data], out=inside[1:-1])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text's end also ends a word that its neighbour's first word would continue.
    joints = edges[inside[edges] & inside[edges + 1]]
    begins[joints] = stops[joints] = True
    starts, kept = np.flatnonzero(begins), data[inside[1:-1]]
    bounds = np.concatenate(([0], np.cumsum(np.flatnonzero(stops) - starts)))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(kept if letters is None else letters[kept])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), starts, edges, data


def sequences(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, as long as so many follow."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, width):
        total *= np.uint64(BASE)
        total += hashes[i : i + count]
    return mixed(total)


def text_of_word(block: Block) -> np.ndarray:
    """For each word, the number of its text within the block."""
    return np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))


def whole_sequences(block: Block, width: int) -> np.ndarray:
    """For each position of :func:`sequences`, whether its words all belong to one text."""
    count = max(0, len(block.hashes) - width + 1)
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))[:count]
    return np.arange(width, width + count) <= ends
