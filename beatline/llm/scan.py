"""Vectorised word scanning over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffer, so no Python
string is made per word. A word is a run of bytes that a 256-entry table
marks as word bytes; every word gets a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes scanned at once; bounds the memory of the word arrays of a batch.
SLICE_BYTES = 1 << 20
# Words longer than this are hashed one by one.
LONG_WORD = 48

_STEP = 0x9E3779B97F4A7C15
_FACTOR = np.uint64(_STEP)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

# Word bytes: all but space, tab, newline, vertical tab, form feed and return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Word bytes: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x + np.uint64(_STEP * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


_BYTE_HASH = mixed(np.arange(256, dtype=np.uint64), 7)


@dataclass
class TextSlice:
    """Some consecutive texts of a column: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        place = np.flatnonzero(marks)
        return np.searchsorted(place, self.ends) - np.searchsorted(place, self.starts)


@dataclass
class Words:
    """The words of a slice in order."""

    text: np.ndarray
    starts: np.ndarray  # where each begins in the slice
    hashes: np.ndarray
    bounds: np.ndarray  # bounds[i]:bounds[i + 1] are the words of text i


def return_memory() -> None:
    """Give memory that Arrow keeps for later use back to the system.

    Python workers outlive their tasks, so what they keep is missing in the
    steps that follow on the same executor.
    """
    pa.default_memory_pool().release_unused()


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a string column, about ``most`` bytes at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        base = offsets[first]
        yield TextSlice(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last
    del column, offsets, data
    return_memory()


def words_of(texts: TextSlice, word_bytes: np.ndarray = NOT_BLANK, fold: np.ndarray = SAME_CASE) -> Words:
    """Find and hash the words of a slice."""
    inside = word_bytes[texts.data]
    size = len(inside)
    edge = np.zeros(size + 1, bool)
    edge[texts.starts] = True
    edge[texts.ends] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:size]
    stops[:-1] &= ~inside[1:] | edge[1:size]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(stops) + 1 - start
    hashes = _hashed(texts.data, start, length, fold)
    bounds = np.concatenate((np.searchsorted(start, texts.starts), [len(start)]))
    text = np.repeat(np.arange(len(texts.starts)), np.diff(bounds))
    return Words(text, start, hashes, bounds)


def _hashed(data: np.ndarray, start: np.ndarray, length: np.ndarray, fold: np.ndarray) -> np.ndarray:
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    codes = _BYTE_HASH[fold]
    value = length.astype(np.uint64)
    long = int(np.searchsorted(-length, -LONG_WORD, side="left"))
    at = long
    live = len(length)
    for i in range(int(length[at]) if at < live else 0):
        live = int(np.searchsorted(-length, -i, side="left"))  # words with more than i bytes
        value[at:live] = value[at:live] * _FACTOR + codes[data[start[at:live] + i]]
    for k in range(long):
        word = fold[data[start[k] : start[k] + length[k]]].tobytes()
        value[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    out = np.empty_like(value)
    out[order] = mixed(value)
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the text of each.

    A text with fewer words has one run: all of its words.
    """
    counts = np.diff(words.bounds)
    whole = np.flatnonzero((counts > 0) & (counts < size))
    n = len(words.hashes) - size + 1
    if n > 0:
        value = np.zeros(n, np.uint64)
        for i in range(size):
            value = mixed(value * _FACTOR + words.hashes[i : i + n])
        inside = words.text[:n] == words.text[size - 1 :]
        value, text = value[inside], words.text[:n][inside]
    else:
        value, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(whole):
        short = np.zeros(len(whole), np.uint64)
        for k, t in enumerate(whole):
            for h in words.hashes[words.bounds[t] : words.bounds[t + 1]]:
                short[k : k + 1] = mixed(short[k : k + 1] * _FACTOR + h, 1)
        value, text = np.concatenate((value, short)), np.concatenate((text, whole))
        order = np.argsort(text, kind="stable")
        value, text = value[order], text[order]
    return value, text
