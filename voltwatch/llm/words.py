"""Hashes of the words of many texts at once, computed on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes worked on in one go; longer columns are cut between words.
SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Whether a byte belongs to a word: to one between white space, or to one of ASCII letters, digits and all other characters.
SPACED = np.array([b not in (0x20, *range(9, 14)) for b in range(256)])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of all texts in order: hash, first byte, end byte; ``first[i]`` is the first word of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes, so that memory doesn't follow their length."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.searchsorted(ends, np.arange(size, (ends[-1] if len(ends) else 0) + size, size)) + 1)
        at = 0
        for to in [*cuts[cuts < len(batch)].tolist(), len(batch)]:
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the Python worker lives on for other tasks


def hashed_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """The words of ``texts`` (null: none) of this ``kind``; equal words have equal 64-bit hashes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    low, inside = LOWER[data], kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(len(data), at + SLICE)
        while to < len(data) and inside[to] and not edge[to]:
            to += 1  # to the end of a word
        part = inside[at:to]
        opens = part.copy()
        opens[1:] &= ~part[:-1] | edge[at + 1:to]
        closes = part.copy()
        closes[:-1] &= ~part[1:] | edge[at + 1:to]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if len(s):
            length = e - s
            powers = np.cumprod(np.full(int(length.max()), _BASE | np.uint64(1)))
            chars = np.flatnonzero(part)
            place = np.arange(len(chars)) - np.repeat(np.cumsum(length) - length, length)
            terms = (low[at:to][chars].astype(np.uint64) + np.uint64(1)) * powers[place]
            hashes.append(mixed(np.add.reduceat(terms, np.cumsum(length) - length) + length.astype(np.uint64)))
            starts.append(s + at)
            ends.append(e + at)
        at = to
    joined = lambda parts, of: np.concatenate(parts) if parts else np.zeros(0, of)
    starts = joined(starts, np.int64)
    return Words(joined(hashes, np.uint64), starts, joined(ends, np.int64), np.searchsorted(starts, offsets), data, offsets)
