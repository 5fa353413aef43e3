"""Words, lines and shingles of many texts at once, as numpy arrays of hashes.

The functions run inside tasks, on the Arrow batches that Spark hands over.
They work on the UTF-8 bytes of a few megabytes of text at a time, so memory
stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 18

WHITE = np.zeros(256, dtype=bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit constants that look random."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE = constants(256, 11)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = {"up": _powers(_BASE, HASH_BYTES + 1), "down": _powers(pow(_BASE, -1, 1 << 64), HASH_BYTES + 1)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= HASH_BYTES:
        return _tables["up"], _tables["down"]
    return _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, given in order and
    not overlapping. A span's hash is the difference of two prefix sums, so the
    cost is the number of bytes, not the number of spans."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + HASH_BYTES, side="right")))
        part = data[first:ends[j - 1]]
        up, down = _powers_to(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=sums[1:])
        s = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[s]) * down[s]
        i = j
    return mix(out)


@dataclass
class Texts:
    """Some consecutive rows of a text column: their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes outside ``gap`` (a flag for each byte): starts, ends, rows.
        A run never crosses from one text into the next."""
        inside = ~gap
        begin, last = inside.copy(), inside.copy()
        begin[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        edge = self.offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(inside))]
        begin[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
        starts = np.flatnonzero(begin)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs outside ASCII white space."""
        return self.spans(WHITE[self.data])


def text_slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column (null counts as empty), ``size`` bytes at a
    time. A longer text comes alone. ``lower`` turns A-Z into a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        part = data[offsets[i]:offsets[j]]
        yield Texts(i, LOWER[part] if lower else part, offsets[i:j + 1] - offsets[i])
        i = j


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the index of
    each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    out = hashes[:n]
    for k in range(1, size):
        out = mix(out * _STEP + hashes[k:n + k])
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return out[at], at


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, one text after
    the other, and the offsets of the texts in them. A text of fewer words has its
    whole word sequence as one shingle; a text without words has none."""
    starts, ends, rows = texts.words()
    hashes = hash_spans(texts.data, starts, ends)
    shingles, at = windows(hashes, rows, size)
    word_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    bounds = np.searchsorted(rows[at], np.arange(len(texts) + 1))
    sets = []
    for k in range(len(texts)):
        a, b = word_bounds[k], word_bounds[k + 1]
        if b - a >= size:
            own = np.sort(shingles[bounds[k]:bounds[k + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole, _ = windows(hashes[a:b], rows[a:b], b - a)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(shingles[:0])
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))
