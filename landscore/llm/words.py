"""Words and hashes of many texts at once, over the raw bytes of Arrow columns.

The functions work on whole slices of a column (``Texts``), so a task spends
its time in numpy loops rather than in one Python call per word. Hashes are
64 bits wide: polynomial sums modulo 2**64, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Text bytes that are hashed together; bounds the memory of a task.
SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all of its bits."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(29)
    h *= U64(0x9E3779B97F4A7C15)
    h ^= h >> U64(32)
    return h


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * U64(_BYTE_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base & _MASK, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def running(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of ``values * powers`` before each position, and after the last."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers, out=sums[1:])
    return sums


class ByteHashes:
    """Hashes of any ranges of one byte array."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        up, self.down = _byte_powers.get(len(data) + 1)
        self.sums = running(_byte_values(lower)[data], up[:-1])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U64))

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes that start at each position."""
        sums = self.sums[length:] - self.sums[: len(self.sums) - length]
        return mix(sums * self.down[: len(sums)] + U64(length))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes."""
    if len(hashes) < size:
        return np.zeros(0, U64)
    up, down = _word_powers.get(len(hashes) + 1)
    sums = running(hashes, up[:-1])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1] + U64(size))


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes, back to back, and each row's bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.bounds[i]: self.bounds[i + 1]].tobytes()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as one byte array and its row bounds; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, bounds


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of at most ``limit`` bytes; a longer text is a slice of its own."""
    if not len(column):
        return
    flat, bounds = column_bytes(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, flat[bounds[at]: bounds[end]], bounds[at: end + 1] - bounds[at])
        at = end


def gathered(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Batches joined or cut to tables whose columns take about ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * min(1, limit / max(1, batch.nbytes))))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            if held and size + part.nbytes > limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.nbytes
    if held:
        yield pa.Table.from_batches(held)


#: Bytes that belong to words: all but ASCII white space.
PLAIN = np.ones(256, bool)
PLAIN[[32, 9, 10, 11, 12, 13]] = False
#: Bytes that belong to words of letters and digits; every non-ASCII character counts as a letter.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True


@dataclass
class Words:
    """The words of ``Texts``: byte ranges, and the index of each row's first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Indexes of the words at which ``size`` words of one row start."""
        n = np.maximum(np.diff(self.first) - size + 1, 0)
        ends = np.cumsum(n)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[:-1] - ends + n, n)


def split_words(texts: Texts, kind: np.ndarray = PLAIN) -> Words:
    inside = kind[texts.data]
    bounds = texts.bounds
    before = np.empty(len(inside), bool)
    before[1:] = ~inside[:-1]
    after = np.empty(len(inside), bool)
    after[:-1] = ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = True
    after[bounds[1:][filled] - 1] = True
    start = np.flatnonzero(inside & before)
    return Words(start, np.flatnonzero(inside & after) + 1, np.searchsorted(start, bounds))


def hash_words(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    return ByteHashes(texts.data, lower).of(words.start, words.end)


def to_planes(values: np.ndarray, width: int | None = None) -> bytes:
    """Numbers as bytes, all lowest bytes first: small numbers then compress to little.

    ``width`` keeps only that many low bytes of each number.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return planes[:width].tobytes()


def from_planes(data: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    width = width or np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.view(dtype).ravel()
