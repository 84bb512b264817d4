"""Whole batches of text as numpy arrays: bytes, words, word hashes and shingles.

Arrow hands a batch of strings over as one byte buffer with offsets.  The
functions here find and hash every word of such a buffer with a fixed number
of vector operations, so the tasks that use them run no Python per word.
Word classes are sets of ASCII bytes; every byte of a longer UTF-8 character
belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)

#: Bytes that words are made of: all but white space, or only digits, letters and non-ASCII.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random value for each byte; the second row takes A-Z as a-z.
BYTE_VALUES = np.tile(mixed(np.arange(1, 257, dtype=np.uint64) * _ODD), (2, 1))
BYTE_VALUES[1, 65:91] = BYTE_VALUES[1, 97:123]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 1 << 21)
        _powers = np.ones((2, size), np.uint64)
        np.cumprod(np.full(size - 1, _ODD), out=_powers[0, 1:])
        np.cumprod(np.full(size - 1, _INVERSE), out=_powers[1, 1:])
    return _powers


def slices(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of at most ``most`` bytes, or one longer row.

    A null text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a slice: where they start and end, and which text holds which.

    Words ``first[i]`` to ``first[i + 1]`` are those of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.append(kind[data], False)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets] = inside[offsets]  # a word never runs on into the next text
        ends = inside[:-1] & (~inside[1:] | begins[1:])
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold``, A-Z count as a-z."""
        power = powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[int(fold)][self.data] * power[0, : len(self.data)], out=total[1:])
        return mixed((total[self.ends] - total[self.starts]) * power[1][self.starts] + (self.ends - self.starts).astype(np.uint64))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _ODD + hashes[i : len(hashes) - size + 1 + i]
    return mixed(total)


def window_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """For every ``size`` consecutive values, the position of the smallest, the leftmost of equals."""
    if len(values) < size:
        return np.zeros(0, np.int64)
    at, span = np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        left = values[:-step] <= values[step:]
        values, at = np.where(left, values[:-step], values[step:]), np.where(left, at[:-step], at[step:])
        span += step
    return at


def within(first: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows of ``size`` items lie inside one text; text ``i`` has items ``first[i]`` to ``first[i + 1]``."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return left[: max(total - size + 1, 0)] >= size


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the long values that Spark has."""
    return values.view(np.int64)


def with_fields(schema: T.StructType, drop: set[str], added: str) -> T.StructType:
    """``schema`` without the columns ``drop``, followed by those of the DDL ``added``; an added name replaces an old one."""
    new = T.StructType.fromDDL(added)
    gone = {name.lower() for name in drop | set(new.names)}
    return T.StructType([field for field in schema if field.name.lower() not in gone] + list(new))
