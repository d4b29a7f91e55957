"""Words, hashes and character runs of Arrow text columns, computed on whole byte arrays.

The operators of this package read texts inside Spark tasks as Arrow batches.
These helpers hand a batch over in slices of bounded size and find its words and
their hashes with array operations, so no step loops over characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

#: Text bytes worked on at once.  A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LETTER, NUMBER, WHITE, OTHER = 1, 2, 3, 0
#: Unicode's White_Space characters.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if n <= SLICE_BYTES + 1:
            _powers[kind] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The kind of every code point."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            low, high = ord(every[run.start()]), ord(every[run.end() - 1])
            classes[low:high + 1] = value
    classes[0xD800:0xE000] = OTHER
    classes[WHITE_SPACE] = WHITE
    return classes


class Texts:
    """Consecutive texts in one byte array; text i lies at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (with the total last)."""
        inside = ~SPACE[self.data]
        n = len(inside)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All code points, the byte at which each begins, and their kinds."""
        chars = np.frombuffer(self.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        return chars, np.flatnonzero((self.data & 0xC0) != 0x80), character_classes()[chars]

    def letter_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of letters as character positions (first, end), and the byte of every character (and the end)."""
        _, places, kinds = self.characters()
        letters = kinds == LETTER
        first = letters.copy()
        first[1:] &= ~letters[:-1]
        edges = np.searchsorted(places, self.offsets)
        inner = edges[(edges > 0) & (edges < len(letters))]
        first[inner] = letters[inner]
        last = letters.copy()
        last[:-1] &= ~letters[1:] | first[1:]
        return np.flatnonzero(first), np.flatnonzero(last) + 1, np.append(places, len(self.data))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of every span of bytes; equal spans have equal hashes wherever they stand."""
        return self.hasher(lower)(starts, ends)

    def hasher(self, lower: bool = True):
        """``span_hashes`` with its running sum computed once, for several sets of spans."""
        n = len(self.data)
        values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * _power_table("up", _BASE, n), out=sums[1:])
        down = _power_table("down", _INVERSE, n + 1)
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def text_column(batch: pa.RecordBatch, name: str) -> pa.LargeStringArray:
    """A text column with nulls read as empty texts."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def sliced(column: pa.LargeStringArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges of a text column that hold at most ``limit`` bytes, or one longer text."""
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high, Texts(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def per_slice(batches: Iterator[pa.RecordBatch], name: str,
              limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """All slices of a task's batches: the rows of the slice and their texts."""
    for batch in batches:
        for low, high, texts in sliced(text_column(batch, name), limit):
            yield batch.slice(low, high - low), texts
