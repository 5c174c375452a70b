"""Words of whole Arrow text columns as numpy arrays.

Tasks receive texts as Arrow batches. The functions here split all texts of a
batch into words at once and give every word, and every window of consecutive
words, a 64-bit hash that depends on nothing but its bytes, so hashes made by
different tasks, executors and runs can be compared.

A text that is null has no words. Batches are worked through in parts of
``PART_BYTES`` of text (a longer text is a part of its own), which bounds the
memory of a task whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 19

#: Words are runs of characters other than blank and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20260101)).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, made as far as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * PART_BYTES)
            self.up, self.down = (np.multiply.accumulate(
                np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)])) for b in (self.base, self.inverse))
        return self.up, self.down


_BYTES, _WINDOWS = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; works on ``h`` in place."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """The words of consecutive texts: bytes ``data[start:end]`` of each, in order of appearance."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: ``first[i]`` is the position of text i's first word; one entry more than texts.
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _BYTES.to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def joined(self, text: int, keep: np.ndarray) -> bytes:
        """The kept words of one text (a flag for each word of the part) joined by single blanks."""
        a, b = self.first[text], self.first[text + 1]
        raw = self.data
        return b" ".join(raw[s:e].tobytes() for s, e, k in zip(self.start[a:b], self.end[a:b], keep[a:b]) if k)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one text, and the position of their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    inside = np.zeros(len(hashes) + 1, dtype=np.int32)
    ends = first[1:]
    lengths = np.diff(first)
    some = lengths >= size
    inside[first[:-1][some]] += 1
    np.subtract.at(inside, ends[some] - size + 1, 1)
    at = np.flatnonzero(np.cumsum(inside[:n]))
    up, down = _WINDOWS.to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[at + size] - sums[at]) * down[at]), at


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts within them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch | pa.Table, column: str, size: int = PART_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive slices of a batch whose texts have about ``size`` bytes in all."""
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def split_words(column: pa.Array, separators: np.ndarray = _SPACE, translate: np.ndarray | None = None) -> Words:
    """All words of a string column. ``separators`` flags the byte values between words."""
    data, offsets = text_buffers(column)
    if translate is not None:
        data = translate[data]
    inner = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inner[1:-1])
    change = inner[1:] != inner[:-1]
    # Two texts without a separator between them: a word ends and another starts at the same byte.
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = np.unique(joints[inner[joints] & inner[joints + 1]])
    start = np.flatnonzero(change & inner[1:])
    end = np.flatnonzero(change & inner[:-1])
    if len(joints):
        start, end = np.sort(np.concatenate([start, joints])), np.sort(np.concatenate([end, joints]))
    return Words(data, start, end, np.searchsorted(start, offsets))


#: Lower case for the bytes of A to Z; all others stay as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
