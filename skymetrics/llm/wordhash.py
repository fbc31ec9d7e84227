"""Word positions and 64-bit word hashes of Arrow text columns, computed over whole blocks.

A block is a run of consecutive rows whose texts lie in one byte array, so
numpy handles every word of many documents at once and no Python code runs
per word.  A word is a run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return.  Null texts count as empty.

Memory is bounded by the block size (``BLOCK_BYTES``) or, beyond it, by one
text: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
# Spans are hashed from running sums over this many bytes; longer spans one by one.
_REACH = 1 << 20
_LONG_SPAN = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_GRAM = 0xD6E8FEB86659FD93

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_AZ = np.arange(256, dtype=np.uint8)
LOWER_AZ[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64 (made once per process)."""
    if not _tables:
        _tables.extend((_powers(_BASE, _REACH), _powers(pow(_BASE, -1, 1 << 64), _REACH)))
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@dataclass
class TextBlock:
    """Texts of rows ``first .. first + len(offsets) - 2`` of a column, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts of about ``block_bytes`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextBlock(row, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses a row's end."""
    n = len(inside)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < n)]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    start[cuts] = inside[cuts]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    end[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (rows + 1 values)."""
    starts, ends = runs(~_IS_SPACE[block.data], block.offsets)
    return starts, ends, np.searchsorted(starts, block.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span; ``starts`` must ascend.  Equal bytes, equal hashes."""
    powers, inverses = _power_tables()
    out = np.empty(len(starts), dtype=np.uint64)
    lengths = ends - starts
    long_ones = np.flatnonzero(lengths > _LONG_SPAN)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        stop = int(np.searchsorted(starts, base + _REACH - _LONG_SPAN, side="left"))
        s, e = starts[at:stop] - base, np.minimum(ends[at:stop] - base, _REACH)
        reach = int(e.max())
        sums = np.zeros(reach + 1, dtype=np.uint64)
        part = data[base:base + reach].astype(np.uint64)
        part += np.uint64(1)
        part *= powers[:reach]
        np.cumsum(part, out=sums[1:])
        out[at:stop] = (sums[e] - sums[s]) * inverses[s]
        at = stop
    for i in long_ones:
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return mix(out + lengths.astype(np.uint64))


def gram_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words of a row, and the index of each row's first one.

    ``first`` holds the index of each row's first word (rows + 1 values).
    """
    counts = np.maximum(np.diff(first) - n + 1, 0)
    gram_first = np.concatenate(([0], np.cumsum(counts)))
    if not gram_first[-1]:
        return np.empty(0, np.uint64), gram_first
    span = len(hashes) - n + 1
    rolled = hashes[:span].copy()
    for k in range(1, n):
        rolled *= np.uint64(_GRAM)
        rolled += hashes[k:k + span]
    starts = np.arange(gram_first[-1]) + np.repeat(first[:-1] - gram_first[:-1], counts)
    return mix(rolled[starts]), gram_first


def row_hashes(hashes: np.ndarray, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each given row."""
    out = np.empty(len(rows), dtype=np.uint64)
    for i, row in enumerate(rows):
        out[i] = xxhash.xxh64_intdigest(hashes[first[row]:first[row + 1]].tobytes())
    return out
