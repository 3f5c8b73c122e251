"""Word hashes of whole text columns, computed on their UTF-8 buffers.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Hashing a column's words this way costs a few nanoseconds a byte and creates
no Python string per word.  Hashes are 64 bits wide: equal words always have
equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SEPARATORS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, bool)
_IS_WORD[[ord(c) for c in SEPARATORS]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each at least."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, 2 * _SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column, and the bounds of each text's words.

    Text i has the words ``bounds[i]`` to ``bounds[i + 1]``; a null text has
    none.  ``lower`` lower-cases A-Z first.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, counts = [], [np.zeros(1, np.int64)]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1)
        found, bounds = _slice_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower)
        hashes.append(found)
        counts.append(np.diff(bounds))
        first = last
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.cumsum(np.concatenate(counts))


def _slice_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; those across texts are the caller's to skip."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + (bounds[:-1] - skipped)[text], text


def chunks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most_bytes`` of text each; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64))
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(first, last - first)
            first, before = last, int(sizes[last - 1])


def free_name(table: DataFrame, name: str) -> str:
    """The name, or a longer one if the table has a column of that name in any case."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name
