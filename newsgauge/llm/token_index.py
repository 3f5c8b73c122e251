"""Token ids of a text collection as wavelet matrices, one per shard.

The ids of all documents, in ascending ``doc_id`` order, are cut into shards
of about ``shard_tokens`` ids.  A shard is one row of a Parquet dataset: a
wavelet matrix (one packed bit-plane per id bit, most significant first) and
the ids and sizes of its documents.  Planes are half the size of 32-bit ids or
less, and a reader can look up, count or locate a token in the planes alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.llm.tokens import ID_BYTES, text_ids
from newsgauge.llm.words import chunks
from newsgauge.session import materialize

#: Bytes of a bit-plane between two of its counts of ones.
BLOCK_BYTES = 64
SHARD_SCHEMA = ("writer int, before long, n_tokens long, doc_ids binary, doc_sizes binary, "
                "zeros array<long>, planes array<binary>")


class WaveletMatrix:
    """A sequence of token ids as bit-planes, with access, rank and select.

    ``planes`` are packed bits, most significant first; within a plane the ids
    stand in the order that a stable sort by the planes before it gives, and
    ``zeros`` counts each plane's zero bits.
    """

    def __init__(self, length: int, zeros: list[int], planes: list[bytes]):
        self.length, self.zeros, self.planes = length, zeros, planes
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, order = [], [], ids.astype(np.min_scalar_type(int(ids.max(initial=0))))
        for level in reversed(range(max(1, int(ids.max()).bit_length()) if len(ids) else 1)):
            bit = (order >> level & 1).astype(bool)
            planes.append(np.packbits(bit).tobytes())
            # Positions make both halves faster than masks do, as the bits follow no pattern.
            order = np.concatenate((order[np.flatnonzero(~bit)], order[np.flatnonzero(bit)]))
            zeros.append(int(len(bit) - np.count_nonzero(bit)))
        return cls(len(ids), zeros, planes)

    def _bits(self, k: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The bits of plane k in its bytes ``first`` to ``last``."""
        packed = np.frombuffer(self.planes[k], np.uint8)[first:last]
        return np.unpackbits(packed, count=min(8 * len(packed), self.length - 8 * first)).astype(bool)

    def _block_ranks(self, k: int) -> np.ndarray:
        """Ones in plane k before each of its blocks, counted without unpacking the plane."""
        if k not in self._ranks:
            ones = np.bitwise_count(np.frombuffer(self.planes[k], np.uint8))
            self._ranks[k] = np.append(0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BYTES), dtype=np.int64)))
        return self._ranks[k]

    def _rank1(self, k: int, end: int) -> int:
        """Ones before position ``end`` of plane k; only the block that holds it is read."""
        block = end // (8 * BLOCK_BYTES)
        first = block * BLOCK_BYTES
        inside = self._bits(k, first, first + BLOCK_BYTES)[:end - 8 * first] if end > 8 * first else ()
        return int(self._block_ranks(k)[block]) + int(np.count_nonzero(inside))

    def _select(self, k: int, bit: bool, n: int) -> int:
        """The position of the n-th such bit of plane k, counted from 0."""
        before = self._block_ranks(k)
        if not bit:
            before = np.minimum(np.arange(len(before)) * 8 * BLOCK_BYTES, self.length) - before
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = self._bits(k, block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
        return 8 * BLOCK_BYTES * block + int(np.flatnonzero(bits == bit)[n - before[block]])

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.length, np.uint32)
        for k in reversed(range(len(self.planes))):
            bit, below = self._bits(k), ids
            ids = np.empty_like(below)
            ids[np.flatnonzero(~bit)] = below[:self.zeros[k]]
            ids[np.flatnonzero(bit)] = below[self.zeros[k]:] | np.uint32(1 << (len(self.planes) - 1 - k))
        return ids

    def access(self, at: int) -> int:
        """The id at one position."""
        value = 0
        for k, zeros in enumerate(self.zeros):
            one, ones = bool(self._bits(k, at // 8, at // 8 + 1)[at % 8]), self._rank1(k, at)
            value = value << 1 | one
            at = zeros + ones if one else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before ``end`` stand after the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for k, zeros in enumerate(self.zeros):
            ones = self._rank1(k, first), self._rank1(k, end)
            if token >> (len(self.planes) - 1 - k) & 1:
                first, end = zeros + ones[0], zeros + ones[1]
            else:
                first, end = first - ones[0], end - ones[1]
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before position ``end`` (anywhere by default)."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The position of the k-th ``token``, counted from 0."""
        first, last = self._range(token, self.length)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} stands {last - first} times")
        at = first + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bool(one), at - one * self.zeros[level])
        return at


def write_token_index(docs: DataFrame, vocabulary: str, end_id: int = 1, shard_tokens: int = 1 << 20,
                      folder: str | None = None) -> DataFrame:
    """Write every document's ids, each closed by ``end_id``, and return the shards.

    The index stays in ``folder``, which must not exist yet; any later
    application can read it as Parquet, restore a row with :func:`matrix_of` and
    count or find tokens.  Without a folder it lasts as long as the application.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text has the end id alone; rows with a null id are left out, and rows that
    share an id each keep their ids.  A document is never split over shards.
    ``before`` counts the ids ahead of the shard in its writer's part;
    ``writer`` numbers the parts in ``doc_id`` order.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(texts))
            row = {"writer": writer, "before": before, "n_tokens": matrix.length,
                   "doc_ids": np.array(doc_ids, "<i8").tobytes(), "doc_sizes": np.array([len(t) for t in texts], "<i8").tobytes(),
                   "zeros": matrix.zeros, "planes": matrix.planes}
            return pa.RecordBatch.from_pylist([row], schema=_SHARDS)

        held = 0
        for batch in chunks(batches, "text"):
            ids, bounds = text_ids(batch["text"], vocabulary, end_id)
            for doc_id, first, last in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                doc_ids.append(doc_id)
                texts.append(ids[first:last])
                held += last - first
                if held >= shard_tokens:
                    yield shard()
                    before, held = before + held, 0
                    doc_ids.clear()
                    texts.clear()
        if texts:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(write, SHARD_SCHEMA)
    if folder is None:
        return materialize(shards, "token_index")
    shards.write.parquet(folder)
    return docs.sparkSession.read.schema(shards.schema).parquet(folder)


def matrix_of(shard: Mapping) -> WaveletMatrix:
    """The wavelet matrix of one row of the index."""
    return WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"])


_SHARDS = pa.schema([("writer", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                     ("doc_ids", pa.binary()), ("doc_sizes", pa.binary()),
                     ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])


def read_token_index(shards: DataFrame) -> DataFrame:
    """One row per document read back from the shards: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` of its little-endian ids."""
    per_writer = shards.groupBy("writer").agg(F.sum("n_tokens").alias("n"))
    ahead = Window.orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_writer.select("writer", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = matrix_of(row).ids().astype("<u4").tobytes()
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                starts = np.cumsum(sizes) - sizes
                crc = [zlib.crc32(ids[a * ID_BYTES:(a + n) * ID_BYTES]) for a, n in zip(starts, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["before"] + row["base"]),
                     pa.array(sizes), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(bases, "writer").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
