"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Best fit takes pieces from the longest to the shortest and puts each into the
open sequence with the least room that still holds it.  Pieces of equal length
are interchangeable and so are sequences with equal room, so the whole
collection is packed from its histogram of piece lengths: the plan has at most
a few entries per length however many documents there are.  Spark numbers the
pieces of each length and every piece finds its place in the plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.llm.tokens import ID_BYTES, text_ids
from newsgauge.llm.words import chunks
from newsgauge.session import materialize

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "part int, nth long")


class RoomTree:
    """A segment tree over the rooms 0 to capacity that tells which have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        """Count ``change`` more open sequence groups with this room."""
        at = room + self.size
        while at:
            self.open[at] += change
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open sequence has."""
        at = need + self.size
        if self.open[at]:
            return need
        while at > 1:
            if not at & 1 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces of each length.

    Each entry (length, first, first_sequence, per_sequence, offset) places the
    pieces of that length from number ``first`` on, up to the next entry's:
    ``per_sequence`` in a row in each sequence from ``first_sequence`` on,
    starting at ``offset``.
    """
    tree, groups = RoomTree(capacity), defaultdict(deque)  # room: (first sequence, how many)
    plan, opened = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if many:
            groups[room].append((first, many))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, many = opened, -(-(total - placed) // (capacity // length))
                opened += many
            else:
                first, many = groups[room].popleft()
                tree.add(room, -1)
            each = room // length
            full, rest = divmod(min(total - placed, many * each), each)
            plan.append((length, placed, first, each, capacity - room))
            placed += full * each + rest
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            leave(room, first + full + (rest > 0), many - full - (rest > 0))
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document's ids, each closed by ``end_id``, into sequences of ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is one end id.  Only a document longer than a sequence is cut, into
    full pieces and a rest.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` of its
    little-endian ids, ``sequence_id`` and ``offset``, without gaps in a
    sequence.  No documents give no rows.
    """
    step = capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in chunks(batches, "text"):
            rows = []
            found, bounds = text_ids(batch["text"], vocabulary, end_id)
            for doc_id, first, last in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                ids = found[first:last].tobytes()
                for piece, at in enumerate(range(0, len(ids), step)):
                    own = ids[at:at + step]
                    length = len(own) // ID_BYTES
                    rows.append((doc_id, piece, at // ID_BYTES, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)] if rows
                else [pa.array([], t) for t in _PIECE_TYPES], _PIECE_NAMES)

    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    # At most one row per length up to the capacity reaches the driver.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = defaultdict(list)
    for length, *place in plan_best_fit(counts, capacity):
        places[length].append(place)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = {length: [p[0] for p in entries] for length, entries in places.items()}
        for batch in batches:
            sequences, offsets = [], []
            for length, nth in zip(batch["length"].to_pylist(), batch["number"].to_pylist(), strict=True):
                first, sequence, each, offset = places[length][bisect.bisect_right(firsts[length], nth) - 1]
                sequences.append(sequence + (nth - first) // each)
                offsets.append(offset + (nth - first) % each * length)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*_PIECE_NAMES[:5], "sequence_id", "offset"])

    numbered = pieces.join(bases, ["length", "part"]).select(
        *_PIECE_NAMES[:5], (F.col("base") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
