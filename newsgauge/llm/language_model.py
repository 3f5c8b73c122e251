"""Bigram language-model scores from a log-frequency Bloom filter.

N-gram counts are rounded down to a logarithmic scale, and an n-gram is put
into the filter once for every step up to its count.  A count is read back by
probing step after step until one is missing.  The filter is cut by hash range
into segments.  Each is sized for the n-grams it holds, so the share of false
hits is the same for every corpus, and is probed by the task that owns its
range, so no worker needs the whole filter.

Counting works on blocks of documents.  A block sends each distinct n-gram
once, with its count, to the task that owns the n-gram's hash range, and gets
the corpus counts back.  So a word in every document costs one entry a block,
and no task sees more of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import chunks, mix, word_hashes
from newsgauge.session import materialize

HELD_OUT_PARTS = 10
#: Bits set for each entry.  Half of a segment's bits are set, so an absent entry reads as present once in 2**PROBES.
PROBES = 10
TOKENS_PER_RANGE = 1 << 21
#: The lower ends of the steps of the frequency scale.
STEPS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
END = np.uint64(0x2545F4914F6CDD1D)
_BLOCK_BYTES = 4 << 20
_SALTS = mix(np.arange(1, len(STEPS) + 1, dtype=np.uint64))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches, of which only one at a time becomes Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _bigrams(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of pairs of tokens; only the upper 48 bits are used, to send fewer bytes."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & np.uint64(0xFFFFFFFFFFFF0000)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of each value, byte by byte in planes, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, -width:].T).tobytes()


def _from_planes(data: bytes, width: int, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, -width:] = planes.T
    return values.view(kind).ravel()


def _ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash range, of n equal ones, that each hash is in; ascending hashes have ascending ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class FrequencyFilter:
    """Counts of n-grams on the logarithmic scale, kept as bits; as large as these n-grams need."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        reached, step = np.searchsorted(STEPS, counts, "right"), 0
        self.bits = np.zeros(64 + int(reached.sum() * PROBES / np.log(2)), bool)
        while len(hashes):
            key, stride = self._probes(hashes, step)
            for i in range(PROBES):
                self.bits[(key + np.uint64(i) * stride) % np.uint64(len(self.bits))] = True
            step += 1
            hashes, reached = hashes[reached > step], reached[reached > step]

    @staticmethod
    def _probes(hashes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The first bit that stands for each n-gram having reached a step, and the stride to the next ones."""
        key = mix(hashes + _SALTS[step])
        return key, mix(key) | np.uint64(1)

    def _held(self, hashes: np.ndarray, step: int) -> np.ndarray:
        """Which n-grams, by position, have reached a step."""
        held = np.arange(len(hashes))
        key, stride = self._probes(hashes, step)
        for i in range(PROBES):  # most absent n-grams are gone after the first probes
            held = held[self.bits[(key[held] + np.uint64(i) * stride[held]) % np.uint64(len(self.bits))]]
        return held

    def steps(self, hashes: np.ndarray) -> np.ndarray:
        """How many steps each n-gram has reached; 0 if it is not there."""
        reached, left = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for step in range(len(STEPS)):
            left = left[self._held(hashes[left], step)]
            if not len(left):
                break
            reached[left] = step + 1
        return reached


_BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
          "words binary, counts binary, tokens binary")


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: their distinct tokens with training counts, and each text as places in those."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in chunks(batches, "text", _BLOCK_BYTES):
            ids = batch["doc_id"].to_pylist()
            held = np.array([zlib.crc32(b"" if i is None else str(i).encode()) % HELD_OUT_PARTS == 0 for i in ids], bool)
            hashes, bounds = word_hashes(batch["text"], lower=True)
            sizes = np.diff(bounds) + 1
            words, tokens = np.unique(np.insert(hashes, bounds[1:], END), return_inverse=True)
            counts = np.bincount(tokens, weights=np.repeat(~held, sizes), minlength=len(words)).astype("<u4")
            row = {"block": block, "doc_ids": ids, "held_out": held.tolist(), "sizes": sizes.tolist(), "words": words.tobytes(),
                   "counts": counts.tobytes(), "tokens": _planes(tokens.astype("<u4"), 4)}
            yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_FIELDS)
            block += 1

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _BLOCK), "text_blocks")


_BLOCK_FIELDS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                           ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("counts", pa.binary()), ("tokens", pa.binary())])


def _pairs(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it, which is the end token for a text's first."""
    hashes = words[tokens]
    before = np.append(END, hashes[:-1])
    before[np.cumsum(sizes) - sizes] = END
    return _bigrams(before, hashes)


def _count(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """Corpus counts: for each block and range the exact ones of its words and the filter's steps of
    its words and pairs, all in order, and for each range its sums."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], "<u4")
            sizes = np.array(row["sizes"], np.int64)
            training = np.repeat(~np.array(row["held_out"], bool), sizes)
            pairs, many = _sums(_pairs(words, _from_planes(row["tokens"], 4, "<u4"), sizes), training.astype(np.uint32))
            of_word, of_pair = _ranges(words, n_ranges), _ranges(pairs, n_ranges)
            # Only ranges that the block has something for, so the rows sent never outnumber its n-grams.
            filled = np.union1d(of_word, of_pair)
            cuts = [(np.searchsorted(of, filled), np.searchsorted(of, filled, "right")) for of in (of_word, of_pair)]
            columns = [[_planes(x[i:j], width) for i, j in zip(*cut, strict=True)]
                       for x, width, cut in ((words, 8, cuts[0]), (counts, 4, cuts[0]), (pairs, 6, cuts[1]), (many.astype("<u4"), 4, cuts[1]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), row["block"])), *(pa.array(c, pa.binary()) for c in columns)],
                ["range", "block", "words", "counts", "pairs", "pair_counts"])

    def merge(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str, width: int) -> list[np.ndarray]:
            return [_from_planes(x.as_buffer(), width, kind) for x in table[name]]

        parts, pair_parts = column("words", "<u8", 8), column("pairs", "<u8", 6)
        words, counts = _sums(np.concatenate(parts), np.concatenate(column("counts", "<u4", 4)).astype(np.int64))
        pairs, many = _sums(np.concatenate(pair_parts), np.concatenate(column("pair_counts", "<u4", 4)).astype(np.int64))
        known, stored = counts > 0, many > 0
        segment = FrequencyFilter(np.concatenate((words[known], pairs[stored])), np.concatenate((counts[known], many[stored])))
        word_steps, pair_steps = segment.steps(words), segment.steps(pairs)
        places = [np.searchsorted(words, p) for p in parts]
        n, own = len(parts), table["range"][0].as_py()
        none = [None] * n
        return pa.table({
            "range": pa.array([own] * (n + 1), pa.int32()), "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "counts": pa.array([*(_planes(counts[at].astype("<i8"), 8) for at in places), None], pa.binary()),
            "word_steps": pa.array([*(word_steps[at].tobytes() for at in places), None], pa.binary()),
            "pair_steps": pa.array([*(pair_steps[np.searchsorted(pairs, p)].tobytes() for p in pair_parts), None], pa.binary()),
            "tokens": pa.array([*none, int(counts.sum())], pa.int64()), "distinct": pa.array([*none, int(known.sum())], pa.int64()),
            "repeated": pa.array([*none, int(many[many > 1].sum())], pa.int64())})

    sent = blocks.mapInArrow(send, "range int, block long, words binary, counts binary, pairs binary, pair_counts binary")
    return materialize(sent.groupBy("range").applyInArrow(
        merge, "range int, block long, counts binary, word_steps binary, pair_steps binary, tokens long, distinct long, repeated long"),
        "ngram_counts")


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under a unigram and a bigram model of the other texts.

    ``docs`` needs ``doc_id`` and ``text``.  Documents whose id's crc32 is
    divisible by 10 are held out and not learned from.  Letter case A-Z is
    ignored; each text is its words and an end token, a null text the end alone.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigrams with exact counts)
    and ``score``: a mix of bigram and unigram probabilities from the filter,
    where the bigrams' weight is the share of training text that repeated
    bigrams cover (the rest estimates how much of a new text is new bigrams).  No documents give no rows.
    """
    blocks = _blocks(docs)
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    n_ranges = max(8, -(-total // TOKENS_PER_RANGE))
    counted = _count(blocks, n_ranges)
    n, distinct, repeated = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "repeated")]).first()
    room, weight = n + 0.1 * (distinct + 1), repeated / max(n, 1)

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        low, high = np.append(0, STEPS), np.append(STEPS, STEPS[-1]) - 1
        [row], replies = block.to_pylist(), replies.sort_by("range")
        words, tokens = np.frombuffer(row["words"], np.uint64), _from_planes(row["tokens"], 4, "<u4")
        counts = np.concatenate([_from_planes(x.as_buffer(), 8, "<i8") for x in replies["counts"]])
        steps, pair_steps = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in replies[k]]) for k in ("word_steps", "pair_steps"))
        sizes = np.array(row["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        single = ((low[steps] + 0.1) / room)[tokens]
        pairs = np.unique(_pairs(words, tokens, sizes), return_inverse=True)[1]
        seen = high[steps][tokens]
        before = np.append(0, seen[:-1])
        before[starts] = high[steps[np.searchsorted(words, END)]]
        both = np.where(before > 0, weight * np.minimum(1, low[pair_steps][pairs] / np.maximum(before, 1)) + (1 - weight) * single, single)
        sums = [np.add.reduceat(x, starts) for x in (
            (counts > 0)[tokens].astype(np.int64), np.log10((counts + 0.1) / room)[tokens], np.log10(both))]
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": sizes,
            "n_known": sums[0], "train_tokens": np.full(len(sizes), n, np.int64), "base_score": sums[1], "score": sums[2]})

    # Block by block: rows of megabytes would add up in a batch, the more the larger the input.
    replies = counted.where("block IS NOT NULL").select("block", "range", "counts", "word_steps", "pair_steps")
    return blocks.drop("counts").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
