"""Alignment of two tokenizations of the same text.

Tokens of a byte-level vocabulary (A) and of a word-piece vocabulary (B) are
compared by the byte offsets where they end.  Offsets where both have a token
end cut the text into groups, the smallest stretches that both vocabularies
spell out on their own.  The shorter list of ends drives the search: each of
its ends is looked for in the longer list by steps that double, then by halving
the last step.  A group's tokens follow from the ranks of its two cuts.

Neither vocabulary has a token that runs across the space between two words, so
a text's groups are those of its words, and each distinct word of a block of
texts is tokenized and aligned once.  How many texts hold an A-B pair linked is
counted over the whole collection: blocks send each of their pairs once, with
its count, and get the totals back.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.tokens import ranges
from newsgauge.llm.words import chunks
from newsgauge.session import materialize

BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the byte-level vocabulary splits text before merging: a word takes the space before it.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A space at either end of a text or beside other white space does not part words.
_LOOSE_SPACE = f"^ | $|[{_WHITE}] | [{_WHITE}]"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BLOCK_BYTES = 3 << 20
_LARGE_GROUP = 4096
_MARK = "▁"  # stands for a space in word pieces


class Vocabularies:
    """Both tokenizers, with every token's length in bytes and its text."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        self.byte_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.byte_sizes[rank] = len(token)
        self.pieces = []
        for i in range(self._pieces.get_piece_size()):
            piece = self._pieces.id_to_piece(i)
            self.pieces.append(bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace(_MARK, " ").encode())
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError(f"{PIECE_MODEL} has pieces that span words")
        self.piece_sizes = np.array([len(piece) for piece in self.pieces])

    def encode(self, words: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """The tokens of each word with a space before it, and whether B's tokens spell it; if not, it gets none."""
        encode = self._bytes.encode_ordinary
        a = [encode(" " + word) for word in words]
        b = self._pieces.encode(words, num_threads=1)
        piece = self.pieces.__getitem__
        spelled = [b"".join(map(piece, ids)) == b" " + word.encode() for ids, word in zip(b, words, strict=True)]
        a, b = ([own if ok else [] for own, ok in zip(ids, spelled, strict=True)] for ids in (a, b))
        return Tokens.of(a, self.byte_sizes), Tokens.of(b, self.piece_sizes), np.array(spelled, bool)


@functools.cache
def vocabularies(folder: str) -> Vocabularies:
    """This worker's tokenizers."""
    return Vocabularies(folder)


@dataclass
class Tokens:
    """The tokens of many words in a row: ids, byte offsets of their ends, and where each word's tokens begin."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], sizes: np.ndarray) -> Tokens:
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.int64)
        return cls(flat, np.cumsum(sizes[flat]), np.cumsum([0, *map(len, ids)]))


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted offset the first place from ``start`` on whose end is not smaller.

    All searches advance together: steps double until they pass the wanted end,
    and the last step is then halved.  A place past the end of ``ends`` means none.
    """
    low, step = start - 1, np.ones_like(start)
    last = len(ends) - 1
    active = np.arange(len(wanted))
    while len(active):
        ahead = low[active] + step[active]
        active = active[(ahead <= last) & (ends[np.minimum(ahead, last)] < wanted[active])]
        low[active] += step[active]
        step[active] *= 2
    high = np.minimum(low + step, last + 1)
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = ends[middle] < wanted[active]
        low[active[below]] = middle[below]
        high[active[~below]] = middle[~below]
        active = active[high[active] - low[active] > 1]
    return high


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The ranks in ``a`` and in ``b`` of the tokens that end at the same offset."""
    short, long = (a, b) if len(a.ids) <= len(b.ids) else (b, a)
    start = np.repeat(long.bounds[:-1], np.diff(short.bounds))
    place = gallop(short.ends, long.ends, start)
    found = np.flatnonzero((place < len(long.ends)) & (long.ends[np.minimum(place, len(long.ends) - 1)] == short.ends)) if len(place) else place
    return (found, place[found]) if short is a else (place[found], found)


class AlignedWords:
    """The groups and links of distinct words.

    ``links`` holds A-B pairs (A's id times 2**32 plus B's) with how often each
    stands in a word, ``link_bounds`` where each word's begin.
    """

    def __init__(self, words: list[str], both: Vocabularies):
        a, b, self.spelled = both.encode(words)
        at_a, at_b = common_ends(a, b)
        first_a, first_b = (np.concatenate(([0], at[:-1] + 1)) if len(at) else at for at in (at_a, at_b))
        many_a, many_b = at_a + 1 - first_a, at_b + 1 - first_b
        self.n_a, self.n_b = np.diff(a.bounds), np.diff(b.bounds)
        group_bounds = np.searchsorted(at_a, a.bounds)  # the groups of each word
        self.n_groups = np.diff(group_bounds)
        self.n_links = np.diff(np.concatenate(([0], np.cumsum(many_a * many_b)))[group_bounds])
        self._link(a.ids, b.ids, first_a, first_b, many_a, many_b, np.repeat(np.arange(len(words)), self.n_groups))
        self._texts = self._write(a.ids, b.ids, first_a, first_b, many_a, many_b, group_bounds)

    def _link(self, a, b, first_a, first_b, many_a, many_b, word) -> None:
        small = np.flatnonzero(many_a * many_b <= _LARGE_GROUP)
        # Every A token of a group meets every B token of it.
        tokens = ranges(first_a[small], many_a[small])
        partners = np.repeat(many_b[small], many_a[small])
        pairs = [np.repeat(a[tokens], partners) << 32 | b[ranges(np.repeat(first_b[small], many_a[small]), partners)]]
        of = [np.repeat(word[small], many_a[small] * many_b[small])]
        times = [np.ones(len(pairs[0]), np.int64)]
        for g in np.flatnonzero(many_a * many_b > _LARGE_GROUP):
            # A long group repeats its ids: distinct ones meet, with the product of their counts.
            ids_a, count_a = np.unique(a[first_a[g]:first_a[g] + many_a[g]], return_counts=True)
            ids_b, count_b = np.unique(b[first_b[g]:first_b[g] + many_b[g]], return_counts=True)
            pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
            times.append(np.outer(count_a, count_b).ravel())
            of.append(np.full(len(pairs[-1]), word[g]))
        pairs, of, times = map(np.concatenate, (pairs, of, times))
        order = np.argsort(of, kind="stable")
        self.links, self.link_times = pairs[order], times[order]
        self.link_bounds = np.searchsorted(of[order], np.arange(len(self.n_a) + 1))

    @staticmethod
    def _write(a, b, first_a, first_b, many_a, many_b, group_bounds) -> list[bytes]:
        """Each word's groups as text: ``a1,a2|b1;a3|b2,b3;``."""
        most = int(max(a.max(initial=0), b.max(initial=0))) + 1
        digits = np.char.add(np.arange(most).astype("S10"), b",").astype("S11")
        table = digits.view(np.uint8).reshape(most, -1)
        ends = np.char.str_len(digits) - 1
        # A's tokens of a group stand before B's.
        each = np.column_stack((many_a, many_b)).ravel()
        place = ranges(np.column_stack((first_a, first_b + len(a))).ravel(), each)
        ids = np.concatenate((a, b))[place]
        rows = table[ids]
        closing = np.cumsum(each) - 1
        rows[closing, ends[ids[closing]]] = np.tile(np.frombuffer(b"|;", np.uint8), len(many_a))
        sizes = np.concatenate(([0], np.cumsum(ends[ids] + 1)))
        cuts = sizes[np.concatenate(([0], np.cumsum(many_a + many_b)))[group_bounds]].tolist()
        text = rows[rows != 0].tobytes()
        return [text[i:j] for i, j in itertools.pairwise(cuts)]

    def text(self, words: np.ndarray) -> bytes:
        """The groups of a text that consists of these words."""
        return b"".join(map(self._texts.__getitem__, words.tolist()))[:-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, pa.Array, np.ndarray, np.ndarray]]:
    """Blocks of texts as (document ids, distinct words, number of every word, where each text's words begin)."""
    for batch in batches:
        for block in chunks([batch], "text", _BLOCK_BYTES):
            text = block["text"].fill_null("")
            loose = pc.match_substring_regex(text, _LOOSE_SPACE)
            for chosen, split in ((pc.invert(loose), False), (loose, True)):
                own = text.filter(chosen)
                if not len(own):
                    continue
                parts = pa.array([_BETWEEN_WORDS.split(t) for t in own.to_pylist()], pa.list_(pa.string())) if split \
                    else pc.split_pattern(own, " ")
                words = parts.flatten().dictionary_encode()
                bounds = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(parts), np.int64))))
                yield block["doc_id"].filter(chosen).to_pylist(), words.dictionary, np.asarray(words.indices, np.int64), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def _folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def aligned_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The groups of every text, as ``groups``: ``a1,a2|b1;a3|b2,b3``, A's ids before B's.

    See :func:`alignment_report` for the input and for texts without tokens, whose groups are ''.
    """
    folder = _folder(folder)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, distinct, words, bounds in _blocks(batches):
            aligned = AlignedWords(distinct.to_pylist(), vocabularies(folder))
            spelled = _sums(~aligned.spelled[words], bounds) == 0
            texts = [aligned.text(words[i:j]).decode() if ok else "" for ok, (i, j) in zip(spelled, itertools.pairwise(bounds), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, "doc_id long, groups string")


_DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                            ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("n_words", pa.int64())]))
_BLOCK = pa.schema([("block", pa.int64()), ("docs", _DOCS), ("words", pa.binary()), ("links", pa.binary()),
                    ("times", pa.binary()), ("link_counts", pa.binary()), ("pairs", pa.list_(pa.int64())),
                    ("pair_docs", pa.list_(pa.int64()))])
BLOCK_SCHEMA = ("block long, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, "
                "groups_sha256: string, n_words: long>>, words binary, links binary, times binary, link_counts binary, "
                "pairs array<long>, pair_docs array<long>")
REPORT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32, byte by byte in planes: the upper ones are mostly zero and compress to nothing."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _block_row(block: int, doc_ids: list, distinct: pa.Array, words: np.ndarray, bounds: np.ndarray,
               both: Vocabularies) -> pa.RecordBatch:
    """A block of texts with all but the collection's counts worked out."""
    aligned = AlignedWords(distinct.to_pylist(), both)
    spelled = _sums(~aligned.spelled[words], bounds) == 0
    text = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    words, text = words[spelled[text]], text[spelled[text]]
    sizes = np.bincount(text, minlength=len(doc_ids))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    counts = [_sums(of[words], bounds) for of in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
    digests = [hashlib.sha256(aligned.text(words[i:j])).hexdigest() if n else ""
               for n, (i, j) in zip(counts[0].tolist(), itertools.pairwise(bounds.tolist()), strict=True)]
    pairs, links = np.unique(aligned.links, return_inverse=True)
    # Texts per pair: each distinct word of a text once, then each distinct pair of these.
    own = np.unique(text * len(distinct) + words)
    own_text, own_word = np.divmod(own, max(1, len(distinct)))
    many = np.diff(aligned.link_bounds)[own_word]
    held = np.unique(np.repeat(own_text, many) * max(1, len(pairs)) + links[ranges(aligned.link_bounds[own_word], many)])
    pair_docs = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
    docs = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(sizes.astype(np.int64))],
        fields=list(_DOCS.value_type))
    row = [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs).cast(_DOCS),
           *(pa.array([_packed(values)], pa.binary()) for values in (words, links, aligned.link_times, np.diff(aligned.link_bounds))),
           pa.array([pairs], pa.list_(pa.int64())), pa.array([pair_docs], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(row, schema=_BLOCK)


def _with_totals(block: pa.Table, totals: pa.Table) -> pa.Table:
    """A block's texts with the sums over their links of the collection's counts."""
    [row] = block.to_pylist()
    words, links, times, counts = (_unpacked(row[name]) for name in ("words", "links", "times", "link_counts"))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    pairs = np.asarray(totals["pair"])
    order = np.argsort(pairs)
    sums = []
    cuts = np.concatenate(([0], np.cumsum([d["n_words"] for d in row["docs"]]))).astype(np.int64)
    for name in ("best", "n_docs"):
        value = np.asarray(totals[name], np.int64)[order]
        of_word = _sums(value[links] * times, bounds) if len(links) else np.zeros(len(counts), np.int64)
        sums.append(_sums(of_word[words], cuts))
    columns = {name: [d[name] for d in row["docs"]] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    best, count_sum = sums
    return pa.table({**{n: pa.array(columns[n], pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                     "n_best": pa.array(best), "count_sum": pa.array(count_sum),
                     "groups_sha256": pa.array(columns["groups_sha256"], pa.string())})


def alignment_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the two tokenizations of every text align, and how usual its links are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows
    with equal or null ids each count.  ``folder`` (``TOKENIZER_DIR`` by
    default) holds the vocabulary files.  Tokens in one group are linked, each
    of A's with each of B's.  A pair of ids counts the texts that hold it
    linked.  Returns per text its numbers of tokens, groups and links,
    ``n_best`` (links whose pair counts most among those of its A id),
    ``count_sum`` (the pairs' counts summed over the links) and
    ``groups_sha256`` of the text that :func:`aligned_groups` gives.  A text
    that is null, empty or not spelled out by B's tokens has no tokens: zeros and ''.
    """
    folder = _folder(folder)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, block in enumerate(_blocks(batches)):
            yield _block_row(first + n, *block, vocabularies(folder))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = materialize(rows.mapInArrow(align, BLOCK_SCHEMA), "aligned_blocks")
    asked = blocks.select("block", F.inline(F.arrays_zip("pairs", "pair_docs")).alias("pair", "n"))
    counts = materialize(asked.groupBy("pair").agg(F.sum("n").alias("n_docs")), "pair_counts")
    token = F.shiftright("pair", 32).alias("token")
    most = counts.groupBy(token).agg(F.max("n_docs").alias("most"))
    totals = counts.withColumn("token", F.shiftright("pair", 32)).join(most, "token").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).cast("int").alias("best"))
    replies = asked.select(F.col("block").alias("asker"), "pair").join(totals, "pair")
    held = blocks.select("block", "docs", "words", "links", "times", "link_counts")
    return held.groupBy("block").cogroup(replies.groupBy("asker")).applyInArrow(_with_totals, REPORT_SCHEMA)
