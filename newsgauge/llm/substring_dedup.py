"""Removal of passages that an earlier document already has.

A suffix automaton of reference passages tells, while a document streams
through it, how long the match is that ends at each word; words in matches of
a whole window or more are removed.  One automaton of everything earlier would
have no size bound, so each document gets an automaton of just the passages it
can match: an exchange of window hashes finds, for every repeated window, the
first document that has it and the block of that document where it starts.

Blocks of documents are compared first within themselves, so a window in a
third of all documents is sent once per block of documents, not once per
document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import WORD_PATTERN, chunks, window_hashes, window_starts, word_hashes
from newsgauge.session import materialize

WINDOW = 13
#: A passage starts at every so many words and reaches far enough to hold all windows that start in it.
PASSAGE_WORDS = 64
BYTES_PER_RANGE = 12 << 20
_ANCHOR_WORDS = 4
_WORD = re.compile(WORD_PATTERN)


class SuffixAutomaton:
    """All substrings of several word sequences."""

    def __init__(self):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, transitions: dict[str, int], length: int, link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, word: str) -> int:
        """The state of the longest string of p followed by word, cloned if it shares a longer one's."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(dict(self.next[q]), self.length[p] + 1, self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[str]) -> None:
        """Add a sequence; matches never run from one sequence into another."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            p, last = last, self._state({}, self.length[last] + 1, 0)
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = last
                p = self.link[p]
            if p >= 0:
                self.link[last] = self._split(p, word)

    def matches(self, words: list[str]) -> Iterator[int]:
        """For each word, the length of the longest substring that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


def remove_matches(words: list[str], passages: list[str], window: int = WINDOW) -> list[str]:
    """The words outside all matches of ``window`` words or more with the passages."""
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage.split(" "))
    kept, done = [], 0  # words before `done` are settled
    for end, length in enumerate(automaton.matches(words), 1):
        if length >= window:
            kept += words[done:max(done, end - length)]
            done = end
    return kept + words[done:]


def _first_seen(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``ref_id``, ``passage``: passages of the first document that has a window, for each later one."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(8, -(-total // BYTES_PER_RANGE))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            batch = batch.sort_by("doc_id")
            ids = np.asarray(batch["doc_id"])
            hashes, bounds = word_hashes(batch["text"])
            starts, text = window_starts(bounds, window)
            if not len(starts):
                continue
            found = window_hashes(hashes, window)[starts]
            order = np.argsort(found, kind="stable")  # equal windows in document order
            fresh = np.append(True, found[order][1:] != found[order][:-1])
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
            passage = (starts - bounds[text]) // PASSAGE_WORDS
            later, ref = order, order[first]
            later, ref = (x[ids[text[later]] > ids[text[ref]]] for x in (later, ref))
            links = np.unique(np.stack([ids[text[later]], ids[text[ref]], passage[ref]], 1), axis=0)
            # Neighbouring windows mostly share their least run of words and so go to the same task.
            least = window_hashes(hashes, min(_ANCHOR_WORDS, window))
            least = np.lib.stride_tricks.sliding_window_view(least, window - min(_ANCHOR_WORDS, window) + 1).min(1)[starts]
            sent = np.sort(order[fresh])
            to = (least[sent] % np.uint64(n_ranges)).astype(np.int64)
            sent = sent[np.argsort(to, kind="stable")]
            cuts = np.concatenate(([0], np.cumsum(np.bincount(to, minlength=n_ranges))))
            values = found[sent], ids[text[sent]], passage[sent].astype("<u4")
            columns = [[v[cuts[k]:cuts[k + 1]].tobytes() for k in range(n_ranges)] for v in values]
            own = [links.astype("<i8").tobytes(), *[None] * (n_ranges - 1)]
            filled = cuts[1:] > cuts[:-1]
            filled[0] |= len(links) > 0
            rows = pa.RecordBatch.from_arrays(
                [pa.array(range(n_ranges), pa.int32()), *(pa.array(c, pa.binary()) for c in (*columns, own))],
                ["range", "windows", "ids", "passages", "links"])
            yield rows.filter(pa.array(filled))

    def merge(table: pa.Table) -> pa.Table:
        windows, ids, passages = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
                                  for name, kind in (("windows", "<u8"), ("ids", "<i8"), ("passages", "<u4")))
        order = np.lexsort((ids, windows))
        fresh = np.append(True, windows[order][1:] != windows[order][:-1]) if len(order) else np.empty(0, bool)
        first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        later = ids[order] > ids[first]
        found = np.stack([ids[order][later], ids[first][later], passages[first][later].astype(np.int64)], 1)
        links = [np.frombuffer(x.as_buffer(), "<i8").reshape(-1, 3) for x in table["links"] if x.is_valid]
        found = np.unique(np.concatenate([found, *links]), axis=0)
        return pa.table({name: pa.array(np.ascontiguousarray(found[:, k])) for k, name in enumerate(("doc_id", "ref_id", "passage"))})

    sent = docs.where("doc_id IS NOT NULL").mapInArrow(
        send, "range int, windows binary, ids binary, passages binary, links binary")
    return materialize(sent.groupBy("range").applyInArrow(merge, "doc_id long, ref_id long, passage long"), "repeated_windows")


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document's words without those an earlier document already has.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller ``doc_id``; documents are judged as given, not by
    what is left of them.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one space (empty for a null text).
    Every input row gives one row; rows without an id keep all their words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    links = _first_seen(texts, window).distinct()
    wanted = links.groupBy("ref_id").agg(F.collect_set("passage").alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = []
            for ref, text, wanted in zip(batch["ref_id"].to_pylist(), batch["text"].to_pylist(), batch["wanted"].to_pylist(), strict=True):
                words = _WORD.findall(text or "")
                rows += [(ref, k, " ".join(words[k * PASSAGE_WORDS:(k + 1) * PASSAGE_WORDS + window - 1])) for k in wanted]
            refs, places, passages = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(refs, pa.int64()), pa.array(places, pa.int64()), pa.array(passages, pa.string())],
                                             ["ref_id", "passage", "words"])

    passages = texts.withColumnRenamed("doc_id", "ref_id").join(wanted, "ref_id").mapInArrow(
        cut, "ref_id long, passage long, words string")
    matched = materialize(links.join(passages, ["ref_id", "passage"]).select("doc_id", "words"), "reference_passages")
    by_doc = matched.groupBy("doc_id").agg(F.collect_set("words").alias("passages"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            counts, texts = [], []
            for text, passages in zip(batch["text"].to_pylist(), batch["passages"].to_pylist(), strict=True):
                words = _WORD.findall(text or "")
                kept = remove_matches(words, passages, window) if passages else words
                counts.append((len(words), len(words) - len(kept)))
                texts.append(" ".join(kept))
            sizes = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes[:, 0].copy()), pa.array(sizes[:, 1].copy()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(by_doc, "doc_id", "left").mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document the words it had, those removed, and the SHA-256 of what is left."""
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
