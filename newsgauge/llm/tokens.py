"""Token ids of whole texts with a vocabulary file of the tokenizers library.

The vocabulary must treat white space as a word boundary that yields no ids, and
split lower-cased words as ``word_bpe_49k.json`` does: into runs of letters, single
digits, English contractions and runs of marks, each merged from its bytes.  A
text's ids are then those of its words' pieces in order.  Each distinct piece is
merged once per worker and looked up from then on, which is many times faster than
tokenizing every text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"
_KEPT_WORDS = 800_000
# Printable ASCII and Latin letters, which any normal form leaves as they are.  Without "<" a word holds no special token.
_PLAIN_WORD = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+").fullmatch
# How the vocabulary splits a lower-cased plain word.
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall

# What each byte of a text is.  A word with an odd one is looked up whole, as it may have contractions, special tokens or letters
# beyond ASCII; all others are cut into pieces here.
_SPACE, _LETTER, _DIGIT, _MARK, _ODD = range(5)
_KINDS = np.full(256, _ODD, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[[ord("'"), ord("<")]] = _ODD
_KINDS[[ord(" "), ord("\n")]] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class WordIds(dict):
    """The ids of a word as little-endian unsigned 32-bit integers.

    Pieces are kept from their first use on.  Words of several pieces, such as
    numbers, addresses or a word with its full stop, are put together each time:
    most are rare and would drive the pieces out.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the merges spell letters beyond ASCII: one symbol per byte.
        self._spelled = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            found = [token.id for token in self._merge(word)]
        elif _PLAIN_WORD(word):
            pieces = _PIECES(word.lower())
            if pieces != [word]:
                return b"".join([self[piece] for piece in pieces])
            found = [token.id for token in self._merge(word if word.isascii() else word.translate(self._spelled))]
        else:
            found = self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(self) >= _KEPT_WORDS:
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids


@functools.cache
def word_ids(path: str) -> WordIds:
    """This worker's ids for one vocabulary file."""
    return WordIds(path)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every pair, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def text_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, lower-cased unless odd, and where each text's end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    kinds = _KINDS[data]
    inside = kinds != _SPACE
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets - offsets[0]] = True
    words = begins[:-1].copy()
    words[1:] |= ~inside[:-1]
    words = np.flatnonzero(words)
    odd = np.repeat(np.logical_or.reduceat(kinds == _ODD, words), np.diff(words, append=len(data))) & inside
    kinds[odd] = _ODD
    begins = begins[:-1] | (kinds == _DIGIT)
    begins[1:] |= kinds[1:] != kinds[:-1]
    begins &= inside
    ends = np.searchsorted(np.flatnonzero(begins), offsets[1:] - offsets[0])
    letters = np.where(odd, data, _LOWER[data])[inside]
    cuts = np.append(np.flatnonzero(begins[inside]), len(letters))
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(letters)]), ends


def text_ids(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole texts in a row, each closed by ``end_id``, and where each text's begin.

    A null text has the end id alone.  Each distinct piece is looked up once.
    """
    pieces, ends = text_pieces(texts)
    numbered, known = pieces.dictionary_encode(), word_ids(path)
    found = list(map(known.__getitem__, numbered.dictionary.to_numpy(zero_copy_only=False).tolist()))
    found.append(np.array([end_id], "<u4").tobytes())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID_BYTES
    order = np.insert(np.asarray(numbered.indices, np.int64), ends, len(found) - 1)
    ids = np.frombuffer(b"".join(found), "<u4")[ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
    return ids, np.concatenate(([0], np.cumsum(sizes[order])[ends + np.arange(len(ends))])).astype(np.int64)
