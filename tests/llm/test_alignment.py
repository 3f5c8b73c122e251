"""Token alignment against a plain version that tokenizes whole texts, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from newsgauge.llm import token_alignment

TEXTS = [
    "The cats' naïve plan wasn't  perfect.\nIt failed,\tquickly 😀 twice  ", " leading space", "plain words and plain words", None, "",
    " ", "<|endoftext|> and </s> and <0x41> are text", "a mark ▁ of its own", "x" * 3000 + " " + "=" * 700, "Müller  straße  42 1234567 日本語のテキスト",
    "亜亜亜" * 400, "one\n\n\ntwo \n three\x1cfour \x1c five", "plain words and plain words", "İstanbul ǅ ᾳ \U0001f468‍\U0001f469‍\U0001f467",
] + ["lorem ipsum dolor sit amet consectetur " * n + "end" for n in (1, 40)]


def tokenizers(folder):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b


def byte_of_character():
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def groups_of(text, a, b, decode):
    """A's and B's ids of every group, or none if the tokens do not spell the text."""
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(decode[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (bytes_a, bytes_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[i:to_a], ids_b[j:to_b]))
        i, j = to_a, to_b
    return groups


def test_alignment_equals_whole_text_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = tokenizers(folder)
    decode = byte_of_character()
    groups = [groups_of(t or "", a, b, decode) for t in TEXTS]
    links = [Counter((x, y) for own_a, own_b in g for x in own_a for y in own_b) for g in groups]
    held = Counter(pair for own in links for pair in own)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, block int, pair string")
    found = {r["doc_id"]: r for r in token_alignment.alignment_report(docs.repartition(3)).collect()}
    written = {r["doc_id"]: r["groups"] for r in token_alignment.aligned_groups(docs).collect()}
    for i, own in enumerate(groups):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        assert written[i] == text
        assert tuple(found[i]) == (
            i, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), links[i].total(),
            sum(n for pair, n in links[i].items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest() if own else ""), TEXTS[i]
    assert token_alignment.alignment_report(docs.limit(0)).count() == 0


def test_rows_with_equal_or_null_ids_each_count(spark):
    docs = spark.createDataFrame([(None, "same text"), (1, "same text"), (1, "same text"), (2, None)], "doc_id long, text string")
    found = token_alignment.alignment_report(docs).collect()
    assert sorted(r["count_sum"] for r in found) == [0] + [3 * r["n_links"] for r in found if r["n_links"]]
    assert len(found) == 4


@pytest.mark.parametrize("sizes", [(30, 200), (200, 30), (0, 5), (1, 1)])
def test_gallop_finds_the_first_end_that_is_not_smaller(sizes):
    rng = np.random.default_rng(3)
    wanted, ends = (np.cumsum(rng.integers(1, 9, n)) for n in sizes)
    start = np.zeros(len(wanted), np.int64)
    assert token_alignment.gallop(wanted, ends, start).tolist() == np.searchsorted(ends, wanted).tolist()
