"""Relevance scoring on small articles built here, against a plain-Python
scorer that tokenizes each keyword entry's whole joined text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsgauge.functions.scoring import DEFAULT_TARGETS
from newsgauge.functions.text import ENGLISH_STOP_WORDS
from newsgauge.operators import relevance as rel

SCHEMA = ("_id string, abstract string, lead_paragraph string, headline map<string,string>, "
          "keywords array<struct<name:string,value:string,rank:int,major:string>>, pub_date timestamp")


def article(i, abstract, lead, head, kws):
    keywords = None if kws is None else [("subject", k, n, "N") for n, k in enumerate(kws)]
    return (i, abstract, lead, None if head is None else {"main": head}, keywords, None)


def py_tokens(text):
    low = text.lower()
    stripped = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", low)
    if stripped == "" and low != "":
        return []
    toks = re.split(r"[ \t\n\x0b\f\r]", stripped)
    return [t for t in toks if t.lower() not in ENGLISH_STOP_WORDS]


def py_score(abstract, lead, head, kws, targets=DEFAULT_TARGETS):
    if not kws:
        return None
    hits = 0
    for k in kws:
        parts = [p for p in (abstract, lead, head, k) if p is not None]
        toks = set(py_tokens(" ".join(parts)))
        hits += sum(1 for t in targets if t in toks)
    d = len(kws) * len(targets)
    return ((200 * hits + d) // (2 * d)) / 100


# Edge cases (made-up articles): expected scores with the default words.
CASES = [
    ("e1", "Russia attacks Ukraine", "The war began", "Putin speaks", ["NATO", "Baseball"], 0.9),
    ("e2", "Russia's war, again", "Talks in Ukraine.", "Update", ["Putin, Vladimir V"], 0.0),
    ("e3", "war war WAR", "x", "y", ["War Crimes"], 0.2),
    ("e4", "Russia", "x", "y", [], None),
    ("e5", "Russia", "x", "y", None, None),
    ("e6", "Russia", None, "y", ["NATO"], 0.4),
    ("e7", "", "", "", ["Baseball"], 0.0),
    ("e8", "war", "x", "y", ["NATO"] + ["Baseball"] * 7, 0.23),
    ("e9", "x", "x", "y", ["Russia", "Ukraine", "Baseball"], 0.13),
    ("e10", "x", "x", "y", ["Russia", "Russia", "Baseball"], 0.13),
    ("e11", "war", "x", "y", ["NATO", None], 0.3),
]


def test_edge_case_scores(spark):
    df = spark.createDataFrame([article(c[0], c[1], c[2], c[3], c[4]) for c in CASES], SCHEMA)
    got = {r["_id"]: r["relativity"] for r in rel.relevance_groups(df).collect()}
    want = {c[0]: c[5] for c in CASES if c[5] is not None}
    assert got == want
    for c in CASES:
        assert py_score(c[1], c[2], c[3], c[4]) == c[5]


def test_keywords_keep_values_and_count_nulls(spark):
    df = spark.createDataFrame([article("e11", "war", "x", "y", ["NATO", None])], SCHEMA)
    row = rel.keyword_collect(df).first()
    assert row["keywords"] == ["NATO"] and row["n_entries"] == 2


def test_repeats_merge_and_array_form_keeps_them(spark):
    a = article("r", "Russia", "lead", "h", ["NATO"])
    df = spark.createDataFrame([a, a], SCHEMA)
    grouped = rel.relevance_groups(df).collect()
    assert len(grouped) == 1 and grouped[0]["keywords"] == ["NATO", "NATO"]
    assert grouped[0]["relativity"] == 0.4
    assert rel.relevance_rows(df).count() == 2


def test_threshold_is_inclusive_on_rounded_score(spark):
    # 79 hits over 40 entries and 5 words is 0.395 unrounded: it rounds to 0.4 and passes 0.4.
    kws = ["russia putin nato war ukraine"] * 15 + ["russia"] * 4 + ["x"] * 21
    df = spark.createDataFrame([article("t", "x", "x", "y", kws)], SCHEMA)
    r = rel.score_rounding(df).first()
    assert (r["hits"], r["n"], r["relativity"]) == (79, 40, 0.4)
    assert rel.threshold_filter(rel.relevance_groups(df, threshold=None), 0.4).count() == 1
    assert rel.threshold_filter(rel.relevance_groups(df, threshold=None), 0.41).count() == 0


def test_exact_rounding_of_ties(spark):
    # 9 hits over 8 entries and 5 words is 0.225, a tie that rounds up.
    kws = ["nato"] + ["baseball"] * 7
    df = spark.createDataFrame([article("t", "war", "x", "y", kws)], SCHEMA)
    r = rel.score_rounding(df).first()
    assert (r["hits"], r["n"], r["relativity"]) == (9, 8, 0.23)


_words = st.sampled_from(["war", "War", "nato", "", " ", "  ", "\t", "the", "russia's", "x", "ukraine\n", "putin"])
_text = st.lists(_words, max_size=6).map(lambda ws: "".join(w if i % 2 else w + " " for i, w in enumerate(ws)))
_opt = st.one_of(st.none(), _text)
_targets = st.lists(st.sampled_from(["war", "nato", "", "the", "War", "x", "north atlantic", "putin"]),
                    min_size=1, max_size=5)


@settings(max_examples=40, deadline=None)
@given(rows=st.lists(st.tuples(_opt, _opt, _opt, st.lists(_opt, min_size=1, max_size=4)), min_size=1, max_size=6),
       targets=_targets)
def test_split_scoring_equals_whole_text_scoring(spark, rows, targets):
    """Tokenizing body and keywords apart gives the whole-text tokens' hits,
    the empty word and stop-list targets included."""
    df = spark.createDataFrame([article(str(i), *r) for i, r in enumerate(rows)], SCHEMA)
    got = {r["_id"]: r["relativity"] for r in rel.relevance_rows(df, targets, None).collect()}
    want = {str(i): py_score(*r, targets=targets) for i, r in enumerate(rows)}
    assert got == want


def test_multi_list_scoring_matches_single_list(spark):
    from newsgauge.operators.terms import normalized_lists
    rows = [article(c[0], c[1], c[2], c[3], c[4]) for c in CASES] + [article("z", "", " a", None, ["", None, " b"])]
    df = spark.createDataFrame(rows, SCHEMA)
    lists = spark.createDataFrame(
        [(1, "a", ["Russia", "war", "war"], 0.0), (2, "b", ["the", "", "nato"], None), (3, "c", [], 0.0),
         (4, "d", None, 0.1), (5, "e", ["putin", "ukraine"], 0.5)],
        "list_id bigint, name string, terms array<string>, threshold double")
    norm = normalized_lists(lists)
    valid = norm.where("valid").select("list_id", "terms", "n_terms", "threshold")
    groups = rel.with_token_columns(rel.keyword_groups(df))
    got = sorted((r["list_id"], r["_id"], r["relativity"])
                 for r in rel.relevance_for_lists(groups, F.broadcast(valid), rel.GROUP_KEYS).collect())
    want = []
    for lst in valid.collect():
        for r in rel.relevance_groups(df, lst["terms"], lst["threshold"]).collect():
            want.append((lst["list_id"], r["_id"], r["relativity"]))
    assert got == sorted(want)
    n = {r["list_id"]: (r["terms"], r["valid"], r["threshold"]) for r in norm.collect()}
    assert n[1] == (["russia", "war"], True, 0.0) and n[2][2] == 0.0
    assert n[3] == (None, False, 0.0) and n[4] == (None, False, 0.1)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(_opt, _opt, _opt, st.lists(_opt, min_size=1, max_size=4)), min_size=1, max_size=5),
       targets=_targets)
def test_keyword_scores_equal_whole_text_scoring(spark, rows, targets):
    df = spark.createDataFrame([article(str(i), *r) for i, r in enumerate(rows)], SCHEMA)
    got = {(r["_id"], r["pos"]): r["hits"] for r in rel.keyword_scores(df, targets).collect()}
    want = {}
    for i, (a, lead, head, kws) in enumerate(rows):
        for pos, k in enumerate(kws):
            parts = [p for p in (a, lead, head, k) if p is not None]
            toks = set(py_tokens(" ".join(parts)))
            want[(str(i), pos)] = sum(1 for t in targets if t in toks)
    assert got == want


def test_pattern_scoring_with_whitespace_equals_flagship(spark):
    import os

    from compare import spark_rows
    from conftest import data_root
    from newsgauge.plans import relevance_jobs
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root(), folder)
        a = relevance_jobs.regex_topic_relevance(spark, tables, pattern=r"\s+")
        b = relevance_jobs.topic_relevance(spark, tables)
        cols = ["_id", "abstract", "lead_paragraph", "head_main", "pub_date", "timestamp", "relativity"]
        assert spark_rows(a, cols) == spark_rows(b, cols)


def test_patterns_that_split_at_every_space():
    from newsgauge.functions.scoring import splits_at_spaces
    assert all(map(splits_at_spaces, [r"\s+", r"\s", r"\W+", " ", " +", r"[\s,]+", "[^a-z]+"]))
    assert not any(map(splits_at_spaces, [r"\d+", ",", r"\s*,\s*", r"\s{2}", "  ", r" (?=x)", "", "[a-z&&[^b]]+", r"\S+"]))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(_opt, _opt, _opt, st.lists(_opt, min_size=1, max_size=3)), min_size=1, max_size=4),
       pattern=st.sampled_from([r"\s+", r"\W+", r"\s*,\s*|\W", "a"]))
def test_pattern_hits_equal_whole_text_scoring(spark, rows, pattern):
    import re

    from newsgauge.functions.scoring import with_pattern_hits
    targets = ["war", "a", "nato", "the", "", "war"]
    df = spark.createDataFrame([article(str(i), *r) for i, r in enumerate(rows)], SCHEMA)
    got = {r["_id"]: r["hits"] for r in rel.scored_rows(df, lambda d: with_pattern_hits(d, targets, pattern)).collect()}
    whole = lambda parts: set(re.split(pattern, " ".join(p for p in parts if p is not None).lower(), flags=re.ASCII)) - {""}
    assert got == {str(i): sum(t in whole((a, lead, head, k)) for k in kws for t in targets if t not in ("the", "a"))
                   for i, (a, lead, head, kws) in enumerate(rows)}
