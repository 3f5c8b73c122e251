"""Each text operator against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.llm import (decontamination, html_text, language_model, near_duplicates, packing, quality_rules, secrets,
                           substring_dedup, token_index, url_filter)
from newsgauge.llm.tokens import WordIds, text_ids, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, node string, spans int, keys int"  # three names that operators use inside


def words(text):
    return WORD.findall(text or "")


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def made_up_texts():
    """Random prose with exact and near copies, a shared passage, odd white space, a null and a very long text."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "ka lo mi ne pu RA ß é".split() for b in "ta so ri nu be.".split()]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = prose(120), prose(30)
    near = base.split(" ")
    near[60] = "changed"
    texts = [base, prose(80), base, " ".join(near), base.upper(), None, "", " \t\n ", "one", "One", "two words", prose(40) + " " + passage,
             passage + "\n" + prose(35), "x\x0by\x1cz w", "same line\nsame line\n\nother " * 20, prose(9000), prose(60) + " 😀 " + passage]
    return texts + [prose(rng.randrange(5, 90)) for _ in range(20)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "n", 1, 2) for i, t in texts.items()], DOC).repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_repeated_passages_go_from_later_documents(texts, docs, no_docs):
    found = {r["doc_id"]: r for r in substring_dedup.removal_report(docs).collect()}
    seen = set()
    for i, text in texts.items():
        own = words(text)
        windows = [tuple(own[k:k + 13]) for k in range(len(own) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert tuple(found[i]) == (i, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert substring_dedup.removal_report(no_docs).count() == 0


def test_automaton_matches_equal_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        passages = [[rng.choice("abc") for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        automaton = substring_dedup.SuffixAutomaton()
        for p in passages:
            automaton.add(p)
        text = [rng.choice("abcd") for _ in range(30)]
        subs = {tuple(p[i:j]) for p in passages for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
        best = [max((n for n in range(1, e + 1) if tuple(text[e - n:e]) in subs), default=0) for e in range(1, 31)]
        assert list(automaton.matches(text)) == best


def test_base_scores_are_exact_and_the_model_learns(texts, docs, no_docs):
    tokens = {i: [*words(lowered(t)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    n = counts.total()
    pairs = Counter(p for i, own in tokens.items() if not held[i] for p in zip([None, *own], own))
    weight = sum(c for c in pairs.values() if c > 1) / n
    steps = [0, *language_model.STEPS.tolist()]
    low = lambda c: max(s for s in steps if s <= c)
    high = lambda c: min(s for s in steps if s > c) - 1

    def mixed(before, word):
        single = (low(counts[word]) + 0.1) / (n + 0.1 * (len(counts) + 1))
        if not counts[before]:
            return single
        return weight * min(1, low(pairs[before, word]) / high(counts[before])) + (1 - weight) * single

    rows = language_model.score_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(base)
        # The filter reads one count in hundreds a step too high, which is a factor of two at most.
        assert r["score"] == pytest.approx(sum(math.log10(mixed(*p)) for p in zip([None, *own], own)), abs=0.3 * (1 + len(own) / 300))
    assert language_model.score_documents(no_docs).count() == 0


def test_pairs_seen_once_count(spark):
    held = [i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    learned = [i for i in range(100) if zlib.crc32(str(i).encode()) % 10][:2]
    rows = [(learned[0], "red green blue white black"), (learned[1], "so it goes " * 9), (held[0], "red green blue white"), (held[1], "green red white blue")]
    found = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[held[0]]["base_score"] == pytest.approx(found[held[1]]["base_score"])
    assert found[held[0]]["score"] > found[held[1]]["score"] + 2


def test_filter_has_few_false_hits_at_any_size():
    numbers = np.random.default_rng(4).integers(0, 1 << 63, 500_000).astype(np.uint64)
    for n in (10, 10_000, 400_000):
        counts = np.arange(n) % 50 + 1
        model = language_model.FrequencyFilter(numbers[:n], counts)
        wanted = np.searchsorted(language_model.STEPS, counts, "right")
        steps = model.steps(numbers[:n])
        assert (steps >= wanted).all() and (steps > wanted).mean() < 0.003
        assert (model.steps(numbers[400_000:]) > 0).mean() < 0.003


def test_plan_equals_piece_by_piece_best_fit():
    rng = random.Random(3)
    for _ in range(80):
        capacity = rng.randrange(4, 50)
        lengths = sorted((rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 120))), reverse=True)
        rooms = []
        for length in lengths:
            fit = min((r for r in rooms if r >= length), default=None)
            if fit is None:
                fit = capacity
            else:
                rooms.remove(fit)
            rooms.append(fit - length)
        plan = packing.plan_best_fit(Counter(lengths), capacity)
        used = Counter()
        for length, n in Counter(lengths).items():
            for k in range(n):
                _, first, sequence, each, _ = [e for e in plan if e[0] == length and e[1] <= k][-1]
                used[sequence + (k - first) // each] += length
        assert sorted(capacity - u for u in used.values()) == sorted(rooms)


def test_packed_sequences_have_no_gaps_and_tokens_round_trip(spark, texts, docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    crc = lambda own: zlib.crc32(np.array(own, "<u4").tobytes())
    places = {}
    for r in packing.pack_documents(docs, vocabulary_path(), capacity=256).collect():
        own = [*ids[r["doc_id"]], 0][r["start"]:r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and r["length"] == len(own) and r["ids_crc32"] == crc(own)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        ends = [a + n for a, n in sorted(own)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(own)] and ends[-1] <= 256
    start = 0
    token_index.write_token_index(docs, vocabulary_path(), shard_tokens=500, folder=str(tmp_path / "index"))
    shards = spark.read.parquet(str(tmp_path / "index"))
    wanted = Counter(t for own in ids.values() for t in own).most_common(1)[0]
    assert sum(token_index.matrix_of(r).rank(wanted[0]) for r in shards.collect()) == wanted[1]
    for r in token_index.read_token_index(shards).orderBy("doc_id").collect():
        own = [*ids[r["doc_id"]], 1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), crc(own))
        start += len(own)
    assert packing.pack_documents(no_docs, vocabulary_path()).count() == 0
    assert token_index.read_token_index(token_index.write_token_index(no_docs, vocabulary_path())).count() == 0


def test_words_are_merged_piece_by_piece_and_give_the_ids_of_the_whole_text(monkeypatch):
    from tokenizers import Tokenizer

    known = WordIds(vocabulary_path())
    monkeypatch.setattr("newsgauge.llm.tokens.word_ids", lambda path: known)
    # Addresses, numbers and special tokens made up for the test.
    texts = ["Tea tea, TEA. (tea) tea2", None, "", "don't DON'T ''s 'Twas", "<|endoftext|> <|ENDOFTEXT|> a<b", "me@mail.example 555-0199",
             "Été été. stra\u00dfe e\u0301 \u4e2d\u6587 a\tb\x1fc", "tail", "\n end\n"]
    text_ids(pa.array(texts[:1]), vocabulary_path(), 1)
    assert set(known) == {"", "tea", ",", ".", "(", ")", "2"}
    whole = Tokenizer.from_file(vocabulary_path())
    ids, bounds = text_ids(pa.array(["cut off", *texts])[1:], vocabulary_path(), 1)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        [*whole.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


@pytest.mark.parametrize("small", [True, False])
def test_wavelet_matrix_answers_like_a_list(small):
    ids = np.random.default_rng(1).integers(0, 40, 700 if small else 5 * 8 * token_index.BLOCK_BYTES).astype(np.uint32)
    matrix = token_index.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and matrix.rank(99) == 0
    for at in [*range(0, len(ids), 31), len(ids) - 1]:
        token = int(ids[at])
        assert matrix.access(at) == token and matrix.select(token, matrix.rank(token, at)) == at


def test_secrets_are_found_and_masked(spark, no_docs):
    # Credentials made up for the test.
    rows = [(1, "a PASSWORD = 'hunter2hunter2' b"), (2, "token: short secret=abcdefgh1"), (3, "AKIAABCDEFGHIJKL0 " + "0af" * 12), (4, None), (5, "é apı_key=xxxxxxxxxx"),
            (6, "ghp_" + "a1" * 20), (7, "see https://me:" + "Zz" * 300 + "@host/x"), (8, "https://" + "Zz" * 300 + ":none@host/x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = {r["doc_id"]: r["spans"] for r in secrets.secret_report(docs).collect()}
    assert report == {1: "assign:2:28", 2: "assign:13:29", 3: "access:0:17,hex:18:54", 4: "", 5: "", 6: "git_host:0:44,hex:4:44",
                      7: "url_login:4:616", 8: "url_login:0:614"}
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert masked[1] == "a [secret]' b" and masked[4] is None and masked[5] == rows[4][1]
    assert secrets.secret_report(no_docs).count() == 0


def test_test_items_are_found_in_long_documents(spark, texts, docs, no_docs):
    item = " ".join(words(texts[18])[4000:4030])
    benchmark = spark.createDataFrame([(7, item.upper()), (7, item), (8, "few words only"), (9, None), (10, "none of these words is in any text")],
                                      "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(18, 7, 1.0)]
    assert docs.count() - decontamination.drop_leaks(docs, benchmark).count() == 1
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("crowded", [False, True])
def test_near_duplicates_equal_brute_force(texts, docs, no_docs, crowded, monkeypatch):
    if crowded:  # all texts in one posting of many blocks, and no other posting in which they could meet
        sign = near_duplicates.signatures
        monkeypatch.setattr(near_duplicates, "signatures", lambda docs: sign(docs).withColumn("keys", F.expr("transform(slice(keys, 1, 1), k -> 1L)")))
        monkeypatch.setattr(near_duplicates, "SMALL_POSTING", 1)
        monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    sets = {}
    for i, text in texts.items():
        own = words(lowered(text))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in (b for b in texts if b > a and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_duplicates.keep_first_copies(docs).count() == len(set(group.values()))
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_urls_follow_the_longest_rule_and_mined_tokens(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/fr/1", "https://X.example.COM/de/?q", "http://b.org/fr/", "http://b.org/fr?x=/", None,
            "no scheme", "http://notexample.com/de/1", "http://pills.example.com/9"] + ["http://pills.example.com/en/1"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 9), 0) for i in range(len(urls))], "doc_id long, quality int, toxic int")
    # No fixed rule covers the last two; nearly all labelled .com pages are bad, so the mined rules block them.
    found = [tuple(r)[1:] for r in url_filter.judge_urls(pages, labels).orderBy("page_id").collect()]
    assert found[:9] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/fr/1", "net/", "block"),
        ("x.example.com", "/de/", "example.com/de/", "block"), ("b.org", "/fr/", "org/fr/", "allow"), ("b.org", "/fr", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.com", "/de/1", None, "block"), ("pills.example.com", "/9", None, "block")]


@pytest.mark.parametrize("long_text", [1 << 15, 100])
def test_quality_counts_and_certified_cutoffs(spark, texts, docs, long_text, monkeypatch):
    monkeypatch.setattr(quality_rules, "LONG_TEXT", long_text)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for r in quality_rules.quality_verdicts(docs, none).collect():
        text = texts[r["doc_id"]] or ""
        own = words(text)
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        many = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
        assert tuple(r)[1:] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed, not failed)
    # Junk made up for the test: symbols after every word.
    rows = [(i, " ".join(f"w{i}x{k}{'##' if i % 10 == 0 else ''}" for k in range(60)), "en") for i in range(2500)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2500)], "doc_id long, quality int")
    verdicts = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert {r["doc_id"] for r in verdicts.where("kept").collect()} == {i for i in range(2500) if i % 10}


def test_all_cutoffs_together_keep_to_the_allowed_share(spark):
    # Made-up scores: each catches junk and is high on its own 0.45 % of the good documents, of two languages.
    scores = quality_rules.SCORES
    rows = []
    for stratum in ("en", "de"):
        for i in range(20_000):
            high = {s for k, s in enumerate(scores) if i % 1000 in range(5 * k, 5 * k + 5) and i % 10_000 < 9000}
            rows.append((len(rows), stratum, False, *(0.9 if i % 2 and i > 19_000 or s in high else 0.0 for s in scores), int(not (i % 2 and i > 19_000))))
    names = ["doc_id", "stratum", "base_failed", *scores, "quality"]
    table = spark.createDataFrame(rows, names)
    cutoffs = {(r["stratum"], r["score"]): r["cutoff"] for r in quality_rules.certified_cutoffs(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    for stratum in ("en", "de"):
        good = [dict(zip(names, r, strict=True)) for r in rows if r[1] == stratum and r[-1]]
        lost = sum(any(r[s] > cutoffs.get((stratum, s), 9) for s in scores) for r in good)
        assert lost <= 0.01 * len(good)


def test_strata_are_counted_once(spark):
    # 2,600 good documents prove a cutoff for one score of two strata, not if the strata were counted per cutoff.
    rows = [(i, s, False, 0.9 * (i % 27 == 26), 0.0, 0.0, 0.0) for s in ("en", "de") for i in range(2700)]
    rows = [(k, *r[1:], int(r[0] % 27 < 26)) for k, r in enumerate(rows)]
    table = spark.createDataFrame(rows, ["doc_id", "stratum", "base_failed", *quality_rules.SCORES, "quality"])
    found = quality_rules.certified_cutoffs(table.drop("quality"), table.select("doc_id", "quality"))
    assert {(r["stratum"], r["score"]) for r in found.collect()} == {("en", "symbol_share"), ("de", "symbol_share")}


def test_filters_keep_columns_that_clash_and_take_empty_tables(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for table in (docs, no_docs):
        odd = table.withColumns({"Kept_id": F.lit(1), "leak_id": F.lit(2)})
        for kept in (quality_rules.keep_good(odd, labels), near_duplicates.keep_first_copies(odd), decontamination.drop_leaks(odd, benchmark)):
            assert kept.columns == odd.columns and (kept.count() > 0) == (table is docs)
    no_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(no_pages).count() == url_filter.judge_urls(no_pages, labels).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<div class="site has-sidebar"><p>whole page</p></div>', "whole page"),
    ('<article><div class="entry-header"><h1>Title</h1></div><p class="ad-hoc">made for it</p></article>', "Title\n\nmade for it"),
    ("<article><a>teaser</a></article><p>a text that is much longer than the teaser before it</p>", "teaser\n\na text that is much longer than the teaser before it"),
    ('<div class="site-header">x</div><div id="cookieBanner">y</div><main>text<div class="comments-area">z</div></main>', "text")])
def test_names_settle_only_what_they_name_as_a_whole(page, text):
    assert "\n\n".join(t for t, _ in html_text.page_blocks(page)) == text


@pytest.mark.parametrize("bytes_per_shard", [1 << 24, 1])
def test_main_text_of_pages(spark, bytes_per_shard, monkeypatch):
    monkeypatch.setattr(html_text, "BYTES_PER_SHARD", bytes_per_shard)
    notice = "<div>" + "please accept all of our cookies before you read on" + "</div>"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    pages = [(i, "http://h/a", f"<body>{notice}<p>{own(i)}</p>") for i in range(4)] + [
        (8, None, None), (9, "http://h/b", "<nav>menu</nav><article><h1>T &amp; é</h1><p>a <b>b</b><br>c<script>x='</p>'</script><div class='ad'>buy</div></article><footer>f")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: own(i) for i in range(4)}, 8: "", 9: "T & é\n\na b c"}


@pytest.mark.parametrize("bytes_per_shard", [1 << 24, 1])
def test_pages_of_a_host_decide_the_text_beside_an_article(spark, bytes_per_shard, monkeypatch):
    monkeypatch.setattr(html_text, "BYTES_PER_SHARD", bytes_per_shard)
    notice = "please accept all of our cookies before you read on"
    own = lambda i, kind: " ".join(f"{kind}{i}x{k}" for k in range(12 if kind == "lead" else 40))
    pages = [(i, "http://h/a", f"<div>{notice}</div><p>{own(i, 'lead')}</p><div>Log in</div><article><p>{own(i, 'text')}</p><p>{notice}</p></article>")
             for i in range(4)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{own(i, 'lead')}\n\n{own(i, 'text')}\n\n{notice}" for i in range(4)}


def test_pipeline_operators_accept_the_given_tables(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf0001, "labels.parquet"))
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
