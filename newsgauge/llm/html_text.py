"""Main text of web pages, with boilerplate found by a suffix array per host.

Markup settles part of a page: scripts, menus, adverts and the like go, and
what stands in an article element stays.  The rest is open, on pages with an
article too, and the pages of a host decide it: their word streams are
concatenated, suffixes are sorted by prefix doubling up to the length of a run,
and runs that several distinct pages share are boilerplate.  Only unique runs of
open text are kept.  The suffixes of a host with many pages are sorted in shards,
and equal runs of the sorted shards are counted together, so a run is
boilerplate there on the same terms.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import chunks, window_hashes, window_starts, word_hashes
from newsgauge.session import materialize

#: Words of a shared run; a power of two, as each doubling sorts suffixes by twice as many words.
RUN_WORDS = 8
RUN_PAGES = 3
BYTES_PER_SHARD = 16 << 20

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_DROPPED = frozenset("nav footer aside form menu dialog template noscript select button svg head object audio video canvas".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMED = frozenset("ad ads advert advertisement adverts sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
                   "header footer sidebar cookie cookies consent notice popup modal newsletter subscribe comment comments "
                   "disqus social share sharing related".split())
#: Words that only say where or how such a part stands.
_PLACES = frozenset("area bar block bottom box container content global group inner item items left link links list main outer page panel "
                    "primary right section site slot top unit widget wrap wrapper".split())
_MAIN = frozenset(("article", "main"))
_WORD_ENDS = re.compile(r"[_-]+|(?<=[a-z])(?=[A-Z])")


def _is_dropped(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether markup alone settles that an element is not main text.

    A name settles it only as a whole: ``site-header`` does, ``has-sidebar`` and
    ``entry-header`` do not.  What stays undecided is left to the comparison of pages.
    """
    if tag in _DROPPED or tag == "header" and not in_main:
        return True
    if tag in ("main", "html", "body") or "=" not in attributes:
        return False
    names = [{w.lower() for w in _WORD_ENDS.split(name) if w} for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    if tag == "article":
        return any("comment" in words for words in names)
    telling = _NAMED - {"header"} if in_main else _NAMED
    return any(words & telling and words <= telling | _PLACES for words in names)


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, and whether each stands in an article.

    Blocks outside the articles that are too short to hold a run are left out,
    unless there is more text outside: then the articles are teasers, and no
    block counts as one.  Tags left open end with the page.
    """
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    at, dropped, depth, mains = 0, "", 0, 0

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, mains > 0))
        parts.clear()

    while True:
        m = _TAG.search(page, at)
        if not dropped:
            parts.append(html.unescape(page[at:m.start() if m else len(page)]))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif dropped:
            if tag == dropped and not m[3].endswith("/"):
                depth += -1 if closing else 1
                dropped = dropped if depth else ""
        elif tag == "br":
            parts.append(" ")
        elif not closing and tag not in _VOID and _is_dropped(tag, m[3], mains > 0):
            if tag not in _INLINE:
                close()
            dropped, depth = tag, 1
        elif tag not in _INLINE and tag not in _RAW:
            close()
            if tag in _MAIN:
                mains = max(0, mains + (-1 if closing else 1))
    close()
    if 2 * sum(len(text) for text, inside in blocks if inside) >= sum(len(text) for text, _ in blocks):
        return [(text, inside) for text, inside in blocks if inside or text.count(" ") >= RUN_WORDS - 1]
    return [(text, False) for text, _ in blocks]


def sorted_runs(hashes: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of a word stream at the given starts, as far as runs reach.

    Returns the order of the starts, the number of the run at each place of that
    order, and how many distinct pages have each run; ``owner`` is the page of each start.
    """
    # rank[i] orders the suffixes at word i by their first `width` words; equal starts have equal ranks.
    rank, width = np.unique(hashes, return_inverse=True)[1], 1
    while width < RUN_WORDS:
        ahead = np.append(rank[width:], np.zeros(min(width, len(rank)), rank.dtype))
        rank, width = np.unique(rank * np.int64(len(rank) + 1) + ahead, return_inverse=True)[1], 2 * width
    rank = rank[starts]
    order = np.lexsort((owner, rank))
    first = np.diff(rank[order], prepend=-1) != 0
    run = np.cumsum(first) - 1
    return order, run, np.bincount(run, weights=first | (np.diff(owner[order], prepend=-1) != 0)).astype(np.int64)


def shared_words(blocks: pa.Array, pages: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the blocks lie in a shared run, and each block's word bounds.

    A run is shared if RUN_PAGES distinct pages have it here, or if its key is
    among the ``known`` ones.  ``pages`` numbers the page of each block.
    """
    if not len(blocks):
        return np.zeros(0, bool), np.zeros(1, np.int64)
    hashes, bounds = word_hashes(blocks)
    starts, block = window_starts(bounds, RUN_WORDS)
    order, run, n_pages = sorted_runs(hashes, starts, pages[block])
    shared = starts[order[n_pages[run] >= RUN_PAGES]]
    if len(known):
        shared = np.union1d(shared, starts[np.isin(_run_keys(hashes, starts), known)])
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, shared, 1)
    np.add.at(covered, shared + RUN_WORDS, -1)
    return np.cumsum(covered)[:-1] > 0, bounds


def _run_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each run by which it is found in other shards."""
    return window_hashes(hashes, RUN_WORDS)[starts].view(np.int64)


def _pages_of(blocks: pa.Array) -> np.ndarray:
    """The row of each block in a column of block lists."""
    return np.repeat(np.arange(len(blocks)), np.asarray(pc.list_value_length(blocks)))


def _shared_runs(parsed: DataFrame) -> DataFrame:
    """The runs (host, shard, run) in open text that RUN_PAGES distinct pages of the host share, whatever their shards."""
    def count(table: pa.Table) -> pa.Table:
        blocks = table["blocks"].combine_chunks()
        hashes, bounds = word_hashes(blocks.flatten())
        starts, block = window_starts(bounds, RUN_WORDS)
        order, run, n_pages = sorted_runs(hashes, starts, _pages_of(blocks)[block])
        keys = _run_keys(hashes, starts[order[np.searchsorted(run, np.arange(len(n_pages)))]])
        return pa.table({"host": pa.repeat(table["host"][0], len(keys)), "run": keys, "n": n_pages})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_open = batch["open"].flatten()
            if pc.any(is_open).as_py():
                hashes, bounds = word_hashes(batch["blocks"].flatten().filter(is_open))
                starts, block = window_starts(bounds, RUN_WORDS)
                page = pa.array(_pages_of(batch["blocks"])[np.asarray(is_open)][block])
                found = pa.table({"host": batch["host"].take(page), "shard": batch["shard"].take(page), "run": _run_keys(hashes, starts)})
                yield from found.group_by(["host", "shard", "run"]).aggregate([]).to_batches()

    same = F.xxhash64(F.array_join("blocks", "\n\n"))
    texts = parsed.where("size(blocks) > 0").groupBy("host", "shards", same.alias("same")).agg(F.any_value("blocks").alias("blocks"))
    counted = (texts.select("host", F.expr("pmod(same, shards)").alias("shard"), "blocks").groupBy("host", "shard")
               .applyInArrow(count, "host string, run long, n long").groupBy("host", "run").agg(F.sum("n").alias("pages")).where(F.col("pages") >= RUN_PAGES))
    held = parsed.select("host", "shard", "blocks", "open").mapInArrow(find, "host string, shard long, run long").distinct()
    return held.join(counted, ["host", "run"], "left_semi").select("host", "shard", "run")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Character references are
    decoded, white space in a block becomes one space, and blocks are joined by
    an empty line.  A null or empty page has an empty text.  Pages with equal
    text count as one page when runs are compared, so a repeated page stays.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            blocks = [page_blocks(page or "") for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in placed), pa.array([[t for t, _ in b] for b in blocks], pa.list_(pa.string())),
                 pa.array([[not inside for _, inside in b] for b in blocks], pa.list_(pa.bool_()))], [*placed, "blocks", "open"])

    def join(table: pa.Table, runs: pa.Table) -> pa.Table:
        blocks = table["blocks"].combine_chunks()
        page, flat = _pages_of(blocks), blocks.flatten()
        texts = ["\n\n".join(b) for b in blocks.to_pylist()]
        same = np.unique(np.array([hash(t) for t in texts], np.int64), return_inverse=True)[1]
        covered, bounds = shared_words(flat, same[page], runs["run"].to_numpy())
        is_open = np.asarray(table["open"].combine_chunks().flatten())
        # Only open blocks lose the runs they share.
        cut = {b: covered[bounds[b]:bounds[b + 1]] for b in np.flatnonzero(is_open)}
        first = np.searchsorted(page, np.arange(len(table) + 1))
        for i in np.unique(page[[b for b, drop in cut.items() if drop.any()]]) if cut else ():
            kept = [flat[b].as_py() if b not in cut else " ".join(w for w, d in zip(flat[b].as_py().split(" "), cut[b], strict=True) if not d)
                    for b in range(first[i], first[i + 1])]
            texts[i] = "\n\n".join(filter(None, kept))
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string())})

    placed = ["page_id", "url", "host", "shards", "shard"]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # Hosts with much text are compared in shards of bounded size.
    size = F.ceil(F.sum(F.octet_length("html")) / BYTES_PER_SHARD)
    large = materialize(rows.groupBy("host").agg(size.alias("shards")).where("shards > 1"), "large_hosts")
    parse_all = lambda some: some.withColumn("shard", F.expr("pmod(xxhash64(page_id), shards)")).select(*placed, "html").mapInArrow(
        parse, "page_id long, url string, host string, shards long, shard long, blocks array<string>, open array<boolean>")
    # Runs need counting over shards only where some text is open.
    undecided = materialize(parse_all(rows.join(large, "host")).where("exists(open, o -> o)").select("host").distinct(), "open_hosts")
    runs = materialize(_shared_runs(parse_all(rows.join(large.join(undecided, "host"), "host"))), "shared_runs")
    parsed = parse_all(rows.join(large, "host", "left").withColumn("shards", F.coalesce("shards", F.lit(1).cast("long"))))
    texts = (parsed.select("page_id", "url", "host", "shard", "blocks", "open").groupBy("host", "shard")
             .cogroup(runs.groupBy("host", "shard")).applyInArrow(join, "page_id long, url string, text string"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
