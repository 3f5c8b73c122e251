"""Near-duplicate groups by an inverted join on MinHash signature coordinates.

Documents with equal shingle sets are one node from the start.  Every node is
posted under values of its signature coordinates, three coordinates to a key,
so that a passage many documents share does not gather them all in one
posting.

First every member of a posting is paired with the posting's centre, which
joins most of a large group of copies at one candidate per copy and posting.
Then the members whose groups still differ are compared with each other, in
blocks of bounded size that are filtered by sketches of the shingle sets.
Members of postings above one block are first posted anew, under their rarest
shingles: so many of them that two similar sets share one.  What is still
larger than a block is compared block by block with every other, so that all
members of a posting meet.

Every candidate is confirmed on the full shingle sets, and the groups are the
connected components of the confirmed links.  Two documents at the threshold
miss each other in all keys with a chance below 1 in 10 million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import chunks, free_name, mix, window_hashes, window_starts, word_hashes
from newsgauge.session import materialize

SHINGLE_WORDS = 5
KEYS = 30
COORDINATES_PER_KEY = 3
#: Postings of up to this many members are paired by a join, larger ones in blocks.
SMALL_POSTING = 8
#: Members of a posting that one task compares with each other.
BLOCK = 2048
SKETCH_BITS = 2048
#: Buckets in which shingles are counted to tell frequent ones from rare ones.
COUNT_BUCKETS = 1 << 20
#: Text hashed at once; its shingles take some thirty times as much memory.
_CHUNK_BYTES = 1 << 20
_FACTORS = mix(np.arange(1, KEYS * COORDINATES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts that have words, sorted within each text,
    the texts they belong to, and where each text's shingles begin."""
    hashes, bounds = word_hashes(texts, lower=True)
    starts, text = window_starts(bounds, SHINGLE_WORDS)
    found = window_hashes(hashes, SHINGLE_WORDS)[starts]
    counts = np.diff(bounds)
    for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
        short = np.flatnonzero(counts == n)
        if len(short):
            found = np.concatenate((found, window_hashes(hashes, n)[bounds[short]]))
            text = np.concatenate((text, short))
    order = np.argsort(found)
    order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    found, text = found[order], text[order]
    if len(found):
        fresh = np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])))
        found, text = found[fresh], text[fresh]
    owners, begins = np.unique(text, return_index=True)
    return found, owners, begins


def _digests(found: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each shingle set."""
    if not len(found):
        return []
    both = np.stack([np.add.reduceat(mix(found ^ np.uint64(salt)), begins) for salt in (0, 0xA5A5A5A5A5A5A5A5)], 1)
    return [row.tobytes() for row in np.ascontiguousarray(both)]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a digest of the shingle set) and its posting ``keys``;
    a text without words has neither node nor keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            found, owners, begins = _shingles(batch["text"])
            n = batch.num_rows
            sizes, nodes, keys = np.zeros(n, np.int64), [None] * n, [None] * n
            if len(found):
                sizes[owners] = np.diff(np.append(begins, len(found)))
                lows = [np.minimum.reduceat((found ^ (found >> np.uint64(31))) * f, begins) for f in _FACTORS]
                own = [mix(sum((mix(lows[k * COORDINATES_PER_KEY + j]) * np.uint64(2 * j + 3) for j in range(COORDINATES_PER_KEY)),
                               np.full(len(owners), k, np.uint64))) for k in range(KEYS)]
                for i, node, row in zip(owners, _digests(found, begins), np.stack(own, 1).view(np.int64), strict=True):
                    nodes[i], keys[i] = node, row
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, node binary, keys array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``node`` and its full set of ``shingles`` for the documents named in ``first_id``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            found, _, begins = _shingles(batch["text"])
            parts = np.split(found, begins[1:]) if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(_digests(found, begins), pa.binary()),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(ids, "first_id", "left_semi").select("text")
    return materialize(texts.mapInArrow(sets, "node binary, shingles binary").dropDuplicates(["node"]), "shingle_sets")


def _confirm(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate((left, right)), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= least_percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    return materialize(both.select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary"), "near_links")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node of the links (a, b).

    Each round points all neighbours of a node to the least of them, first the
    larger ones and then the smaller ones, until every node points straight to
    its root; the rounds grow with the logarithm of the longest chain.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", F.col("low").alias("b"))).where("a > b").distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node points to one other at most, and none that is pointed to points on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("root")).union(
        links.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("root").alias("root"))
    return ends.agg(F.coalesce(F.max(F.col("points") + F.col("root")), F.lit(0))).first()[0] <= 1


def _sketches(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, its number of ``shingles`` and a ``sketch``: one bit for every bucket that a shingle falls in."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rows = [], []
            for shingles in batch["shingles"]:
                found = np.frombuffer(shingles.as_buffer(), np.uint64)
                bits = np.zeros(SKETCH_BITS, bool)
                bits[found % np.uint64(SKETCH_BITS)] = True
                sizes.append(len(found))
                rows.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())],
                                             ["node", "size", "sketch"])

    return sets.join(nodes, "node", "left_semi").mapInArrow(sketch, "node binary, size long, sketch binary")


def _similar_in_block(least_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs (a, b) of a block's members that are in different groups and whose sketches allow a link.

    Two sets cannot share more shingles than buckets, but for those that fell
    into a bucket of their own set's, so no link is lost here.
    """
    def compare(block: pa.Table) -> pa.Table:
        bits = np.unpackbits(np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8)).reshape(len(block), -1).astype(np.float32)
        sizes = block["size"].to_numpy()
        hidden = sizes - bits.sum(1)
        most = bits @ bits.T + np.minimum(hidden[:, None], hidden[None, :])
        _, root = np.unique(np.array(block["root"].to_pylist(), object), return_inverse=True)
        linked = 100 * most >= least_percent * (sizes[:, None] + sizes[None, :] - most)
        one, other = np.nonzero(np.triu(linked & (root[:, None] != root[None, :])))
        return pa.table({"a": block["node"].take(pa.array(one)), "b": block["node"].take(pa.array(other))})

    return compare


def _by_rarest_shingles(crowded: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """New postings (key, node, members, root) of the nodes, each under its rarest shingles.

    All sets are put in the same order, by the count of a shingle's bucket.
    The first shingle that two similar sets share in that order is followed by
    all others they share, so it is near the front of both.
    """
    own = materialize(sets.join(crowded.select("node"), "node", "left_semi"), "crowded_sets")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for shingles in batch["shingles"]:
                np.add.at(total, (np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(COUNT_BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = own.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    shared = crowded.sparkSession.sparkContext.broadcast(counts)

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for shingles in batch["shingles"]:
                found = np.frombuffer(shingles.as_buffer(), np.uint64)
                order = np.lexsort((found, shared.value[(found % np.uint64(COUNT_BUCKETS)).astype(np.int64)]))
                least_common = -(-least_percent * len(found) // 100)
                keys.append(found[order[:len(found) - least_common + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(keys, pa.list_(pa.int64()))], ["node", "keys"])

    fronts = own.mapInArrow(front, "node binary, keys array<long>").join(crowded, "node")
    posted = materialize(fronts.select(F.explode("keys").alias("key"), "node", "root"), "rarest_shingles")
    mixed = posted.groupBy("key").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return posted.join(mixed.select("key", "members"), "key").select("key", "node", "members", "root")


def _unmet(postings: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of nodes to compare: all members of a posting whose groups still differ and that can be similar."""
    crowded_keys = postings.where(F.col("members") > BLOCK).groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    crowded = materialize(postings.join(crowded_keys.select("key"), "key", "left_semi").select("node", "root").distinct(), "crowded_nodes")
    postings = postings.where(F.col("members") <= BLOCK)
    if not crowded.isEmpty():
        postings = materialize(postings.union(_by_rarest_shingles(crowded, sets, least_percent)), "all_postings")

    # Each member goes to the blocks that its part of the posting forms with every part.
    parts = F.ceil(F.col("members") / BLOCK)
    large = postings.where(F.col("members") > SMALL_POSTING).withColumns({"parts": parts, "part": F.pmod(F.xxhash64("node", "key"), parts)})
    blocks = large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn(
        "block", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
    mixed = blocks.groupBy("key", "block").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = materialize(blocks.join(mixed.select("key", "block"), ["key", "block"]).select("key", "block", "node", "root"), "blocks")
    met = (blocks.join(_sketches(sets, blocks.select("node").distinct()), "node").groupBy("key", "block")
           .applyInArrow(_similar_in_block(least_percent), "a binary, b binary"))
    small = postings.where(F.col("members") <= SMALL_POSTING)
    other = small.select("key", F.col("node").alias("b"), F.col("root").alias("other_root"))
    met = met.union(small.withColumnRenamed("node", "a").join(other, "key").where("a > b AND root != other_root").select("a", "b"))
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Every document's near-duplicate group: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id of the group) and ``kept`` (whether the document is that one).

    ``docs`` needs ``doc_id`` and ``text``.  Documents are linked when their
    sets of five-word shingles share ``least_percent`` of their union or more;
    letter case A-Z is ignored.  A text of fewer words is one shingle; one
    without words is linked with nothing.  Rows that share an id and a text
    are all the same document.
    """
    signed = materialize(signatures(docs), "signatures")
    with_words = signed.where("node IS NOT NULL")
    nodes = materialize(with_words.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys")), "nodes")
    postings = nodes.select("node", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("members"), F.min_by("node", F.xxhash64("node", "key")).alias("centre"))
    postings = materialize(postings.join(shared.where("members > 1"), "key"), "postings")
    ids = nodes.select("node", "first_id")
    sets = _shingle_sets(docs, ids.join(postings.select("node").distinct(), "node").select("first_id"))

    with_centre = postings.where("node != centre").select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    groups = connected(_confirm(with_centre.distinct(), sets, least_percent))
    placed = postings.join(groups, "node", "left").select("key", "node", "members", F.coalesce("root", "node").alias("root"))
    found = _confirm(_unmet(materialize(placed, "placed_postings"), sets, least_percent), sets, least_percent)
    groups = connected(found.union(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    named = ids.join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = named.join(lowest, "root").select("node", "component_id")
    return signed.join(members, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_first_copies(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.  Repeated rows of it become one."""
    own = free_name(docs, "kept_id")
    kept = near_duplicate_groups(docs, least_percent).where("kept").select(F.col("doc_id").alias(own))
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col(own)), "left_semi").dropDuplicates(["doc_id", "text"])
