"""Relevance operators over typed articles.

Input is a DataFrame of typed articles (``_id, abstract, lead_paragraph,
headline`` or ``head_main``, ``keywords, pub_date`` ...), batch or streaming.

* :func:`relevance_groups` -- the grouped form: rows equal in ``_id,
  abstract, lead_paragraph, head_main, pub_date`` merge (repeat deliveries),
  their keyword entries are concatenated and the group is scored once.
* :func:`relevance_rows` -- the array form: every row with keywords is scored
  on its own, with no shuffle and no state.
* per-entry operators: :func:`keyword_entries`, :func:`keyword_text`,
  :func:`keyword_scores`.

Rows are scored before they are grouped, so a group only adds up numbers.  It is
keyed by a digest of its text and keeps each distinct keyword list once, with the
places of its deliveries: a version that was delivered a million times stays
small until its keywords are written out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.articles import event_time, head_main
from ..functions.scoring import (
    DEFAULT_TARGETS,
    DEFAULT_THRESHOLD,
    check_targets,
    list_hits,
    mean_relevance,
    rounded_relevance,
    static_hits,
    term_presence,
    with_token_columns,
)
from ..functions.text import joined_text
from .columns import project_once

GROUP_KEYS = ("_id", "abstract", "lead_paragraph", "head_main", "pub_date")
RESULT_COLUMNS = ("_id", "abstract", "lead_paragraph", "head_main", "pub_date",
                  "timestamp", "keywords", "relativity")


def with_head_main(df: DataFrame) -> DataFrame:
    """Add ``head_main`` from ``headline`` when the frame has no such column."""
    if "head_main" in df.columns:
        return df
    return df.withColumn("head_main", head_main(F.col("headline")))


def _values(keywords: Column) -> Column:
    return F.transform(keywords, lambda k: k["value"])


def has_keywords(keywords: Column) -> Column:
    """True for a non-empty keyword list (null and empty lists are false)."""
    return F.coalesce(F.size(keywords) > 0, F.lit(False))


def keyword_groups(articles: DataFrame) -> DataFrame:
    """One row per article group with its concatenated keyword values
    (``_values``, null values included).  Rows without keywords are dropped."""
    rows = with_head_main(articles).where(has_keywords(F.col("keywords"))).select(
        *GROUP_KEYS, _values(F.col("keywords")).alias("_values"))
    return rows.groupBy(*GROUP_KEYS).agg(F.flatten(F.collect_list("_values")).alias("_values"))


def scored_rows(articles: DataFrame, hits: Callable[[DataFrame], DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with keywords: their non-null ``keywords``, ``hits`` and ``n`` (entries, nulls included).

    ``hits`` adds the column of that name to rows with the keyword values in ``_values``.
    """
    rows = with_head_main(articles).where(has_keywords(F.col("keywords"))).select(
        *dict.fromkeys((*keep, *GROUP_KEYS)), _values(F.col("keywords")).alias("_values"))
    return hits(rows).select(*dict.fromkeys((*keep, *GROUP_KEYS)), F.filter("_values", lambda v: v.isNotNull()).alias("keywords"),
                             "hits", F.size("_values").cast("bigint").alias("n"))


def target_hits(targets: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """The hits of a fixed target list, for :func:`scored_rows`."""
    return lambda rows: with_token_columns(rows).withColumn("hits", static_hits(targets))


def merged_versions(rows: DataFrame, order: Sequence[str] = (), extra_keys: Sequence[str] = (),
                    last: Sequence[str] = ()) -> DataFrame:
    """Merge :func:`scored_rows` that are equal in the group keys: ``hits`` and ``n`` add up, ``keywords`` follow each other.

    ``order`` names the columns that order the merged lists; without it their
    order is open.  With ``last``, the greatest struct of those columns is kept
    as ``_last``.
    """
    text = F.struct("abstract", "lead_paragraph", "head_main")
    rows = rows.withColumn("_version", F.sha2(F.to_json(text), 256)).withColumn("_list", F.xxhash64("keywords"))
    carry = [F.max(F.struct(*last)).alias("_last")] if last else []
    groups = rows.groupBy("_id", "pub_date", *extra_keys, "_version").agg(
        F.first(text).alias("_text"), F.sum("hits").alias("hits"), F.sum("n").alias("n"),
        F.collect_set(F.struct("_list", "keywords")).alias("_lists"),
        F.collect_list(F.struct(*order, "_list")).alias("_places"), *carry)
    written = F.flatten(F.transform(F.array_sort("_places"), lambda place: F.filter(
        "_lists", lambda own: own["_list"] == place["_list"])[0]["keywords"]))
    return groups.select(*[F.col("_text")[k].alias(k) if k in ("abstract", "lead_paragraph", "head_main") else F.col(k) for k in GROUP_KEYS],
                         *extra_keys, written.alias("keywords"), "hits", "n", *(["_last"] if last else []))


def rated_versions(versions: DataFrame, n_targets: int, threshold: float | None, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`merged_versions` as result rows, those at or above the threshold."""
    out = versions.select(*GROUP_KEYS, event_time(F.col("pub_date")).alias("timestamp"), "keywords",
                          rounded_relevance(F.col("hits"), F.col("n"), n_targets).alias("relativity"), *carry)
    return out if threshold is None else threshold_filter(out, threshold)


def relevance_groups(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                     threshold: float | None = DEFAULT_THRESHOLD,
                     order: Sequence[str] | None = None,
                     last: Sequence[str] | None = None) -> DataFrame:
    """The flagship query: score article groups and keep those at or above
    the threshold.  ``order`` names columns that order merged keyword lists;
    ``last`` keeps each group's greatest such struct as ``_last``."""
    targets = check_targets(targets)
    rows = scored_rows(articles, target_hits(targets), keep=(*(order or ()), *(last or ())))
    return rated_versions(merged_versions(rows, order or (), last=last or ()), len(targets), threshold, ["_last"] if last else [])


def relevance_rows(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                   threshold: float | None = DEFAULT_THRESHOLD,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The array form: one scored row per input row that has keywords;
    nothing merges, so there is no shuffle and no streaming state."""
    targets = check_targets(targets)
    df = with_head_main(articles)
    rows = df.where(has_keywords(F.col("keywords"))).select(
        *keep, *GROUP_KEYS, _values(F.col("keywords")).alias("_values"))
    scored = with_token_columns(rows).select(
        *keep, *GROUP_KEYS, "_values", static_hits(targets).alias("hits"),
        F.size("_values").cast("bigint").alias("n"))
    rel = rounded_relevance(F.col("hits"), F.col("n"), len(targets))
    out = project_once(scored, *[F.col(c) for c in (*keep, *GROUP_KEYS)],
                       event_time(F.col("pub_date")).alias("timestamp"),
                       F.filter("_values", lambda v: v.isNotNull()).alias("keywords"),
                       rel.alias("relativity"))
    if threshold is not None:
        out = out.where(F.col("relativity") >= F.lit(float(threshold)))
    return out


def threshold_filter(scored: DataFrame, threshold: float) -> DataFrame:
    """Keep rows whose rounded relevance is at least the threshold (inclusive)."""
    return scored.where(F.col("relativity") >= F.lit(float(threshold)))


def keyword_entries(articles: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """One row per keyword entry: ``pos`` (0-based), ``keyw_value``, ``rank``.
    Null and empty keyword lists give no rows."""
    exploded = articles.select(*keep, F.posexplode("keywords").alias("pos", "_kw"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           F.col("_kw")["value"].alias("keyw_value"),
                           F.col("_kw")["rank"].alias("rank"))


def keyword_text(articles: DataFrame) -> DataFrame:
    """Per keyword entry, the lower-cased text it is scored on."""
    df = with_head_main(articles)
    entries = keyword_entries(df, keep=("_id", "abstract", "lead_paragraph", "head_main"))
    return entries.select("_id", "pos", joined_text(
        F.col("abstract"), F.col("lead_paragraph"), F.col("head_main"), F.col("keyw_value")).alias("concat_text"))


def keyword_scores(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Each keyword entry scored on its own: ``hits`` and ``score = hits / |T|``.

    The body is tokenized once per article row and cut down to the target
    words before the explode, so each entry row carries a few matched words
    rather than the article's tokens (the raw body only when the empty word
    is a target).
    """
    targets = check_targets(targets)
    df = with_head_main(articles).where(has_keywords(F.col("keywords")))
    rows = df.select("_id", "abstract", "lead_paragraph", "head_main",
                     F.col("keywords"), _values(F.col("keywords")).alias("_values"))
    tok = with_token_columns(rows)
    words = F.array(*[F.lit(t) for t in dict.fromkeys(targets) if t]).cast("array<string>")
    body_cols = ["_body", "_present"] if "" in targets else []
    tok = tok.withColumn("_body_tokens", F.array_intersect("_body_tokens", words))
    # One row per entry, with the entry's value as a one-element list.
    entries = tok.select("_id", "_body_tokens", *body_cols, "keywords",
                         F.posexplode("_kw_tokens").alias("pos", "_kt"))
    entries = entries.select(
        "_id", F.col("pos").cast("int").alias("pos"),
        F.element_at("keywords", F.col("pos") + 1)["value"].alias("keyw_value"),
        "_body_tokens", *body_cols, F.array("_kt").alias("_kw_tokens"))
    entries = entries.withColumn("_values", F.array("keyw_value"))
    scored = entries.select("_id", "pos", "keyw_value", static_hits(targets).cast("int").alias("hits"))
    return scored.withColumn("score", F.col("hits").cast("double") / F.lit(float(len(targets))))


def keyword_collect(articles: DataFrame) -> DataFrame:
    """Per article group: the non-null keyword values (repeats kept) and the
    number of entries including null values."""
    rows = scored_rows(articles, lambda df: df.withColumn("hits", F.lit(0)))
    return merged_versions(rows).select(*GROUP_KEYS, "keywords", F.col("n").alias("n_entries"))


def summed_scores(articles: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Per article group, the summed ``hits`` and ``n`` of its entries.

    Each row is scored by itself and only its two numbers are summed, so no
    keyword list grows with the number of copies of an article.
    """
    df = with_head_main(articles)
    rows = with_token_columns(df.where(has_keywords(F.col("keywords"))).select(
        *GROUP_KEYS, _values(F.col("keywords")).alias("_values")))
    scored = rows.select(*GROUP_KEYS, static_hits(targets).alias("hits"), F.size("_values").cast("bigint").alias("n"))
    return scored.groupBy(*GROUP_KEYS).agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))


def relevance_avg(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per article group, the unrounded mean of its entries' scores."""
    targets = check_targets(targets)
    g = summed_scores(articles, targets)
    return g.select(*GROUP_KEYS, mean_relevance(F.col("hits"), F.col("n"), len(targets)).alias("mean_score"))


def score_rounding(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per article group: summed hits, entries and the exactly rounded score."""
    targets = check_targets(targets)
    g = summed_scores(articles, targets)
    return g.select(*GROUP_KEYS, "hits", "n",
                    rounded_relevance(F.col("hits"), F.col("n"), len(targets)).alias("relativity"))


def target_term_groups(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """For each distinct target word, the number of article groups where it
    is a token of at least one entry's text (zero when found nowhere)."""
    df = with_head_main(articles)
    rows = with_token_columns(df.where(has_keywords(F.col("keywords"))).select(
        *GROUP_KEYS, _values(F.col("keywords")).alias("_values")))
    presence = term_presence(targets)
    found = rows.select(*GROUP_KEYS, *[c.alias(f"_t{i}") for i, c in enumerate(presence.values())])
    groups = found.groupBy(*GROUP_KEYS).agg(*[F.bool_or(f"_t{i}").alias(f"_t{i}") for i in range(len(presence))])
    counts = groups.agg(*[F.count_if(F.col(f"_t{i}")).alias(f"_t{i}") for i in range(len(presence))])
    stack = F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"_t{i}").cast("bigint").alias("groups"))
        for i, t in enumerate(presence)]))
    return counts.select(stack.alias("_r")).select("_r.term", "_r.groups")


def with_likely_lists(rows_with_tokens: DataFrame, lists: DataFrame, zero_scores: bool = True) -> DataFrame:
    """Join each row with the target lists that it may reach, by ``list_id``.

    An index from term to lists, one small value for the whole query, tells
    which lists have a word in common with a row.  With ``zero_scores`` every
    row also meets the lists whose threshold is 0 or less, since it reaches them
    without any word.  The rows' token sets are cut down to the terms of the lists.
    """
    holders = lists.select("list_id", F.explode("terms").alias("term")).groupBy("term").agg(F.collect_list("list_id").alias("ids"))
    index = holders.agg(F.map_from_entries(F.collect_list(F.struct("term", "ids")))).scalar()
    # The empty word has a rule of its own and can be found in any text.
    always = F.array_contains("terms", "") | (F.col("threshold") <= 0 if zero_scores else F.lit(False))
    rows = rows_with_tokens.withColumns({"_index": index, "_always": lists.where(always).agg(F.collect_list("list_id")).scalar()})
    rows = rows.withColumn("_terms", F.map_keys("_index")).withColumns({
        "_body_tokens": F.array_intersect("_body_tokens", "_terms"),
        "_kw_tokens": F.transform("_kw_tokens", lambda k: F.array_intersect(k, F.col("_terms")))})
    found = F.array_union("_body_tokens", F.flatten(F.filter("_kw_tokens", lambda k: k.isNotNull())))
    likely = F.array_union("_always", F.flatten(F.transform(found, lambda term: F.col("_index")[term])))
    return rows.withColumn("list_id", F.explode(likely)).drop("_index", "_always", "_terms").join(lists, "list_id")


def relevance_for_lists(groups_with_tokens: DataFrame, lists: DataFrame, keep: Sequence[str],
                        empty_rule: bool = True) -> DataFrame:
    """Score prepared article rows or groups against every list in ``lists``
    (``list_id, terms, n_terms, threshold``), keeping pairs at or above the
    list's threshold."""
    joined = with_likely_lists(groups_with_tokens, lists)
    hits = list_hits(F.col("terms"), empty_rule=empty_rule)
    rel = rounded_relevance(hits, F.size("_values"), F.col("n_terms"))
    out = project_once(joined, F.col("list_id"), *[F.col(k) for k in keep], rel.alias("relativity"),
                       F.col("threshold"))
    return out.where(F.col("relativity") >= F.col("threshold")).drop("threshold")
