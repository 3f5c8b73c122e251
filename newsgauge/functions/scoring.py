"""Relevance scoring: the share of target words present in an article.

For an article with keyword entries ``k1..kn`` and target words ``T``, entry
``i`` is scored on the tokens of ``abstract, lead_paragraph, head_main, k_i``
joined by spaces (nulls skipped), lower-cased, split at single white-space
characters and with English stop words removed.  ``hits_i`` counts the words
of ``T`` equal to some token (presence, not frequency; a word repeated in
``T`` counts twice).  The article's relevance is ``sum(hits) / (n * |T|)``
rounded half up to two places, computed exactly in integers.

Because the parts are joined by a space, a non-empty token of the joined text
is a token of exactly one part.  So the body is tokenized once per article and
each keyword value on its own, instead of tokenizing the whole text once per
keyword: a word found in the body counts for all ``n`` entries, otherwise it
counts for the entries whose keyword holds it.  The empty word is the one case
the split changes, and it has its own exact rule (``_empty_token_entries``).

Lambda bodies here reference only their own variables and literals, so
Catalyst cannot inline a per-row tokenization into a per-keyword loop.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import ENGLISH_STOP_WORDS, tokenize_pattern, tokenize_whitespace

# The default topic: the target words of the war-in-Ukraine feed.
DEFAULT_TARGETS = ("russia", "putin", "nato", "war", "ukraine")
DEFAULT_THRESHOLD = 0.0

# Text has an empty token followed by a real one (so it is not trailing).
_EMPTY_THEN_WORD = r"(?s)(^|\s)\s.*\S"
_EMPTY_START = r"(^|\s)\s"


def check_targets(targets: Sequence[str] | None) -> tuple[str, ...]:
    """Targets as given (case and repeats kept); an empty list is an error."""
    if targets is None or isinstance(targets, str) or len(targets) == 0:
        raise ValueError("the target word list must hold at least one word")
    return tuple(targets)


def _static_stop(term: str | None) -> bool:
    return term is None or term.lower() in ENGLISH_STOP_WORDS


def rounded_relevance(hits: Column, n: Column, n_targets: Column | int) -> Column:
    """``hits / (n * |T|)`` rounded half up to two places, exactly:
    ``floor((200 * hits + d) / (2 * d)) / 100`` with ``d = n * |T|``, the
    floor taken in integers."""
    d = n.cast("bigint") * (n_targets if isinstance(n_targets, Column) else F.lit(n_targets)).cast("bigint")
    num, den = hits.cast("bigint") * 200 + d, d * 2
    whole = (num - F.pmod(num, den)) / den
    return (whole / F.lit(100.0)).cast("double")


def mean_relevance(hits: Column, n: Column, n_targets: Column | int) -> Column:
    """Unrounded ``hits / (n * |T|)``."""
    d = n.cast("bigint") * (n_targets if isinstance(n_targets, Column) else F.lit(n_targets))
    return (hits.cast("double") / d.cast("double"))


def _count(values: Column, pred) -> Column:
    return F.size(F.filter(values, pred)).cast("bigint")


def _holds(term: str):
    """Predicate on a token array: does it hold ``term``."""
    return lambda tokens: F.coalesce(F.array_contains(tokens, F.lit(term)), F.lit(False))


def _empty_token_entries(df_cols: dict[str, Column]) -> Column:
    """Number of entries whose joined text has an empty (non-trailing) token.

    ``b`` is the joined body, ``k`` an entry's keyword value.  With no body
    part, the text is ``k`` (or ``''`` when ``k`` is null, whose only token is
    the empty one).  With a body, the text is ``b`` or ``b + ' ' + k``: an
    empty token then comes from ``b`` itself, from the joining space after a
    blank ending of ``b``, or from ``k``.
    """
    b, present, values, n = df_cols["body"], df_cols["present"], df_cols["values"], df_cols["n"]
    b_word = b.rlike(_EMPTY_THEN_WORD)
    b_open = b.rlike(_EMPTY_START) | (b == "") | b.rlike(r"\s\z")
    nulls = _count(values, lambda v: v.isNull())
    k_word = _count(values, lambda v: v.rlike(r"\S"))
    k_empty = _count(values, lambda v: v.rlike(_EMPTY_THEN_WORD))
    k_blank = _count(values, lambda v: (v == "") | v.rlike(_EMPTY_THEN_WORD))
    with_body = (F.when(b_word, n.cast("bigint"))
                 .otherwise(F.when(b == "", nulls).otherwise(F.lit(0).cast("bigint"))
                            + F.when(b_open, k_word).otherwise(k_empty)))
    return F.when(present, with_body).otherwise(nulls + k_blank)


def token_columns(abstract: Column, lead: Column, head: Column, values: Column) -> dict[str, Column]:
    """Per-article token columns the hit counts read: distinct body tokens,
    each entry's tokens, and the raw body for the empty-word rule."""
    return {
        "_body_tokens": F.array_distinct(tokenize_whitespace(F.concat_ws(" ", abstract, lead, head))),
        "_kw_tokens": F.transform(values, lambda v: tokenize_whitespace(v)),
        "_body": F.concat_ws(" ", abstract, lead, head),
        "_present": F.coalesce(abstract, lead, head).isNotNull(),
    }


def with_token_columns(df: DataFrame, abstract: str = "abstract", lead: str = "lead_paragraph",
                       head: str = "head_main", values: str = "_values") -> DataFrame:
    cols = token_columns(F.col(abstract), F.col(lead), F.col(head), F.col(values))
    return df.select("*", *[c.alias(name) for name, c in cols.items()])


def static_hits(targets: Sequence[str], values: str = "_values") -> Column:
    """Summed hits over all entries for a fixed target list; reads the
    columns of :func:`with_token_columns`."""
    targets = check_targets(targets)
    body_tokens, kw_tokens, vals = F.col("_body_tokens"), F.col("_kw_tokens"), F.col(values)
    n = F.size(vals).cast("bigint")
    total = F.lit(0).cast("bigint")
    for t in targets:
        if _static_stop(t):
            continue
        if t == "":
            total = total + _empty_token_entries(
                {"body": F.col("_body"), "present": F.col("_present"), "values": vals, "n": n})
            continue
        in_kw = _count(kw_tokens, _holds(t))
        total = total + F.when(F.array_contains(body_tokens, F.lit(t)), n).otherwise(in_kw)
    return total


# One character or character class, perhaps repeated: such a pattern matches a space wherever it stands, or nowhere.
_ONE_CLASS = re.compile(r"(\\[sSwWdD]|\[[^\]\[&\\]*(\\[sSwWdDtnrf.+*-][^\]\[&\\]*)*\]|[^\\.^$|?*+()\[\]{}])\+?")


def splits_at_spaces(pattern: str) -> bool:
    """Whether every space of a text is sure to lie in a match of the pattern; False also where that is not plain."""
    return bool(_ONE_CLASS.fullmatch(pattern) and re.fullmatch(pattern, " ", re.ASCII))


def with_pattern_hits(rows: DataFrame, targets: Sequence[str], pattern: str) -> DataFrame:
    """Add the summed ``hits`` over all entries of the rows' ``_values``, with texts split by a pattern.

    A pattern that always splits at the spaces between a text's parts lets the
    body be tokenized once per row; with any other, each entry's text is split whole.
    """
    body = [F.col(c) for c in ("abstract", "lead_paragraph", "head_main")]
    if splits_at_spaces(pattern):
        in_body = F.array_distinct(tokenize_pattern(F.concat_ws(" ", *body), pattern))
        in_values = F.transform("_values", lambda v: tokenize_pattern(v, pattern))
    else:
        in_body = F.array().cast("array<string>")
        in_values = F.transform("_values", lambda v: tokenize_pattern(F.concat_ws(" ", *body, v), pattern))
    # The pattern leaves no empty tokens, so the empty word is never found.
    own = [t for t in targets if t]
    tokens = rows.withColumns({"_body_tokens": in_body, "_kw_tokens": in_values})
    return tokens.withColumn("hits", static_hits(own) if own else F.lit(0).cast("bigint"))


def list_hits(terms: Column, values: str = "_values", empty_rule: bool = True) -> Column:
    """Summed hits for a per-row target list column (``terms``); reads the
    columns of :func:`with_token_columns`, computed before the list join."""
    vals = F.col("_values") if values == "_values" else F.col(values)
    n = F.size(vals).cast("bigint")
    empty_entries = (_empty_token_entries(
        {"body": F.col("_body"), "present": F.col("_present"), "values": vals, "n": n})
        if empty_rule else F.lit(0).cast("bigint"))

    def term_hits(t: Column) -> Column:
        in_kw = _count(F.col("_kw_tokens"), lambda k: F.coalesce(F.array_contains(k, t), F.lit(False)))
        return (F.when(t.isNull() | F.lower(t).isin(list(ENGLISH_STOP_WORDS)), F.lit(0).cast("bigint"))
                .when(t == "", empty_entries)
                .when(F.array_contains(F.col("_body_tokens"), t), n)
                .otherwise(in_kw))

    return F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, t: acc + term_hits(t))


def term_presence(targets: Sequence[str], values: str = "_values") -> dict[str, Column]:
    """Per distinct target word: does it occur as a (non stop-word) token of
    at least one entry's joined text?  Reads :func:`with_token_columns`."""
    vals = F.col(values)
    n = F.size(vals).cast("bigint")
    out: dict[str, Column] = {}
    for t in dict.fromkeys(check_targets(targets)):
        if _static_stop(t):
            out[t] = F.lit(False)
        elif t == "":
            out[t] = _empty_token_entries(
                {"body": F.col("_body"), "present": F.col("_present"), "values": vals, "n": n}) > 0
        else:
            in_kw = F.exists(F.col("_kw_tokens"), _holds(t))
            out[t] = (n > 0) & (F.array_contains(F.col("_body_tokens"), F.lit(t)) | in_kw)
    return out
