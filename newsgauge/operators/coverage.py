"""What the relevance scores say about coverage: surges, digests, new target words
and estimates for articles that carry no keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.articles import utc_date
from ..functions.scoring import (
    DEFAULT_TARGETS,
    check_targets,
    list_hits,
    rounded_relevance,
    static_hits,
    with_token_columns,
)
from ..functions.text import remove_stopwords, tokenize_whitespace
from ..session import materialize
from .relevance import GROUP_KEYS, has_keywords, summed_scores, with_head_main, with_likely_lists

USUAL_DAYS = 28


def daily_surges(articles: DataFrame, lists: DataFrame, empty_rule: bool = True) -> DataFrame:
    """Per target list and UTC day, its relevant ``articles`` and the ``usual`` daily number
    of the 28 days before.

    An article version is relevant when its score is above 0 and reaches the
    list's threshold.  Rows are scored one by one and summed per version under
    a digest of its text, so neither texts nor keyword lists are shuffled.
    """
    version = F.sha2(F.to_json(F.struct("abstract", "lead_paragraph", "head_main")), 256)
    rows = with_head_main(articles).where(F.col("pub_date").isNotNull() & has_keywords(F.col("keywords")))
    tokens = with_token_columns(rows.select(
        "_id", "pub_date", "abstract", "lead_paragraph", "head_main", version.alias("version"),
        F.transform("keywords", lambda k: k["value"]).alias("_values")))
    scored = with_likely_lists(tokens, lists, zero_scores=False).select(
        "list_id", "n_terms", "threshold", "_id", "pub_date", "version",
        list_hits(F.col("terms"), empty_rule=empty_rule).alias("hits"), F.size("_values").cast("bigint").alias("n"))
    groups = scored.groupBy("list_id", "n_terms", "threshold", "_id", "pub_date", "version").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n"))
    score = rounded_relevance(F.col("hits"), F.col("n"), F.col("n_terms"))
    relevant = groups.where((score > 0) & (score >= F.col("threshold")))
    days = relevant.select("list_id", utc_date(F.col("pub_date")).alias("day"), "_id").distinct().groupBy(
        "list_id", "day").agg(F.count("*").alias("articles"))
    # One row per list and day: the windows grow with the calendar, not with the articles.
    before = Window.partitionBy("list_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    return days.select("list_id", "day", "articles",
                       (F.coalesce(F.sum("articles").over(before), F.lit(0)) / F.lit(float(USUAL_DAYS))).alias("usual"))


def daily_digest(documents: DataFrame, k: int = 10, threshold: float = 0.0) -> DataFrame:
    """The ``k`` most relevant documents of each UTC day, ranked by relevance, then the latest, then ``_id``.

    ``documents`` holds one row per ``_id``.
    """
    rows = documents.where(F.col("relativity") >= F.lit(float(threshold))).select(
        utc_date(F.col("timestamp")).alias("day"), "_id", "head_main", "timestamp", "relativity")
    order = Window.partitionBy("day").orderBy(F.desc("relativity"), F.desc("timestamp"), "_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "_id", "head_main", "timestamp", "relativity")


def suggested_terms(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS, cut: float = 0.4) -> DataFrame:
    """Body words over-represented in relevant article groups (score of ``cut`` or more), with
    how many ``groups`` and ``relevant_groups`` hold them and the log-likelihood ratio ``keyness``."""
    targets = check_targets(targets)
    scores = summed_scores(articles, targets)
    relevant = rounded_relevance(F.col("hits"), F.col("n"), len(targets)) >= F.lit(float(cut))
    body = remove_stopwords(tokenize_whitespace(F.concat_ws(" ", "abstract", "lead_paragraph", "head_main")))
    words = F.array_distinct(F.filter(body, lambda t: t != ""))
    # The null term stands in every group, so its counts are the totals.
    terms = scores.select(relevant.alias("relevant"), F.explode(F.array_append(words, F.lit(None))).alias("term"))
    counts = materialize(terms.groupBy("term").agg(
        F.count("*").alias("groups"), F.count_if("relevant").alias("relevant_groups")), "term_counts")
    totals = counts.where("term IS NULL").first()
    total, hits = (totals["groups"], totals["relevant_groups"]) if totals else (0, 0)
    wide = "decimal(38,0)"
    over = F.col("relevant_groups").cast(wide) * F.lit(total) > F.col("groups").cast(wide) * F.lit(hits)

    def cell(observed: Column, term_total: Column, group_total: int) -> Column:
        o = observed.cast("double")
        expected = term_total.cast("double") * F.lit(float(group_total)) / F.lit(float(total))
        return F.when(o > 0, o * F.log(o / expected)).otherwise(F.lit(0.0))

    n, r = F.col("groups"), F.col("relevant_groups")
    keyness = 2 * (cell(r, n, hits) + cell(n - r, n, total - hits)
                   + cell(F.lit(hits) - r, F.lit(total) - n, hits)
                   + cell(F.lit(total - hits) - (n - r), F.lit(total) - n, total - hits))
    return counts.where(F.col("term").isNotNull() & ~F.col("term").isin(list(targets)) & over).select(
        "term", "groups", "relevant_groups", keyness.alias("keyness"))


def estimated_relevance(articles: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Every article group with its ``body_score``, its ``relativity`` (null without keywords) and an
    ``estimate`` of the relevance it has or would have with keywords.

    The estimate is the mean relevance of the other tagged groups whose bodies
    hold the same target words, drawn towards the body score where there are
    few.  A tagged group's own score is taken out of its mean.
    """
    targets = check_targets(targets)
    rows = with_token_columns(with_head_main(articles).select(
        *GROUP_KEYS, F.coalesce(F.transform("keywords", lambda k: k["value"]), F.array().cast("array<string>")).alias("_values")))
    groups = rows.select(*GROUP_KEYS, static_hits(targets).alias("hits"), F.size("_values").alias("n")).groupBy(
        *GROUP_KEYS).agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
    # An entry without a value is scored on the body alone.
    bodies = with_token_columns(groups.withColumn("_values", F.array(F.lit(None).cast("string"))))
    held = F.concat(*[F.array_contains("_body_tokens", F.lit(t)).cast("int").cast("string") for t in targets])
    scored = materialize(bodies.select(
        *GROUP_KEYS, (static_hits(targets) / F.lit(float(len(targets)))).alias("body_score"), held.alias("held"),
        F.when(F.col("n") > 0, rounded_relevance(F.col("hits"), F.col("n"), len(targets))).alias("relativity")),
        "scored_bodies")
    # At most one row for each combination of target words.
    hundredths = F.round(F.col("relativity") * 100).cast("bigint")  # whole numbers, so that the own score leaves no trace
    means = scored.where("relativity IS NOT NULL").groupBy("held").agg(
        F.sum(hundredths).alias("total"), F.count("*").alias("many"))
    others = F.coalesce("many", F.lit(0)) - F.col("relativity").isNotNull().cast("int")
    total = F.coalesce("total", F.lit(0)) - F.coalesce(hundredths, F.lit(0))
    mean = (total / 100.0 + F.col("body_score")) / (others + 1)
    return scored.join(means, "held", "left").select(
        *GROUP_KEYS, "body_score", "relativity", F.least(F.lit(1.0), F.greatest("body_score", mean)).alias("estimate"))
