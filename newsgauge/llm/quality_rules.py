"""Quality rules with cutoffs that limit false rejections.

Every document gets a few junk scores.  A cutoff on a score is used only where
labelled documents prove, by an exact binomial test, that it rejects at most a
stated share of good documents of its stratum (the language).  Each score gets
an equal part of that share, so all cutoffs together stay within it.  Cutoffs are
tested from the mildest on and the first failure ends a series, so a series
needs no correction for its length; the error level is divided by the number
of series (Bonferroni).  Strata with too few labels keep all their documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.llm.words import free_name
from newsgauge.session import materialize

SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SCORES = ("symbol_share", "shout_share", "repeat_share", "line_repeat_share")
#: Cutoffs on every score, mildest first; a document above one would be rejected.
CUTOFFS = (4.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)
#: A good document lost weighs as much as this many junk documents caught.
GOOD_WEIGHT = 10
#: Texts of more words are compared by whole hashes.
LONG_TEXT = 1 << 15


def _neighbours(ordered: str, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> list[Column]:
    """The places of the first and of the second of any two neighbours in a sorted array that are the same."""
    later = F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0)))
    places = lambda side: F.array_compact(F.zip_with(
        F.slice(ordered, 1, F.size(later)), later, lambda x, y: F.when(same(x, y), place((x, y)[side]))))
    return [places(0), places(1)]


def document_features(docs: DataFrame) -> DataFrame:
    """Counts, junk scores and the fixed rules' verdict of every document, without its text.

    Needs ``doc_id``, ``text`` and ``lang``.  A null text has no words; a
    document without words fails the fixed rules and has scores of 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SEPARATORS, "")) > 0)
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum"), words.alias("words"),
        lines.alias("lines"), F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "!", ""))).alias("n_shouts"))
    joined = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    hashed = counted.select(
        "doc_id", "stratum", "word_chars", "n_symbols", "n_shouts", F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")
    triples = joined(joined(F.slice("hashes", 1, n), F.slice("hashes", 2, n)), F.slice("hashes", 3, n))
    # A window of three words becomes one number: its hash above, its place in the low bits.  Sorting plain
    # numbers is fast and makes equal windows neighbours.  Long texts would lose too many bits of the hash.
    room = F.expr("shiftleft(1L, length(bin(n_words)))")
    is_long, none = F.col("n_words") > LONG_TEXT, F.array()
    sized = hashed.withColumns({"windows": triples, "room": room})
    number = lambda h, i: h.bitwiseAND(F.lit((1 << 63) - 1).bitwiseAND(-F.col("room"))).bitwiseOR(i.cast("long"))
    placed = sized.withColumns({
        "windows": F.when(~is_long, F.sort_array(F.transform("windows", number))).otherwise(none),
        "pairs": F.when(is_long, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))).otherwise(none)})
    repeated = placed.withColumn("windows", F.sort_array(F.array_distinct(F.concat(
        *_neighbours("windows", lambda x, y: x.bitwiseXOR(y) < F.col("room"), lambda x: x.bitwiseAND(F.col("room") - 1)),
        *_neighbours("pairs", lambda x, y: x["h"] == y["h"], lambda x: x["i"])))))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    n_repeat = F.coalesce(F.aggregate("windows", start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(3).cast("long"), i - a["last"])).alias("n")), lambda a: a["n"]), F.lit(0))
    features = repeated.withColumn("n_repeat_words", n_repeat.cast("long"))
    share = lambda n, of: F.coalesce(F.try_divide(n, of), F.lit(0.0))
    return features.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "n_words").alias("symbol_share"), share("n_shouts", "n_words").alias("shout_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_dup_lines", "n_lines").alias("line_repeat_share"))


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, taken seven steps up where its error is below 1e-12."""
    x = n + 8.0
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3)))
    steps = F.lit(0.0)
    for i in range(1, 8):
        steps = steps + F.ln(n + float(i))
    return series + 1 / (1260 * F.pow(x, F.lit(5))) - steps


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """P(at most k of n) where each has probability ``share``; 1 where k is not below the mean.

    Terms shrink fast below the mean, so those more than 40 standard
    deviations away are left out; they add less than a double can hold.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(share) + (n - k) * math.log1p(-share))
    terms = F.least(k, F.ceil(40 * F.sqrt(n * share)) + 40)
    one = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    ratio = lambda i: (k - i) * (1 - share) / ((n - k + i + 1) * share)
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), terms.cast("long")), one, lambda a, i: F.struct(
        (a["term"] * ratio(i)).alias("term"), (a["total"] + a["term"]).alias("total")), lambda a: a["total"])
    return F.when(k < n * share, F.least(top * total, F.lit(1.0))).otherwise(1.0)


def certified_cutoffs(features: DataFrame, labels: DataFrame, false_share: float = 0.01, error: float = 0.05) -> DataFrame:
    """The cutoff of each stratum and score: ``stratum``, ``score``, ``cutoff``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk; other values are
    ignored).  With probability 1 - ``error`` at least, the chosen cutoffs
    together reject at most ``false_share`` of the good documents of every stratum.
    Of the proven cutoffs, the one with the best balance of junk caught and
    good documents lost is chosen, and none where nothing is caught.
    """
    held = features.where("NOT base_failed").join(labels.select("doc_id", "quality").where("quality IN (0, 1)"), "doc_id")
    above = [F.sum((F.col(s) > c).cast("long") * (F.col("quality") == q).cast("long")).alias(f"{s}_{i}_{q}")
             for s in SCORES for i, c in enumerate(CUTOFFS) for q in (0, 1)]
    sums = held.groupBy("stratum").agg(F.sum("quality").cast("long").alias("good"), *above)
    entries = F.array(*[F.struct(F.lit(s).alias("score"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"),
                                 F.col(f"{s}_{i}_0").alias("caught"), F.col(f"{s}_{i}_1").alias("lost"))
                        for s in SCORES for i, c in enumerate(CUTOFFS)])
    # One row per stratum here, and one per cutoff after the explode.
    sums = sums.withColumn("strata", F.count("*").over(Window.partitionBy()))
    tests = sums.select("stratum", "good", "strata", F.explode(entries).alias("t")).select("stratum", "good", "strata", "t.*")
    proven = binomial_tail(F.col("lost"), F.col("good"), false_share / len(SCORES)) <= error / (F.col("strata") * len(SCORES))
    series = Window.partitionBy("stratum", "score").orderBy("step")
    gain = F.col("caught") - GOOD_WEIGHT * F.col("lost")
    return (tests.withColumn("proven", F.min(proven).over(series)).where(F.col("proven") & (gain > 0))
            .groupBy("stratum", "score").agg(F.max(F.struct(gain, "cutoff"))["cutoff"].alias("cutoff")))


def quality_verdicts(docs: DataFrame, labels: DataFrame, false_share: float = 0.01, error: float = 0.05) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``: it passes the fixed rules and
    is above no certified cutoff.  One row per input row; no text is returned."""
    features = materialize(document_features(docs), "quality_features")
    cutoffs = certified_cutoffs(features, labels, false_share, error)
    # One row per stratum with certified cutoffs, and each of those holds hundreds of labels at least.
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("score", "cutoff"))).alias("cutoffs"))
    over = F.lit(False)
    for score in SCORES:
        over = over | F.coalesce(F.col(score) > F.try_element_at("cutoffs", F.lit(score)), F.lit(False))
    return features.join(F.broadcast(by_stratum), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.  Rows that share an id stay if one of them passes."""
    own = free_name(docs, "kept_id")
    kept = quality_verdicts(docs, labels).where("kept").select(F.col("doc_id").alias(own))
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col(own)), "left_semi")
