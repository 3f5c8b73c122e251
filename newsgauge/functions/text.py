"""Text functions: joining, lower-casing, tokenizing and stop-word removal.

All are built-in column expressions, so they run in the JVM inside the same
stage as the scan.  Tokens follow the conventions of Spark ML's ``Tokenizer``,
``RegexTokenizer`` and ``StopWordsRemover``, written as column expressions so
they work on any column of a batch or streaming DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"), in its own order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his
himself she her hers herself it its itself they them their theirs themselves what
which who whom this that these those am is are was were be been being have has had
having do does did doing a an the and but if or because as until while of at by for
with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how
all any both each few more most other some such no nor not only own same so than too
very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd
you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't
didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
how's let's ought that's there's what's when's where's who's why's would
""".split())

# The JVM's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r"\s"
DEFAULT_PATTERN = r"\s+"


def joined_text(*parts: Column) -> Column:
    """Parts joined by single spaces, nulls skipped, lower-cased."""
    return F.lower(F.concat_ws(" ", *parts))


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case and split at every single ASCII white-space character.

    Punctuation stays on tokens; adjacent separators leave empty tokens and a
    leading separator a leading empty token; trailing empty tokens are dropped.
    ``''`` gives ``['']``, all-blank text ``[]`` and null gives null.
    """
    low = F.lower(text)
    # Most texts end in a word, and a look at their end is cheaper than a search for trailing blanks.
    blank_end = reduce(or_, [text.endswith(c) for c in " \t\n\v\f\r"])
    stripped = F.regexp_replace(low, r"\s+\z", "")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(~blank_end, F.split(low, WHITESPACE))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE)))


def tokenize_pattern(text: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Lower-case, split at each match of a JVM regular expression and drop
    empty tokens; null gives null."""
    if pattern is None:
        pattern = DEFAULT_PATTERN
    return F.filter(F.split(F.lower(text), pattern), lambda t: F.length(t) >= 1)


def is_stop_word(token: Column, words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """True when the token equals a stop word, ignoring case."""
    return F.lower(token).isin(list(words))


def remove_stopwords(tokens: Column, words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order, repeats, empty
    tokens and null elements are kept, and a null array stays null."""
    return F.filter(tokens, lambda t: t.isNull() | ~is_stop_word(t, words))
