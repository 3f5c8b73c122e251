"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsgauge.functions.articles import WIRE_SCHEMA, json_value_kind, parse_pub_date, with_article
from newsgauge.functions.months import horizon_months, months_in_range, validate_month_range
from newsgauge.functions.scoring import check_targets
from newsgauge.functions.text import (
    ENGLISH_STOP_WORDS,
    remove_stopwords,
    tokenize_pattern,
    tokenize_whitespace,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_stop_word_list_matches_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


@pytest.mark.parametrize("text,expected", [
    ("A  b\nC. ", ["a", "", "b", "c."]),
    (" a", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("Russia's war, NATO", ["russia's", "war,", "nato"]),
    (None, None),
    ("x y\tz", ["x y", "z"]),
])
def test_tokenize_whitespace(spark, text, expected):
    got = one_col(spark, [text]).select(tokenize_whitespace(F.col("c")).alias("t")).first()["t"]
    assert got == expected


def test_tokenize_whitespace_matches_spark_ml(spark):
    from pyspark.ml.feature import Tokenizer
    texts = ["A  b\nC. ", " a", "", "Über  CAFÉ\r\n", "a\x0bb\x0cc", "tab\tend\t", "  lead"]
    df = one_col(spark, texts)
    ml = Tokenizer(inputCol="c", outputCol="t").transform(df).select("c", "t").collect()
    ours = {r["c"]: r["t"] for r in df.select("c", tokenize_whitespace(F.col("c")).alias("t")).collect()}
    for r in ml:
        assert ours[r["c"]] == r["t"], r["c"]


@pytest.mark.parametrize("text,pattern,expected", [
    ("A  b\nC. ", r"\W+", ["a", "b", "c"]),
    (" a", r"\W+", ["a"]),
    ("", r"\W+", []),
    ("Russia's war, NATO", r"\W+", ["russia", "s", "war", "nato"]),
    ("café Київ", r"\W+", ["caf"]),
    ("a  b", r"\s+", ["a", "b"]),
    (None, r"\s+", None),
])
def test_tokenize_pattern(spark, text, pattern, expected):
    got = one_col(spark, [text]).select(tokenize_pattern(F.col("c"), pattern).alias("t")).first()["t"]
    assert got == expected


def test_remove_stopwords_keeps_order_repeats_nulls(spark):
    df = spark.createDataFrame([(["The", "war", "", "war", None, "the,"],), (None,)], "c array<string>")
    got = [r["t"] for r in df.select(remove_stopwords(F.col("c")).alias("t")).collect()]
    assert got == [["war", "", "war", None, "the,"], None]


def test_remove_stopwords_matches_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover
    df = spark.createDataFrame([(["I", "won't", "WAR", "it's", "Putin", "there's", "s"],)], "c array<string>")
    ml = StopWordsRemover(inputCol="c", outputCol="t").transform(df).first()["t"]
    assert df.select(remove_stopwords(F.col("c")).alias("t")).first()["t"] == ml


@pytest.mark.parametrize("text,expected", [
    ("2022-02-24T05:00:00+0000", dt.datetime(2022, 2, 24, 5, 0, 0)),
    ("2022-02-24T05:00:00Z", dt.datetime(2022, 2, 24, 5, 0, 0)),
    ("2022-02-24T05:00:00-0500", dt.datetime(2022, 2, 24, 10, 0, 0)),
    ("2022-02-24T05:00:00+01:00", dt.datetime(2022, 2, 24, 4, 0, 0)),
    ("02/24/2022 05:00:00 AM", None),
    ("nope", None),
    ("", None),
    (None, None),
    ("2022-02-30T05:00:00Z", None),
    ("2022-02-24T05:00:00", None),
])
def test_parse_pub_date(spark, text, expected):
    got = one_col(spark, [text]).select(parse_pub_date(F.col("c")).alias("t")).first()["t"]
    assert got == expected


def test_json_value_kind(spark):
    # Made-up message values: good objects, cut-off text, an array, a number.
    values = ['{"_id": "a"}', "{}", '{"_id": "cut', "{bad", "[]", '[{"_id": "x"}]', "3", "", None, ' {"a": 1}']
    got = [r["k"] for r in one_col(spark, values).select(json_value_kind(F.col("c")).alias("k")).collect()]
    assert got == [None, None, "not_json", "not_json", "not_object", "not_object", "not_object", "empty", "null", None]


def test_permissive_article_parse(spark):
    # Made-up articles with mistyped fields.
    rows = ['{"_id":"a","headline":{"main":3,"k":{"z":1},"n":null},'
            '"keywords":[{"value":"x","rank":"1"},{"value":"y","rank":2}],"pub_date":"2022-02-24T05:00:00-0500","extra":1}',
            "{bad", "[]", None, '{"_id":"b","abstract":"caf\\u00e9"}']
    df = with_article(one_col(spark, rows), "c")
    got = df.collect()
    a = got[0]
    assert a["_id"] == "a" and a["headline"] == {"main": "3", "k": '{"z":1}', "n": None}
    assert [k["rank"] for k in a["keywords"]] == [None, 2] and [k["value"] for k in a["keywords"]] == ["x", "y"]
    assert a["pub_date"] == dt.datetime(2022, 2, 24, 10, 0, 0)
    for r in got[1:4]:
        assert all(r[f] is None for f in WIRE_SCHEMA.fieldNames())
    assert got[4]["abstract"] == "café"


def test_month_ranges():
    assert len(months_in_range((2021, 11), (2022, 2))) == 4
    assert months_in_range((2022, 3), (2022, 3)) == [(2022, 3)]
    with pytest.raises(ValueError):
        validate_month_range((2022, 5), (2022, 2))
    with pytest.raises(ValueError):
        validate_month_range((2022, 13), (2023, 2))
    as_of = dt.datetime(2022, 3, 1, 0, 10, tzinfo=dt.timezone.utc)
    assert horizon_months(as_of, 1800) == [(2022, 2), (2022, 3)]


def test_empty_target_list_is_an_error():
    with pytest.raises(ValueError):
        check_targets([])
    assert check_targets(["war", "war"]) == ("war", "war")


def test_recency_edges(spark):
    from newsgauge.plans.topic_jobs import recent
    as_of = dt.datetime(2022, 6, 15, 12, 0, 0)
    rows = [("exact", dt.datetime(2022, 6, 15, 11, 30, 0)), ("over", dt.datetime(2022, 6, 15, 11, 29, 59)),
            ("future", dt.datetime(2022, 6, 15, 13, 0, 0)), ("none", None)]
    df = spark.createDataFrame(rows, "k string, pub_date timestamp")
    kept = {r["k"] for r in df.where(recent(F.col("pub_date"), F.lit(as_of), 1800)).collect()}
    assert kept == {"exact", "future"}
