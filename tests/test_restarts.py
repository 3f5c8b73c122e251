"""Tables stored as folders of files, strict JSON, and runs that are started again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsgauge.functions.articles import json_value_kind, with_article
from newsgauge.plans import stream_jobs
from newsgauge.streaming.polls import first_poll_per_article


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The topic log written as six files instead of one."""
    root = tmp_path_factory.mktemp("tables")
    spark.read.parquet(f"{sf0001}/topic_messages.parquet").repartition(6).write.parquet(f"{root}/topic_messages.parquet")
    return str(root)


def test_streams_read_every_file_of_a_table(spark, sf0001, folder_tables):
    for job in (stream_jobs.stream_topic_read, stream_jobs.stream_foreach_batch_store):
        one, six = (job(spark, d).select("partition", "offset") for d in (sf0001, folder_tables))
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, six.collect())) != []


@pytest.mark.parametrize("text, kind", [
    ("{'_id': 'x'}", "not_json"), ('{"_id": "a"} x', "not_json"), ('{"_id": "a"}{"_id": "b"}', "not_json"),
    ('{"_id": "a"}, {"_id": "b"}', "not_json"), ('{"_id": "a", "x": NaN}', "not_json"), ("[1]", "not_object"), (' {"_id": "a"}\n', None)])
def test_only_one_whole_json_object_is_an_article(spark, text, kind):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(json_value_kind(F.col("t"))).first()[0] == kind
    assert with_article(df, "t", fields=("_id",)).first()["_id"] == (None if kind else "a")


def test_a_number_in_a_text_field_is_read_as_its_text(spark):
    df = spark.createDataFrame([('{"_id": "a", "abstract": 3, "keywords": 4}',)], "t string")
    assert tuple(with_article(df, "t", fields=("_id", "abstract", "keywords")).first()) == ("a", "3", None)


@pytest.mark.parametrize("redelivery, times", [("7 days", 1), ("0 seconds", 2)])
def test_polled_articles_are_forgotten_when_no_poll_can_bring_them(spark, tmp_path, redelivery, times):
    polled = "_id string, requested_at timestamp, response_id long, doc_index int, pub_date timestamp, value string"
    (tmp_path / "docs").mkdir()
    docs = spark.readStream.schema(polled).parquet(str(tmp_path / "docs"))
    # Made-up articles: an old one comes in the first and the last run, one is dated far in the future.
    for run, (ident, year) in enumerate([("old", 2021), ("future", 9000), ("future", 9000), ("old", 2021)]):
        row = spark.sql(f"SELECT '{ident}' _id, TIMESTAMP '2021-12-01' requested_at, {run}L response_id, 0 doc_index, TIMESTAMP '{year}-12-01' pub_date, 'x' value")
        row.union(row.withColumn("response_id", F.lit(9).cast("long"))).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
        first = first_poll_per_article(docs, redelivery=redelivery)
        query = first.writeStream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(str(tmp_path / "out"), "parquet")
        query.awaitTermination()
    found = spark.read.schema(polled).parquet(str(tmp_path / "out")).select("_id", "response_id").collect()
    assert sorted(map(tuple, found)) == [("future", 1), ("old", 0), ("old", 3)][:times + 1]
