"""Numbering rows within a key when one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from newsgauge.operators.numbering import number_within


def test_hot_key_is_numbered_exactly_across_partitions(spark):
    # Made-up rows: key "hot" holds a third of them, the rest spread over 500 keys.
    n = 6000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
        ((F.col("id") * 7919) % n).alias("ts"), F.col("id").alias("tie"))
    got = number_within(df, ["key"], ["ts", "tie"], "no", partitions=8)
    want = df.withColumn("no", F.row_number().over(Window.partitionBy("key").orderBy("ts", "tie")).cast("int"))
    assert sorted(map(tuple, got.select("key", "ts", "tie", "no").collect())) == \
        sorted(map(tuple, want.select("key", "ts", "tie", "no").collect()))


def test_hot_key_spans_several_range_partitions(spark):
    n = 6000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.lit("cold")).alias("key"), F.col("id").alias("ts"))
    ranged = df.repartitionByRange(8, "key", "ts").withColumn("_pid", F.spark_partition_id())
    parts = ranged.where(F.col("key") == "hot").select("_pid").distinct().count()
    assert parts > 1
