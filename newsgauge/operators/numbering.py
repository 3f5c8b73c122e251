"""Numbering rows within a key without putting a whole key in one task.

A window ``row_number() over (partition by key order by ...)`` sends every row
of a key to one task; one hot key (a live article re-delivered all day) then
becomes one huge task.  Here rows are range-partitioned on ``(key, order)`` so
a hot key spans several partitions, each partition numbers its own rows, and a
small per-(partition, key) count table gives each partition's starting number.

The partitioned rows, with their partition id and position, are written once
to the shared work folder and read back: the counts and the numbered rows then
come from the same materialized rows, so the upstream plan runs once and the
positions cannot change if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def number_within(df: DataFrame, key: Sequence[str], order: Sequence[str], out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key by
    ``order``, which must order a key's rows totally."""
    key, order = list(key), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *key, *order)
                         .sortWithinPartitions(*key, *order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "numbering")
    counts = ranged.groupBy("_pid", *key).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    before = F.sum("_c").over(Window.partitionBy(*key).orderBy("_pid")) - F.col("_c")
    starts = counts.select("_pid", *key, "_first", before.alias("_before"))
    joined = ranged.join(starts, on=["_pid", *key], how="inner")
    return joined.withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("int")) \
        .drop("_pid", "_mid", "_first", "_before")
