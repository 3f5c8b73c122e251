"""Reading the landed tables of a news archive folder.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder;
reads are lazy so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_MESSAGES = "topic_messages"
ARTICLE_ARCHIVE = "article_archive"
ARCHIVE_RESPONSES = "archive_responses"
RESULT_STORE = "result_store"
STORE_CHANGES = "store_changes"
TOPIC_TERMS = "topic_terms"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A landed table as a batch DataFrame.

    ``partitions`` shuffles the rows over that many tasks; use it where a few
    large row groups would keep most cores idle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a streaming DataFrame: all files of the table, and those added later.

    The file source follows folders.  A table that is a folder is followed
    itself; one that is a single file is followed through the folder it lies in.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()
