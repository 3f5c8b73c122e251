"""newsgauge: scores news articles for relevance to a topic with Spark.

The library reads a news topic log and monthly archive responses, parses the
nested JSON articles, tokenizes their text, scores each article against a list
of target words and writes scored articles to a result store, in batch or as a
Structured Streaming job.  Every job is a DataFrame plan: built-in column
functions, joins, aggregations, windows and streaming state, so Catalyst can
prune columns, push filters to the Parquet scan and keep work in the JVM.

Subpackages:

* ``functions`` -- column expressions (JSON, dates, text, scoring, UDFs)
* ``operators`` -- DataFrame -> DataFrame operators (relevance, deliveries,
  profiles, store maintenance)
* ``sources`` -- readers and writers for the topic, archive, store and changes
* ``streaming`` -- streaming relevance, micro-batch store writes, feeds
* ``plans`` -- whole jobs over a folder of tables, one function per job
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
