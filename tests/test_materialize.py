"""Rows of megabytes are written, read and sent to Python a few at a time."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from newsgauge.session import materialize

ROWS = 60


def test_tasks_hold_only_a_few_large_rows(spark):
    def noise(batches):
        # Random bytes made up for the test; they do not compress, as hashes do not.
        for batch in batches:
            for _ in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict({"data": [os.urandom(1 << 20)]})

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    large = materialize(spark.range(0, ROWS, 1, 1).mapInArrow(noise, "data binary"), "large_rows")
    files = [pq.ParquetFile(urlparse(name).path).metadata for name in large.inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == ROWS and max(groups) <= 20
    sent = [r.rows for r in materialize(large.coalesce(1).mapInArrow(sizes, "rows long"), "sizes").collect()]
    assert sum(sent) == ROWS and max(sent) <= 10
