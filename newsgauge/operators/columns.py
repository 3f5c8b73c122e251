"""Projections computed once even when a later filter reads them.

Catalyst pushes a filter beneath the projection that computes the column it
tests, substituting the expression; for a relevance score that means the
whole tokenization runs twice, once in the filter and once in the output.
Emitting the computed columns from a one-row generator keeps the filter above
them: they are computed once and the filter reads the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)``, computed once for any filter that follows."""
    return df.select(F.inline(F.array(F.struct(*cols))))
