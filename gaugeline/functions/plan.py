"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying expensive projections into later filters.

    A filter above a projection is rewritten in terms of the projection's
    expressions and pushed below it, so an expensive column would be
    computed twice.  A generator in between keeps each column computed once
    per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
