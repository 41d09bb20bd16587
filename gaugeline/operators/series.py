"""Ordered-series helpers that stay balanced when one series is huge.

A plain window partitioned by a series key sends a whole series to one
task.  When one device or one metric carries a large share of all rows,
that task becomes the job.  These helpers split each series into time
buckets (a UTC day by default), work inside the buckets in parallel, and
stitch the buckets together through a table with one row per
(series, bucket), which is small next to the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def day_bucket_micros(micros: Column) -> Column:
    """Day number of an epoch-microseconds value."""
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each column ``c`` in ``cols``: its value on the previous row of the series.

    The series is ``keys``; rows are ordered by ``order`` (unique within a
    series); ``bucket`` must not decrease along that order.  The first row
    of a series gets NULLs.
    """
    keys = list(keys)
    d = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    ordering = F.struct(*[F.col(o) for o in order])
    last = d.groupBy(*keys, "_bkt").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), ordering).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    carry = last.select(*keys, "_bkt", F.lag("_last").over(wb).alias("_carry"))
    joined = d.join(carry, [*keys, "_bkt"], "left")
    first = F.col("_rn") == 1
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(first, F.col("_carry")[c]).otherwise(F.col(f"prev_{c}"))
        )
    return joined.drop("_bkt", "_rn", "_carry")


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "ordinal",
    where: Column | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its series.

    When ``where`` is given, only rows where it holds are counted and the
    other rows get NULL.  Positions inside a bucket come from a window over
    that bucket; each bucket's offset is the number of counted rows in the
    series' earlier buckets, from a running sum over the per-bucket counts.
    """
    keys = list(keys)
    flag = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    d = df.withColumn("_bkt", bucket).withColumn("_cnt_me", flag)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_pos", F.sum(F.col("_cnt_me").cast("long")).over(w))
    counts = d.groupBy(*keys, "_bkt").agg(F.sum(F.col("_cnt_me").cast("long")).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    joined = d.join(offsets, [*keys, "_bkt"], "left")
    return joined.withColumn(
        name, F.when(F.col("_cnt_me"), F.col("_off") + F.col("_pos"))
    ).drop("_bkt", "_cnt_me", "_pos", "_off")


def with_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    counters: dict[str, Column],
) -> DataFrame:
    """Add, for each ``name: condition``, how many rows of the series up to this one satisfy it.

    All counters share one bucketed window and one per-bucket offset table,
    so several running counts cost the same shuffles as one.
    """
    keys = list(keys)
    d = df.withColumn("_bkt", bucket)
    flags = {n: F.coalesce(c, F.lit(False)).cast("long") for n, c in counters.items()}
    for n, c in flags.items():
        d = d.withColumn(f"_f_{n}", c)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for n in flags:
        d = d.withColumn(f"_p_{n}", F.sum(f"_f_{n}").over(w))
    counts = d.groupBy(*keys, "_bkt").agg(*[F.sum(f"_f_{n}").alias(f"_n_{n}") for n in flags])
    wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bkt", *[F.coalesce(F.sum(f"_n_{n}").over(wb), F.lit(0)).alias(f"_o_{n}") for n in flags]
    )
    joined = d.join(offsets, [*keys, "_bkt"], "left")
    for n in flags:
        joined = joined.withColumn(n, F.col(f"_o_{n}") + F.col(f"_p_{n}"))
    drop = ["_bkt"] + [f"_{x}_{n}" for n in flags for x in "fpo"]
    return joined.drop(*drop)
