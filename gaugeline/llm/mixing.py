"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A target of 1.4 times what the
source holds means one whole copy of each document, which is certain, and a
sample that adds the remaining 0.4.  The sample ranks documents by random
odds divided by inclusion odds and takes them in that order until the words
still wanted are reached, so its size is fixed while documents may have
unequal chances.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.plan import fence

#: Rank cells per source; a running total first adds up cells, then the rows of a cell.
CELLS = 1 << 16


def source_key(source: Column) -> Column:
    """A source's name as a key that is never missing and sorts a missing name last."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit("t"))


def source_targets(
    sizes: DataFrame, *, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Target words of each source, from rows (``source``, ``source_size``).

    Sources weigh ``weights`` in turn, in the order of their keys.  They share
    ``share`` times all words by weight; a target stops at ``most`` times its
    source and the excess goes to the others by weight.  With sources sorted
    by the level at which they stop, those that stop come first, so one pass
    of running sums finds the common level of the rest.
    """
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights) + 1
    every = Window.partitionBy()
    by_stop = Window.orderBy("stop", "source")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_stop.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("stop", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("stop") >= F.col("level"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def uniform(key: Column, seed: int) -> Column:
    """A repeatable random number between 0 and 1, both excluded."""
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix(
    docs: DataFrame,
    size: Column,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    importance: Callable[[Column], Column] | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``row`` (all its columns), ``size``,
    ``source_size``, ``target`` and ``copies``.  ``importance`` turns the size
    into a factor for a document's odds of being in the sample; by default all
    documents of a source have the same odds.  A missing size counts as 0, rows with the
    same id get the same random number, and an empty table gives no rows.
    Documents without a source form a source of their own.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        source_key(F.col(source_col)).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    )
    # Sampling odds of one source differ only by the importance; their common
    # factor doesn't change the order.
    odds = F.greatest(importance(F.col("size")), F.lit(1e-9)) if importance else F.lit(1.0)
    u = uniform(F.col("id"), seed)
    rows = fence(sized).withColumn("ratio", u / (1 - u) / odds)
    rows = rows.withColumn("rank", F.col("ratio") / (1 + F.col("ratio"))).withColumn("cell", F.floor(F.col("rank") * CELLS))

    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("source", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))

    targets = source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights=weights, share=share, most=most
    )
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))

    within = Window.partitionBy("source", "cell").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    # The last document is taken if that brings the total nearer to what is wanted.
    middle = F.col("before") + F.col("running") - F.col("size") / 2
    sampled = (F.col("wanted") > 0) & (middle <= F.col("wanted"))
    return (
        rows.withColumn("running", F.sum("size").over(within))
        .join(before.join(targets, "source"), ["source", "cell"])
        .select("row", "size", "source_size", "target", (F.col("whole") + sampled.cast("int")).cast("int").alias("copies"))
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it was taken."""
    return (
        mixed.where(F.col("copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )
