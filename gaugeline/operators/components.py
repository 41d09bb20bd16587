"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import ensure_checkpointing


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Group the ends of ``links`` that are connected, however long the chain.

    Returns one row (``node``, ``component``) per distinct end, the component
    being its smallest node.  Links with a missing end are ignored, and a
    node linked only to itself is a component of its own.

    Each round hangs a node's larger neighbours, then its smaller ones, on
    the smallest of them.  Distances shrink by a factor each time, links never
    become more, and the loop ends when a round changes nothing.  Every round
    is checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpointing(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = ends.distinct().checkpoint()
    down = ends.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        hung = (
            both.where(F.col("near") > F.col("node"))
            .join(least, "node")
            .select(F.col("near").alias("node"), F.least("least", "node").alias("near"))
            .distinct()
        )
        roots = hung.groupBy("node").agg(F.min("near").alias("least"))
        down = (
            hung.join(roots, "node")
            .where(F.col("near") != F.col("least"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(roots.select("node", F.col("least").alias("near")))
            .distinct()
            .checkpoint()
        )
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return nodes.join(down, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
