"""Exact duplicates by progressive refinement.

Rows are grouped by length, then by the hash of a prefix, and only rows
whose group still has company are read in full and hashed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.text import whole

#: Slots that surviving (length, prefix hash) pairs are folded into. The set of
#: slots is broadcast, so this bounds it (8 bytes a slot) at any corpus size; two
#: pairs in one slot cost a needless full read, never a wrong group.
SLOTS = 1 << 20


def exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 64,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group identical texts and name the row of each group that stays.

    Returns one row per input row: its id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and the columns named in ``carry``.  A
    missing text counts as empty.  Rows repeated with their id are members
    like any other, and every copy of the staying id is kept.  Rows without
    an id stay only where the whole group has none.
    """
    text = whole(F.col(text_col))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
        F.struct(F.lit(0), *carry).alias("carried"),
    ).withColumn("slot", F.pmod(F.xxhash64("bytes", "prefix"), F.lit(SLOTS)))

    company = keyed.groupBy("bytes", "prefix", "slot").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    slots = company.select("slot").distinct().withColumn("shared", F.lit(True))

    # A text alone in its slot is identified by length and prefix; the rest is hashed in full.
    alone = F.concat_ws(":", "bytes", "prefix")
    rows = keyed.join(F.broadcast(slots), "slot", "left").select(
        "id", "carried", F.when(F.col("shared"), F.sha2("text", 256)).otherwise(alone).alias("content")
    )
    groups = rows.groupBy("content").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "content").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("carried")[c].alias(c) for c in carry],
    )
