"""Drop lines that many documents share, such as menus and legal notices.

Hashes of lines are range-partitioned and sorted by document and position,
so a document's first use of a line is the row where the document changes.
The result is a run-length bitmap per document that says which of its lines
stay; texts are only read again to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.text import SPACE, ascii_lower, whole
from gaugeline.session import ensure_checkpointing

#: Each line's documents are dealt into so many bands, which sort apart from each
#: other, so that a line found everywhere doesn't land in one task.
BANDS = 64


def lines(text: Column) -> Column:
    return F.split(whole(text), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def keep_bitmaps(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """Run-length keep bitmaps of the documents that lose lines.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the one with the largest id.  Returns the
    id, ``text_hash``, ``n_lines``, ``n_dropped`` and ``runs``, an array of
    (``start``, ``length``) of the stretches of lines that stay.  Documents
    that lose nothing have no row.

    Rows with the same id count as one document; where their texts differ,
    ``text_hash`` tells the bitmaps apart.  Documents without an id neither
    count nor lose lines.
    """
    split = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.transform(lines(F.col(text_col)), line_key).alias("keys"),
    )
    found = (
        split.select("id", "text_hash", F.size("keys").alias("n_lines"), F.posexplode("keys").alias("pos", "key"))
        .where(F.char_length("key") >= min_chars)
        # Two hashes with different seeds: 128 bits keep unequal lines apart.
        .select(
            F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
            F.pmod(F.xxhash64("id"), F.lit(BANDS)).alias("band"), "id", "text_hash", "n_lines", "pos",
        )
    )
    # Both branches below start from these small rows, not from the texts.
    ensure_checkpointing(docs.sparkSession)
    ranged = found.checkpoint().repartitionByRange("h1", "h2", "band")
    stream = Window.partitionBy("h1", "h2", "band").orderBy(F.col("id").desc(), "pos")
    first = ranged.withColumn("first", ~F.col("id").eqNullSafe(F.lag("id").over(stream)))
    shared = (
        first.where("first")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = ranged.join(shared, ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
    gone = dropped.groupBy("id", "text_hash", "n_lines").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    starts = F.concat(F.array(F.lit(0)), F.transform("gone", lambda p: p + 1))
    ends = F.concat("gone", F.array("n_lines"))
    runs = F.filter(
        F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length"))),
        lambda run: run["length"] > 0,
    )
    return gone.select(
        F.col("id").alias(id_col), "text_hash", "n_lines", F.size("gone").alias("n_dropped"), runs.alias("runs")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut each document down to the lines that stay.

    Returns one row per input row: ``row`` (all its columns), ``kept_text``,
    ``n_lines`` (before) and ``n_dropped``.  A document whose lines all go
    keeps an empty text.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        whole(F.col(text_col)).alias("text"),
    )
    cuts = bitmaps.select(F.col(id_col).alias("id"), "text_hash", "n_dropped", "runs")
    stay = F.transform("runs", lambda run: F.slice("lines", run["start"] + 1, run["length"]))
    return (
        rows.join(cuts, ["id", "text_hash"], "left")
        .withColumn("lines", lines(F.col("text")))
        .select(
            "row",
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stay), "\n")).alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
