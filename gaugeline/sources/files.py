"""Readers for the text files a fleet is configured with.

OID list files and mapping files usually live as plain files next to the
poller.  These readers turn a folder (or glob) of them into the
``watchlist_lines`` and ``mapping_files`` tables the operators take; each
file is read whole by one task, so line numbers follow file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def watchlist_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(watchlist_id, line_no, line)`` row per physical line of each OID list file.

    ``watchlist_id`` is the file's path; a final newline does not start
    another line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("watchlist_id"), F.split(F.col("value"), "\n", -1).alias("_lines")
    )
    parts = files.select(
        "watchlist_id", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("pos", "line")
    )
    last_empty = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return parts.filter(~last_empty).select(
        "watchlist_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def mapping_files_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(mapping_id, body)`` row per mapping file, ``mapping_id`` being the file's path."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("mapping_id"), F.col("value").alias("body")
    )
