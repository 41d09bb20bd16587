"""Declared schemas and readers for the input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with an unexpected layout fails at read time rather than half-way
through a job, and Parquet column pruning applies from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("community", T.StringType()),
        T.StructField("watchlist_id", T.StringType()),
        T.StructField("mapping_id", T.StringType()),
        T.StructField("endpoint_url", T.StringType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("retries", T.IntegerType()),
        T.StructField("timeout_ms", T.IntegerType()),
    ]
)

WATCHLIST_LINES = T.StructType(
    [
        T.StructField("watchlist_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MAPPING_FILES = T.StructType(
    [
        T.StructField("mapping_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("mapping_id", T.StringType()),
        T.StructField("requested_oid", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("retries", T.IntegerType()),
        T.StructField("poll_ts", T.TimestampType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

COLLECTOR_REPLIES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("response", T.BinaryType()),
    ]
)

FEED_CLOCK = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("clock_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "targets": TARGETS,
    "watchlist_lines": WATCHLIST_LINES,
    "mapping_files": MAPPING_FILES,
    "polls": POLLS,
    "captures": CAPTURES,
    "collector_replies": COLLECTOR_REPLIES,
    "feed_clock": FEED_CLOCK,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_pattern(tables_dir: str, name: str) -> str:
    """Pattern that matches only table ``name``: streams take a single file in no other way."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as a stream, its files in the order they were written."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_pattern(tables_dir, name))


class Tables:
    """The input tables of one fleet, read lazily from a directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def targets(self) -> DataFrame:
        return self._read("targets")

    @property
    def watchlist_lines(self) -> DataFrame:
        return self._read("watchlist_lines")

    @property
    def mapping_files(self) -> DataFrame:
        return self._read("mapping_files")

    @property
    def polls(self) -> DataFrame:
        return self._read("polls")

    @property
    def captures(self) -> DataFrame:
        return self._read("captures")

    @property
    def collector_replies(self) -> DataFrame:
        return self._read("collector_replies")
