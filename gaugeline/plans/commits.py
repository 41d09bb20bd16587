"""Commit records for tables written in attempts.

A job writes its output into a fresh attempt folder, then adds a one-row
JSON record naming that folder under ``<table>/_commits``.  Readers only
follow records, so a crashed attempt is never visible and nothing written
earlier has to be deleted.  All access goes through Spark's own file
readers and writers, so the table may live on any file system the cluster
can reach.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT_SCHEMA = "seq long, attempt string, batch long, upto_us long, written_us long"


def commit_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "_commits")


def committed(spark: SparkSession, table_dir: str) -> list[dict]:
    """Commit records of a table, one per sequence number (the first written wins), in order."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(os.path.join(commit_dir(table_dir), "*")).collect()
    except AnalysisException:
        return []
    first: dict[int, dict] = {}
    for r in sorted(rows, key=lambda r: (r["seq"], r["written_us"])):
        first.setdefault(r["seq"], r.asDict())
    return [first[k] for k in sorted(first)]


def commit(spark: SparkSession, table_dir: str, seq: int, attempt: str, known: list[dict] | None = None, **fields) -> bool:
    """Record ``attempt`` as sequence ``seq`` unless that sequence is already committed.

    ``known`` are commit records the caller has just read, which saves
    reading them again.
    """
    records = committed(spark, table_dir) if known is None else known
    if any(r["seq"] == seq for r in records):
        return False
    record = {"seq": seq, "attempt": attempt, "batch": fields.get("batch"), "upto_us": fields.get("upto_us"),
              "written_us": int(time.time() * 1_000_000)}
    path = os.path.join(commit_dir(table_dir), f"{seq:012d}-{uuid.uuid4().hex[:12]}")
    spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)
    return True


def attempt_dir(table_dir: str, label: str) -> str:
    """A fresh folder for one attempt of a write."""
    return os.path.join(table_dir, f"{label}-{uuid.uuid4().hex[:12]}")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str):
    """The Parquet table at ``path`` read with ``schema`` (partition columns included), or an empty frame.

    Giving the schema keeps partition values typed as written: a host that
    looks like a number stays a string.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame], split_by: str | None = None) -> dict[str, DataFrame]:
    """Write tables together and commit them as the newest output of ``out_dir``.

    Readers see all of them or none; an earlier output stays until the new
    one is committed.  ``split_by`` gives each value of that column, where a
    table has it, a folder of its own.  Returns the written tables.
    """
    attempt = attempt_dir(out_dir, "run")
    for name, table in tables.items():
        writer = table.write.mode("errorifexists")
        if split_by in table.columns:
            writer = writer.partitionBy(split_by)
        writer.parquet(os.path.join(attempt, name))
    commit(spark, out_dir, len(committed(spark, out_dir)), attempt)
    return {name: published(spark, out_dir, name, table.schema) for name, table in tables.items()}


def published(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    """Table ``name`` of the newest committed output of ``out_dir``."""
    records = committed(spark, out_dir)
    if not records:
        raise FileNotFoundError(f"no committed output under {out_dir}")
    columns = schema.names
    return read_parquet_or_empty(spark, os.path.join(records[-1]["attempt"], name), schema).select(*columns)
