"""Batch jobs that write tables: the export cycle, capture ingest, delivery and replays.

Each job takes table locations and an output folder.  Outputs are written
to a fresh folder per attempt and made visible by a commit record written
afterwards (``plans.commits``); readers only look at committed folders, so
a crashed attempt leaves nothing half-visible and a rerun never duplicates
rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.timecols import utc_day
from gaugeline.operators import catalog, gauges, ledger, otlp, responses
from gaugeline.plans.commits import attempt_dir as _attempt_dir
from gaugeline.plans.commits import commit, committed, publish, read_parquet_or_empty
from gaugeline.plans.fleet import Fleet
from gaugeline.session import new_work_dir
from gaugeline.sources.tables import CAPTURES, POLLS, Tables, table_path
from gaugeline.streaming.polls import EXPORT_COLUMNS, EXPORT_SCHEMA, addressed_documents

# Export cycle.


RESULT_COLUMNS = (
    "poll_id", "target_id", "name", "unit", "value", "time_unix_nano", "reason", "attempts", "value_tag", "oid",
)


def fleet_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The whole batch cycle: validate inputs, render documents per endpoint, write the ledger.

    Every poll is decoded and settled once, into a ``poll_results`` table
    written under a fresh attempt folder of ``out_dir``; documents (sorted by
    endpoint scheme, host, port and path) and the full ledger are
    then derived from that table, and the attempt is committed.  A rerun on
    the same input writes the same rows to a new attempt and becomes the
    committed output; nothing is appended twice.  Returns the committed
    documents.
    """
    f = Fleet(spark, tables_dir)
    attempt = _attempt_dir(out_dir, "cycle")
    results_path = os.path.join(attempt, "poll_results")
    f.point_rows.select(*RESULT_COLUMNS).write.mode("errorifexists").parquet(results_path)
    results = spark.read.parquet(results_path)
    points = results.filter(F.col("reason").isNull()).select(*gauges.POINT_COLUMNS)
    docs = addressed_documents(points, f.targets)
    valid_ids = gauges.sized_broadcast(f.targets.filter(F.col("reason").isNull()).select("target_id"))
    unaddressed = points.join(valid_ids, "target_id", "left_anti")
    parts = f.ledger_parts()[:-1] + [ledger.poll_rejects(results), ledger.export_rejects(unaddressed)]
    # Sorted by endpoint rather than in a folder for each, so the number of files follows the data.
    by_endpoint = ["endpoint_scheme", "endpoint_host", "endpoint_port", "endpoint_path", "poll_id"]
    docs.repartitionByRange(*by_endpoint).sortWithinPartitions(*by_endpoint).write.mode("errorifexists").parquet(
        os.path.join(attempt, "documents")
    )
    ledger.failure_ledger(*parts).write.mode("errorifexists").parquet(os.path.join(attempt, "ledger"))
    commit(spark, out_dir, len(committed(spark, out_dir)), attempt)
    return read_export(spark, out_dir)


def _latest_attempt(spark: SparkSession, table_dir: str) -> str:
    records = committed(spark, table_dir)
    if not records:
        raise FileNotFoundError(f"no committed output under {table_dir}")
    return records[-1]["attempt"]


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed documents of the newest export cycle."""
    path = os.path.join(_latest_attempt(spark, out_dir), "documents")
    return read_parquet_or_empty(spark, path, EXPORT_SCHEMA).select(*EXPORT_COLUMNS)


def read_export_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed failure ledger of the newest export cycle."""
    return spark.read.parquet(os.path.join(_latest_attempt(spark, out_dir), "ledger"))


def fleet_export_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export cycle into a fresh folder under the checkpoint root."""
    return fleet_export(spark, tables_dir, new_work_dir(spark, "fleet_export"))


def endpoint_load_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-endpoint load of a fresh export cycle."""
    from gaugeline.operators import reports

    exported = fleet_export(spark, tables_dir, new_work_dir(spark, "endpoint_load"))
    return reports.endpoint_load(Fleet(spark, tables_dir).targets, exported)


# Delivery.


def otlp_delivery(spark: SparkSession, tables_dir: str, transport, out_dir: str) -> DataFrame:
    """Post a fleet's documents once each through ``transport`` and return the written receipts."""
    f = Fleet(spark, tables_dir)
    documents = otlp.addressed(f.points, catalog.collector_endpoints(f.tables.targets))
    return publish(spark, out_dir, {"receipts": otlp.deliver(documents, transport).select(*otlp.RECEIPT_COLUMNS)})["receipts"]


# Capture ingest.

CLEAN_COLUMNS = ("poll_id", "attempt", "target_id", "recv_ts", "ingest_ts", "payload", "day")


def ingest_captures(spark: SparkSession, captures_path: str, polls_path: str, table_dir: str) -> dict:
    """Load capture rows ingested since the last committed run into the clean table.

    Rows identical in every column count once, whenever they arrive.  A row is
    quarantined as ``unknown_poll`` (no such poll), ``bad_attempt`` (attempt
    outside 0..retries) or ``conflict`` (same poll and attempt as another row
    that differs elsewhere, in this run or an earlier one).  A clean row that
    a later run contradicts counts as quarantined from then on, and rows held
    back as ``unknown_poll`` are judged again once their poll is in the log, so
    the tables don't depend on how captures and polls were split into runs.
    Clean rows get ``day``, the UTC date of ``recv_ts``, and are written
    partitioned by it.  Each run writes new folders and then commits them with
    the ingest time it reached, so a crashed run is simply redone.
    """
    runs = committed(spark, table_dir)
    upto = runs[-1]["upto_us"] if runs else None
    src = spark.read.schema(CAPTURES).parquet(captures_path)
    if upto is not None:
        src = src.filter(F.col("ingest_ts") >= F.timestamp_micros(F.lit(upto)))
    hi = src.agg(F.max(F.unix_micros("ingest_ts")).alias("hi")).first()["hi"]
    hi = upto if hi is None else hi
    if hi is None:
        return {"attempt": None}
    # Dealt by poll once; finding repeats, conflicts and each row's poll then needs no further shuffle.
    batch = responses.distinct_captures(src.filter(F.col("ingest_ts") <= F.timestamp_micros(F.lit(hi))))
    polls = spark.read.schema(POLLS).parquet(polls_path).select("poll_id", "retries")
    polls = polls.groupBy("poll_id").agg(F.max("retries").alias("retries"))

    clash = F.lit(False)
    if runs:
        # A row seen before has the same ingest time, so only rows of the last one can come again.
        again = _stored_rows(spark, table_dir).filter(F.col("ingest_ts") >= F.timestamp_micros(F.lit(upto)))
        held = _held_rows(spark, table_dir)
        batch = batch.subtract(again.select(*batch.columns)).unionByName(held.join(polls, "poll_id", "left_semi"))
        if batch.isEmpty():
            return {"attempt": None}
        judged = _stored_rows(spark, table_dir).join(held.select("poll_id").distinct(), "poll_id", "left_anti")
        seen = judged.select("poll_id", "attempt").distinct().withColumn("_seen", F.lit(True))
        batch = batch.join(seen, ["poll_id", "attempt"], "left")
        clash = F.coalesce(F.col("_seen"), F.lit(False))
    keyed = batch.withColumn("_rows_per_key", F.count("*").over(Window.partitionBy("poll_id", "attempt")))
    j = keyed.join(polls, "poll_id", "left")
    reason = (
        F.when(F.col("retries").isNull(), F.lit("unknown_poll"))
        .when((F.col("attempt") < 0) | (F.col("attempt") > F.col("retries")), F.lit("bad_attempt"))
        .when((F.col("_rows_per_key") > 1) | clash, F.lit("conflict"))
    )
    j = j.withColumn("reason", reason)
    cols = [c for c in CLEAN_COLUMNS if c != "day"]
    attempt = _attempt_dir(table_dir, "run")
    good = j.filter(F.col("reason").isNull()).select(*cols, utc_day(F.col("recv_ts")).alias("day"))
    good.write.mode("errorifexists").partitionBy("day").parquet(os.path.join(attempt, "clean"))
    j.filter(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("errorifexists").parquet(
        os.path.join(attempt, "quarantine")
    )
    commit(spark, table_dir, len(runs), attempt, upto_us=int(hi))
    return {"attempt": attempt}


def _committed_paths(spark: SparkSession, table_dir: str, part: str) -> list[str]:
    return [os.path.join(r["attempt"], part) for r in committed(spark, table_dir)]


_CLEAN_SCHEMA = "poll_id long, attempt int, target_id long, recv_ts timestamp, ingest_ts timestamp, payload binary, day date"


_QUARANTINE_SCHEMA = _CLEAN_SCHEMA.replace("day date", "reason string")


def _written(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """One part of every committed run, as it was written."""
    out = spark.createDataFrame([], schema)
    for p in _committed_paths(spark, table_dir, part):
        out = out.unionByName(read_parquet_or_empty(spark, p, schema))
    return out


def _stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every capture row stored so far, clean or quarantined."""
    clean = _written(spark, table_dir, "clean", _CLEAN_SCHEMA).drop("day")
    return clean.unionByName(_written(spark, table_dir, "quarantine", _QUARANTINE_SCHEMA).drop("reason"))


def _quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined rows, without those held back until their poll came."""
    rows = _written(spark, table_dir, "quarantine", _QUARANTINE_SCHEMA)
    # All of a poll's rows are judged together, so any other verdict on one shows that the poll is known.
    clean = _written(spark, table_dir, "clean", _CLEAN_SCHEMA).select("poll_id")
    known = clean.unionByName(rows.filter(F.col("reason") != "unknown_poll").select("poll_id")).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, "poll_id", "left").filter(F.col("_known").isNull() | (F.col("reason") != "unknown_poll")).drop("_known")


def _held_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows that still wait for their poll."""
    return _quarantined(spark, table_dir).filter(F.col("reason") == "unknown_poll").drop("reason")


def _contradicted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Polls' attempts that some run found in conflict."""
    rows = _written(spark, table_dir, "quarantine", _QUARANTINE_SCHEMA).filter(F.col("reason") == "conflict")
    return rows.select("poll_id", "attempt").distinct()


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean capture table: every committed run's rows that no later run contradicts."""
    rows = _written(spark, table_dir, "clean", _CLEAN_SCHEMA)
    if len(committed(spark, table_dir)) > 1:
        rows = rows.join(_contradicted(spark, table_dir), ["poll_id", "attempt"], "left_anti")
    return rows.select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined capture rows with their reason, clean ones contradicted later among them."""
    withdrawn = _written(spark, table_dir, "clean", _CLEAN_SCHEMA).join(_contradicted(spark, table_dir), ["poll_id", "attempt"], "left_semi")
    return _quarantined(spark, table_dir).select(*withdrawn.drop("day").columns, "reason").unionByName(withdrawn.drop("day").withColumn("reason", F.lit("conflict")))


def capture_ingest_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a fleet's captures into a fresh clean table and return it."""
    table_dir = new_work_dir(spark, "capture_ingest")
    ingest_captures(spark, table_path(tables_dir, "captures"), table_path(tables_dir, "polls"), table_dir)
    return read_clean(spark, table_dir)


_MICROS_PER_DAY = 86_400_000_000


# Replay of a window.


def to_epoch_micros(when) -> int:
    """Epoch microseconds of a UTC time given as text, a datetime (naive means UTC) or a number."""
    if isinstance(when, (int, float)):
        return int(when)
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    delta = when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def points_for_window(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Gauge points of the polls sent in ``[start, end)`` (UTC), whatever their captures' times.

    The window filter reaches the polls scan as pushed-down Parquet
    predicates.  Poll ids rise with time, so the smallest and largest id in
    the window do the same for the captures scan; a semi join then leaves
    exactly the window's polls.
    """
    t = Tables(spark, tables_dir)
    lo = F.timestamp_micros(F.lit(to_epoch_micros(start)))
    hi = F.timestamp_micros(F.lit(to_epoch_micros(end)))
    polls = t.polls.filter((F.col("poll_ts") >= lo) & (F.col("poll_ts") < hi))
    ids = polls.select("poll_id").distinct()
    first, last = polls.agg(F.min("poll_id"), F.max("poll_id")).first()
    caps = t.captures.filter(F.col("poll_id").between(first, last)).join(ids, "poll_id", "left_semi")
    resolved = responses.resolve_matched(responses.match_attempts(polls, responses.decoded_captures(caps)))
    return gauges.points_of(gauges.point_rows(resolved, Fleet(spark, tables_dir).mapping))


def points_for_first_full_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the first full UTC day of the poll log (the day after its first poll)."""
    first = Tables(spark, tables_dir).polls.agg(F.min(F.unix_micros("poll_ts")).alias("t")).first()["t"]
    day = 0 if first is None else (first // _MICROS_PER_DAY + 1) * _MICROS_PER_DAY
    return points_for_window(spark, tables_dir, day, day + _MICROS_PER_DAY)
