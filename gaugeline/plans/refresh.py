"""Keep points, poll failures and hourly rollups up to date as polls and captures come in.

Time is cut into periods, a UTC day by default.  A run takes in one period's
polls (by the time they were sent) and captures (by the time they landed), and
settles again only the polls that these concern.  Tables are stored by the
period of the poll; a run writes the periods it touches anew and leaves the rest
alone.  So reading a table costs the same after ten runs and after a thousand.

Each run's folder ends with a ``state`` record naming the current folder of every
period, then the run is committed.  A run that dies leaves nothing visible and is
done again; a committed one is never repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.timecols import nanos_to_hour
from gaugeline.operators import catalog, gauges, ledger, responses
from gaugeline.plans.commits import attempt_dir, commit, committed
from gaugeline.session import new_work_dir
from gaugeline.sources.tables import Tables

DAY_S = 86_400

#: Attempts whose poll isn't known yet lie under this period.
WAITING = -1

RESULTS = (
    "poll_id long, target_id long, name string, unit string, value double, time_unix_nano long, reason string, detail string, slot long"
)
ATTEMPTS = (
    "poll_id long, attempt int, recv_ts timestamp, status string, response_id long, error_status long, error_index long, "
    "oid string, value_tag int, int_value long, raw_value binary, slot long"
)
ROLLUP = "target_id long, name string, hour timestamp, n long, min_value double, max_value double, total double"
#: Polls and rows that a run added to the tables, took from them or changed.
COUNTS = (
    "polls", "points_added", "points_removed", "points_changed", "failures_added", "failures_removed", "failures_changed",
)
STATE = (
    "batch long, " + ", ".join(f"{name} long" for name in COUNTS) + ", waiting string, "
    "slots array<struct<slot: bigint, first_id: bigint, last_id: bigint, results: string, rollup: string, attempts: array<string>>>"
)


def _slot(time: Column, period_s: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(period_s * 1_000_000))


def _within(time: Column, slots: Iterable[int], period_s: int) -> Column:
    """Whether a time lies in one of the periods, as ranges that reach the Parquet scan."""
    found, slots = F.lit(False), sorted(slots)
    starts = [s for s in slots if s - 1 not in slots]
    ends = [s + 1 for s in slots if s + 1 not in slots]
    for start, end in zip(starts, ends):
        found |= (time >= F.timestamp_seconds(F.lit(start * period_s))) & (time < F.timestamp_seconds(F.lit(end * period_s)))
    return found


def _state(spark: SparkSession, attempt: str) -> dict:
    return spark.read.schema(STATE).json(os.path.join(attempt, "state")).first().asDict(recursive=True)


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _attempts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Decoded attempts of some runs, with ``part``, the period of their poll."""
    if not paths:
        return spark.createDataFrame([], f"{ATTEMPTS}, part long")
    stored = spark.read.schema(f"{ATTEMPTS}, run string, part long").option("basePath", os.path.dirname(paths[0]))
    return stored.parquet(*paths).drop("run")


def _write(rows: DataFrame, path: str) -> None:
    rows.withColumn("part", F.col("slot")).write.mode("errorifexists").partitionBy("part").parquet(path)


def _part(path: str, slot: int) -> str:
    return os.path.join(path, f"part={slot}")


def _changes(old: DataFrame, new: DataFrame, late: DataFrame, batch: int) -> DataFrame:
    """What became of each period's polls: ``COUNTS``, the range of their ids and the number of points now.

    Only polls of period ``batch`` and those in ``late`` can have changed.
    """
    before = late.withColumn("_late", F.lit(True)).join(old.join(late, "poll_id", "left_semi"), "poll_id", "left")
    both = new.alias("new").join(gauges.sized_broadcast(before).alias("old"), "poll_id", "left")
    known, was, now = F.col("old.slot").isNotNull(), F.col("old.reason"), F.col("new.reason")
    settled = (F.col("new.slot") == batch) | F.col("old._late").isNotNull()
    was_point, same = known & was.isNull(), F.lit(True)
    for column in gauges.POINT_COLUMNS[1:]:
        same &= F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    counts = (
        ~known, now.isNull() & ~was_point, now.isNotNull() & was_point, now.isNull() & was_point & ~same,
        now.isNotNull() & was.isNull(), now.isNull() & was.isNotNull(), now != was,
    )
    return both.groupBy("new.slot").agg(
        *[F.count_if(settled & c).alias(name) for name, c in zip(COUNTS, counts)],
        F.min("poll_id").alias("first_id"), F.max("poll_id").alias("last_id"), F.count_if(now.isNull()).alias("points"),
    )


def _hourly(points: DataFrame) -> DataFrame:
    """Each period's share of the hourly rollups."""
    hour = nanos_to_hour(F.col("time_unix_nano"))
    return points.groupBy("slot", "target_id", "name", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("value").alias("total")
    )


def _take_in(spark: SparkSession, t: Tables, mapping: DataFrame, table_dir: str, batch: int, last: dict | None, period_s: int) -> dict:
    """Bring the tables up to date with one period's polls and captures; returns the new state."""
    folder = attempt_dir(table_dir, f"run{batch}")
    kept = {s["slot"]: s for s in last["slots"]} if last else {}
    captures = t.captures.filter(_within(F.col("ingest_ts"), [batch], period_s))
    waiting = _attempts(spark, [last["waiting"]] if last else []).filter(F.col("part") == WAITING).drop("part", "slot")

    # Poll ids rise with time, so a few ranges of ids tell where to look for the polls that the attempts concern.
    ids = captures.select("poll_id", "recv_ts").unionByName(waiting.select("poll_id", "recv_ts"))
    ranges = ids.groupBy(_slot(F.col("recv_ts"), period_s)).agg(F.min("poll_id"), F.max("poll_id")).collect()
    near = {s for s, k in kept.items() if any(low <= k["last_id"] and high >= k["first_id"] for _, low, high in ranges)}
    sent = t.polls.withColumn("slot", _slot(F.col("poll_ts"), period_s))
    known = sent.filter(_within(F.col("poll_ts"), {*near, batch}, period_s)).select("poll_id", "slot").dropDuplicates(["poll_id"])

    decoded = responses.decode_payloads(captures).select(*waiting.columns)
    new = responses.distinct_captures(decoded.unionByName(waiting)).join(known.hint("merge"), "poll_id", "left")
    attempts_path = os.path.join(table_dir, "attempts", f"run={os.path.basename(folder)}")
    _write(new.withColumn("slot", F.coalesce("slot", F.lit(WAITING))), attempts_path)

    # Of earlier periods only the polls with new attempts are settled again, mostly a few late ones.
    fresh = _attempts(spark, [attempts_path]).filter(~F.col("part").isin(WAITING, batch))
    touched = {r.part for r in fresh.select("part").distinct().collect()}
    late = gauges.sized_broadcast(fresh.select("poll_id").distinct())
    earlier = sorted({path for s in touched for path in kept[s]["attempts"]})
    attempts = _attempts(spark, [*earlier, attempts_path])
    again = attempts.filter(F.col("part").isin([*touched])).join(late, "poll_id", "left_semi")
    seen = responses.distinct_captures(attempts.filter(F.col("part") == batch).unionByName(again).drop("slot", "part"))
    concerned = sent.filter(_within(F.col("poll_ts"), [batch], period_s)).unionByName(
        sent.filter(_within(F.col("poll_ts"), touched, period_s)).join(late, "poll_id", "left_semi").select(*sent.columns)
    )
    resolved = responses.resolve_matched(responses.match_attempts(concerned.drop("slot"), seen))
    rows = gauges.point_rows(resolved.withColumn("slot", _slot(F.col("poll_ts"), period_s)), mapping)
    settled = rows.select(*gauges.POINT_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), ledger.poll_detail()).alias("detail"), "slot")

    old = _read(spark, RESULTS, [kept[s]["results"] for s in sorted(touched)])
    results_path, rollup_path = os.path.join(folder, "results"), os.path.join(folder, "rollup")
    _write(old.join(late, "poll_id", "left_anti").unionByName(settled), results_path)
    results = _read(spark, RESULTS, [results_path])
    _write(_hourly(results.filter(F.col("reason").isNull())), rollup_path)

    counts = dict.fromkeys(COUNTS, 0)
    for row in _changes(old, results, late, batch).collect():
        before = kept.get(row.slot, {"attempts": []})
        kept[row.slot] = {
            "slot": row.slot, "first_id": row.first_id, "last_id": row.last_id, "results": _part(results_path, row.slot),
            "rollup": _part(rollup_path, row.slot) if row.points else None, "attempts": [*before["attempts"], attempts_path],
        }
        counts = {name: n + row[name] for name, n in counts.items()}
    state = {"batch": batch, **counts, "waiting": attempts_path, "slots": [kept[s] for s in sorted(kept)]}
    spark.createDataFrame([state], STATE).coalesce(1).write.mode("errorifexists").json(os.path.join(folder, "state"))
    commit(spark, table_dir, batch, folder, batch=batch)
    return state


def refresh(spark: SparkSession, tables_dir: str, table_dir: str, period_s: int = DAY_S, stop_after: int | None = None) -> int:
    """Take in every period that isn't committed yet, in order; returns how many there were.

    Afterwards the tables under ``table_dir`` equal those that a full run over
    the same polls and captures would give.  ``stop_after`` ends after so many.
    """
    t = Tables(spark, tables_dir)
    times = t.polls.select(_slot(F.col("poll_ts"), period_s).alias("slot")).unionByName(t.captures.select(_slot(F.col("ingest_ts"), period_s).alias("slot")))
    records = committed(spark, table_dir)
    done = {r["seq"] for r in records}
    due = sorted({r.slot for r in times.distinct().collect()} - done)[:stop_after]
    mapping = catalog.mapping_scan(t.mapping_files).persist()
    state = _state(spark, records[-1]["attempt"]) if records else None
    for batch in due:
        state = _take_in(spark, t, mapping, table_dir, batch, state, period_s)
    mapping.unpersist()
    return len(due)


def _current(spark: SparkSession, table_dir: str, table: str, schema: str) -> DataFrame:
    records = committed(spark, table_dir)
    slots = _state(spark, records[-1]["attempt"])["slots"] if records else []
    return _read(spark, schema, [s[table] for s in slots if s[table]])


def read_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored gauge points."""
    return _current(spark, table_dir, "results", RESULTS).filter(F.col("reason").isNull()).select(*gauges.POINT_COLUMNS)


def read_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored ledger rows of polls without a point."""
    rejected = _current(spark, table_dir, "results", RESULTS).filter(F.col("reason").isNotNull())
    return rejected.select(F.lit("poll").alias("stage"), F.col("poll_id").cast("string").alias("key"), "reason", "detail")


def read_rollups(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored hourly rollups."""
    shares = _current(spark, table_dir, "rollup", ROLLUP)
    return shares.groupBy("target_id", "name", "hour").agg(
        F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
    )


def read_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each committed run of a table refreshed day by day has changed."""
    folders = [os.path.join(r["attempt"], "state") for r in committed(spark, table_dir)]
    runs = spark.read.schema(STATE).json(folders) if folders else spark.createDataFrame([], STATE)
    return runs.select(F.date_from_unix_date(F.col("batch").cast("int")).alias("day"), *COUNTS)


def daily_refresh_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in a fleet's history day by day into fresh tables and return what each day changed."""
    table_dir = new_work_dir(spark, "daily_refresh")
    refresh(spark, tables_dir, table_dir)
    return read_runs(spark, table_dir)


def points_upsert_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a fleet's captures day by day into a fresh points table and return it."""
    table_dir = new_work_dir(spark, "points_upsert")
    refresh(spark, tables_dir, table_dir)
    return read_points(spark, table_dir)
