"""Tables refreshed period by period equal a full run over the same polls and captures, after every run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gaugeline.plans import queries as q
from gaugeline.plans import refresh
from gaugeline.sources.tables import Tables
from tests.helpers import spark_rows

PERIOD_S = 3 * 86_400


def stored(spark, table: str) -> tuple[list, list, list]:
    return tuple(spark_rows(read(spark, table)) for read in (refresh.read_points, refresh.read_failures, refresh.read_rollups))


def full(spark, folder: str) -> tuple[list, list, list]:
    failures = q.failure_ledger(spark, folder).filter("stage = 'poll'")
    return spark_rows(q.gauge_points(spark, folder)), spark_rows(failures), spark_rows(q.gauge_rollup_hourly(spark, folder))


def test_every_run_leaves_what_a_full_run_gives(spark, sf001, scratch_dir):
    table, t = os.path.join(scratch_dir, "table"), Tables(spark, sf001)
    slot = lambda time: F.floor(F.unix_micros(time) / (PERIOD_S * 1_000_000))
    first = t.polls.agg(F.min(slot("poll_ts"))).first()[0]

    before: dict = {}
    for run in range(10):
        if not refresh.refresh(spark, sf001, table, PERIOD_S, stop_after=1):
            break
        # The same history up to now, as if it were all there is.
        upto = os.path.join(scratch_dir, f"upto{run}")
        t.polls.filter(slot("poll_ts") <= first + run).write.parquet(f"{upto}/polls.parquet")
        t.captures.filter(slot("ingest_ts") <= first + run).write.parquet(f"{upto}/captures.parquet")
        for name in ("mapping_files", "watchlist_lines", "targets"):
            os.symlink(f"{sf001}/{name}.parquet", f"{upto}/{name}.parquet")
        tables = stored(spark, table)
        assert tables == full(spark, upto)

        points, failures = {r[0]: r[1:] for r in tables[0]}, {int(r[1]): r[2] for r in tables[1]}
        was_point, was_failure = before.get("points", {}), before.get("failures", {})
        counts = refresh.read_runs(spark, table).orderBy("day").collect()[-1].asDict()
        assert counts["polls"] == len((points.keys() | failures.keys()) - was_point.keys() - was_failure.keys())
        for name, now, was in (("points", points, was_point), ("failures", failures, was_failure)):
            assert counts[f"{name}_added"] == len(now.keys() - was.keys())
            assert counts[f"{name}_removed"] == len(was.keys() - now.keys())
            assert counts[f"{name}_changed"] == sum(now[k] != was[k] for k in now.keys() & was.keys())
        before = {"points": points, "failures": failures}
    assert run >= 3
    assert refresh.refresh(spark, sf001, table, PERIOD_S) == 0
    assert stored(spark, table) == full(spark, sf001)


def test_captures_wait_for_a_later_poll(spark, sf001, scratch_dir):
    """Captures made up to land a day before their poll is sent."""
    feed, table, t = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "table"), Tables(spark, sf001)
    early = t.captures.withColumn("ingest_ts", F.when(F.col("poll_id") % 5 == 0, F.col("ingest_ts") - F.expr("INTERVAL 2 DAYS")).otherwise(F.col("ingest_ts")))
    early.write.parquet(f"{feed}/captures.parquet")
    for name in ("polls", "mapping_files", "watchlist_lines", "targets"):
        os.symlink(f"{sf001}/{name}.parquet", f"{feed}/{name}.parquet")
    refresh.refresh(spark, feed, table, PERIOD_S)
    assert stored(spark, table)[:2] == full(spark, feed)[:2]


def test_an_unknown_poll_rewrites_no_earlier_period(spark, sf001, scratch_dir):
    """The captures are made up: each day has one of a known poll and one of a poll older than any in the log."""
    feed, table, t = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "table"), Tables(spark, sf001)
    first = t.polls.agg(F.min(F.floor(F.unix_micros("poll_ts") / (PERIOD_S * 1_000_000)))).first()[0]
    polls = t.polls.filter(F.unix_micros("poll_ts") < (first + 2) * PERIOD_S * 1_000_000)
    polls.write.parquet(f"{feed}/polls.parquet")
    unknown = polls.withColumn("day", F.floor(F.unix_micros("poll_ts") / (PERIOD_S * 1_000_000))).groupBy("day").agg(F.max("poll_ts").alias("ts"), F.max_by("poll_id", "poll_ts").alias("id"))
    unknown.selectExpr("explode(array(1L, id)) AS poll_id", "0 AS attempt", "1L AS target_id", "ts AS recv_ts", "ts AS ingest_ts", "CAST(NULL AS BINARY) AS payload").write.parquet(f"{feed}/captures.parquet")
    os.symlink(f"{sf001}/mapping_files.parquet", f"{feed}/mapping_files.parquet")
    assert refresh.refresh(spark, feed, table, PERIOD_S) == 2
    state = refresh._state(spark, refresh.committed(spark, table)[-1]["attempt"])
    assert len({os.path.dirname(s["results"]) for s in state["slots"]}) == 2
