"""Physical-plan properties the design relies on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gaugeline.operators import gauges, responses
from gaugeline.plans import buckets
from gaugeline.plans import queries as q
from gaugeline.plans.fleet import Fleet
from gaugeline.sources.tables import Tables
from tests.helpers import spark_rows


def plan_text(df) -> str:
    df.limit(1).collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mapping_join_is_broadcast(spark, sf001):
    text = plan_text(q.gauge_points(spark, sf001))
    assert "BroadcastHashJoin [mapping_id" in text


def test_replies_join_polls_without_broadcasting_replies(spark, sf001):
    f = Fleet(spark, sf001)
    f.resolved.write.format("noop").mode("overwrite").save()
    text = f.resolved._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text


def test_capture_filters_reach_the_scan(spark, sf001):
    caps = Tables(spark, sf001).captures
    df = caps.filter(caps.poll_id > 10).select("poll_id", "attempt")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(poll_id), GreaterThan(poll_id,10)]" in text
    assert "ReadSchema: struct<poll_id:bigint,attempt:int>" in text


def test_window_replay_prunes_the_poll_scan(spark, sf001):
    from gaugeline.plans import jobs

    df = jobs.points_for_window(spark, sf001, "2026-03-04", "2026-03-05")
    text = plan_text(df)
    assert "GreaterThanOrEqual(poll_ts,2026-03-04" in text


def test_a_busy_mapping_entry_is_shared_by_tasks(spark):
    rows = spark.range(6000).selectExpr("id AS poll_id", "if(id % 3 = 0, NULL, 'busy') AS mapping_id", "'1.3.0' AS oid")
    mapping = spark.createDataFrame([("busy", "1.3.0", "n", "u"), ("other", "1.3.0", "x", "y")], "mapping_id string, oid string, name string, unit string")
    small = gauges.join_mapping(rows, mapping)
    shuffled = gauges.join_mapping(rows, mapping, max_rows=1)
    assert spark_rows(small) == spark_rows(shuffled, small.columns)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = shuffled.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("mapped_name").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r.n for r in tasks) == 4000 and max(r.n for r in tasks) < 2000


def test_polls_and_captures_in_buckets_need_no_shuffle(spark, sf001, scratch_dir):
    buckets.store_in_buckets(spark, sf001, scratch_dir, buckets=6)
    fleet = buckets.BucketedFleet(spark, sf001, scratch_dir)
    assert "Exchange" not in plan_text(fleet.resolved)
    # Read as they come, either table is shuffled once.
    assert plan_text(Fleet(spark, sf001).resolved).split("Initial Plan")[0].count("Exchange hashpartitioning") == 2
    columns = ["poll_id", "target_id", "outcome", "winning_attempt", "recv_ts", "attempts", "oid", "raw_value"]
    assert spark_rows(fleet.resolved, columns) == spark_rows(Fleet(spark, sf001).resolved, columns)
