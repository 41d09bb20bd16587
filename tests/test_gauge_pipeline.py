"""The flagship chain against a row-by-row rendering of the same rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import plain, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_match_bruteforce(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want_points, want_ledger = bruteforce.pipeline(path)
    got = spark_rows(q.gauge_points(spark, path))
    assert got == sorted((tuple(plain(x) for x in r) for r in want_points), key=repr)
    ledger = q.failure_ledger(spark, path).filter(F.col("stage") == "poll")
    got_ledger = sorted((int(r["key"]), r["reason"]) for r in ledger.collect())
    assert got_ledger == sorted((int(k), r) for k, r in want_ledger)


def test_every_poll_accounted_once(spark, sf001):
    points = q.gauge_points(spark, sf001).select(F.col("poll_id").cast("string").alias("key"))
    ledger = q.failure_ledger(spark, sf001).filter(F.col("stage") == "poll").select("key")
    both = points.unionByName(ledger)
    polls = spark.read.parquet(os.path.join(sf001, "polls.parquet")).select("poll_id").distinct()
    assert both.count() == both.distinct().count() == polls.count()
