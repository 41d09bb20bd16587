"""Delivery, its summary and backfill, and the live service, against plain renderings of the same rules."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import catalog
from gaugeline.plans import publishing
from gaugeline.sources.tables import Tables
from tests.helpers import spark_rows

# Made-up answers for the test, with the status that each stands for.
ANSWERS = [
    (b"HTTP/1.1 200 OK\r\n\r\n", 200), (b"HTTP/1.1 204 No Content\r\n\r\n", 204), (b"HTTP/1.1  503 Busy\r\n\r\n", 503),
    (b"HTTP/1.1 301 Moved\r\nLocation: x\r\n\r\n", 301), (b"HTTP/1.1 OK\r\n\r\n", 0), (b"HTTP/1.1 200", 200),
    (b"HTTP/1.1 20", -1), (b"http/1.1 200 OK\r\n", -1), (b"220 mail ready\r\n", -1), (b"", -1), (None, -1),
    (b"\x15\x03\x01\x00\x02\x02F\xff\xff\xff\xff\xff", -1),
]


def test_collectors_take_one_look_at_the_inventory(spark, sf001):
    """Joined with itself, a large inventory passed through the driver twice as often."""
    endpoints = catalog.collector_endpoints(Tables(spark, sf001).targets)
    assert "Join" not in endpoints._jdf.queryExecution().executedPlan().toString()
    urls = {r.target_id: r.endpoint_url for r in Tables(spark, sf001).targets.collect()}
    rows = endpoints.collect()
    assert rows and all(r.endpoint == urls[r.target_id] and r.endpoint_host in r.endpoint for r in rows)


@pytest.fixture(scope="module")
def answered(spark, sf001):
    return [r.asDict() for r in publishing.answered_documents(spark, sf001).collect()]


def test_summary_counts_every_receipt(spark, sf001, answered):
    want = defaultdict(lambda: [0, 0])
    for r in answered:
        hour = r["time_unix_nano"] // 3_600_000_000_000 * 3_600_000_000
        counts = want[r["endpoint"], hour, r["http_status"]]
        counts[0] += 1
        counts[1] += r["delivered"]
    rows = publishing.delivery_summary(spark, sf001).select(
        "endpoint", F.unix_micros("hour").alias("hour"), "http_status", "posted", "delivered", "failed"
    )
    assert spark_rows(rows) == sorted(((*k, n, ok, n - ok) for k, (n, ok) in want.items()), key=repr)
