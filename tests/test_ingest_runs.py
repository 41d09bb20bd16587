"""Ingest, alias groups, mapping files and delivery on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import http.client
import os

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import catalog
from gaugeline.operators.components import connected_components
from gaugeline.plans import jobs
from gaugeline.sources.tables import CAPTURES, POLLS
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 3, 2)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# poll 1 is clean; poll 2's attempt is contradicted later, twice; poll 9 isn't in the log.
ROWS = [
    (1, 0, 5, at(1), at(1), b"a"),
    (2, 0, 5, at(1), at(1), b"b"),
    (2, 0, 5, at(1), at(2), b"b"),
    (2, 0, 5, at(1), at(2), b"c"),
    (9, 0, 5, at(1), at(2), None),
    (3, 7, 5, at(1), at(3), b"d"),
    (1, 0, 5, at(1), at(1), b"a"),
]


@pytest.mark.parametrize("cuts", [(), (1,), (2,), (1, 2)])
def test_ingest_does_not_depend_on_the_runs(spark, scratch_dir, cuts):
    polls = os.path.join(scratch_dir, "polls")
    spark.createDataFrame([(i, 5, None, "1.3.0", 1, 2, T0) for i in (1, 2, 3)], POLLS).write.parquet(polls)
    table = os.path.join(scratch_dir, "table")
    for n, upto in enumerate([*cuts, 9]):
        path = os.path.join(scratch_dir, f"captures{n}")
        spark.createDataFrame([r for r in ROWS if r[4] <= at(upto)], CAPTURES).write.parquet(path)
        jobs.ingest_captures(spark, path, polls, table)
    assert [(r.poll_id, r.attempt) for r in jobs.read_clean(spark, table).collect()] == [(1, 0)]
    bad = sorted((r.poll_id, r.reason) for r in jobs.read_quarantine(spark, table).collect())
    assert bad == [(2, "conflict")] * 3 + [(3, "bad_attempt"), (9, "unknown_poll")]


def test_clean_rows_of_one_run_are_read_without_a_shuffle(spark, scratch_dir):
    for name, schema, rows in (("polls", POLLS, [(1, 5, None, "1.3.0", 1, 2, T0)]), ("captures", CAPTURES, ROWS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
    jobs.ingest_captures(spark, f"{scratch_dir}/captures", f"{scratch_dir}/polls", f"{scratch_dir}/table")
    clean = jobs.read_clean(spark, f"{scratch_dir}/table")
    assert [r.poll_id for r in clean.collect()] == [1]
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(500, 501), (700, 700), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.union(apart), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(151)}, 500: 500, 501: 500, 700: 700}


def test_text_after_a_mapping_object_is_bad(spark):
    bodies = [("good", '{"1.3.0":{"name":"a"}}'), ("bracket", '{"1.3.0":{"name":"a"}}] junk'), ("brace", '{"1.3.0":{"name":"a"}}, "x": {}')]
    files = spark.createDataFrame(bodies, "mapping_id string, body string")
    assert {r.mapping_id for r in catalog.bad_mapping_files(files).collect()} == {"bracket", "brace"}


class Connection:
    """Stands in for a connection and fails like one whose other side doesn't speak HTTP; sends nothing."""

    sock = None

    def __init__(self, host, port, timeout):
        assert (host, port) == ("host.example", 80)

    def request(self, method, path, body, headers):
        assert method == "POST" and " " not in path

    def getresponse(self):
        raise http.client.BadStatusLine("220 mail.example ready")

    def close(self):
        pass


@pytest.mark.parametrize("late", [1, 2, 9])
def test_captures_wait_for_their_poll(spark, scratch_dir, late):
    """A poll that reaches the log after its captures is treated like one that was there before."""
    everything = [(i, 5, None, "1.3.0", 1, 2, T0) for i in (1, 2, 3, 9)]
    captures, tables = os.path.join(scratch_dir, "captures"), []
    spark.createDataFrame(ROWS, CAPTURES).write.parquet(captures)
    for name, logs in (("once", [everything]), ("later", [[p for p in everything if p[0] != late], everything, everything])):
        tables.append(os.path.join(scratch_dir, name))
        for n, polls in enumerate(logs):
            path = os.path.join(scratch_dir, f"{name}-polls{n}")
            spark.createDataFrame(polls, POLLS).write.parquet(path)
            jobs.ingest_captures(spark, captures, path, tables[-1])
    for read in (jobs.read_clean, jobs.read_quarantine):
        once, later = (spark_rows(read(spark, table)) for table in tables)
        assert once == later and once
