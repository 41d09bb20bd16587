"""Polls and decoded captures stored so that all rows of a poll lie together.

Every report decodes the captures and joins them to their polls, for which both
tables are shuffled by ``poll_id``.  Stored once in buckets of ``poll_id``, with the
captures decoded, they are joined where they lie.  That pays off from the second
report on.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import responses
from gaugeline.plans.commits import attempt_dir, commit, committed
from gaugeline.plans.fleet import Fleet

POLLS = "poll_id bigint, target_id bigint, mapping_id string, requested_oid string, request_id bigint, retries int, poll_ts timestamp"
ATTEMPTS = (
    "poll_id bigint, attempt int, recv_ts timestamp, status string, response_id bigint, error_status bigint, error_index bigint, "
    "oid string, value_tag int, int_value bigint, raw_value binary"
)


def store_in_buckets(spark: SparkSession, tables_dir: str, out_dir: str, buckets: int = 200) -> None:
    """Write a fleet's polls and decoded captures in buckets, as the newest output of ``out_dir``.

    Choose so many that a bucket fits a task's memory.  Identical rows are
    stored once.
    """
    fleet, attempt = Fleet(spark, tables_dir), attempt_dir(out_dir, "buckets")
    decoded = fleet.decoded.select("poll_id", "attempt", "recv_ts", *responses.DECODED_COLUMNS)
    for name, rows in (("polls", fleet.polls), ("attempts", decoded)):
        table = f"{name}_{uuid.uuid4().hex}"
        writer = rows.repartition(buckets, "poll_id").write.format("parquet").bucketBy(buckets, "poll_id").sortBy("poll_id")
        writer.option("path", os.path.join(attempt, name)).saveAsTable(table)
        spark.sql(f"DROP TABLE {table}")  # only its name goes; readers open the files by their place
    commit(spark, out_dir, len(committed(spark, out_dir)), attempt, batch=buckets)


class BucketedFleet(Fleet):
    """A fleet whose stages read what ``store_in_buckets`` wrote, and join it without a shuffle."""

    def __init__(self, spark: SparkSession, tables_dir: str, bucket_dir: str):
        super().__init__(spark, tables_dir)
        self.stored = committed(spark, bucket_dir)[-1]

    def _open(self, name: str, columns: str) -> DataFrame:
        folder, buckets = self.stored["attempt"], self.stored["batch"]
        table = f"{name}_{os.path.basename(folder).replace('-', '_')}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY (poll_id) SORTED BY (poll_id) "
            f"INTO {buckets} BUCKETS LOCATION '{os.path.join(folder, name)}'"
        )
        return self.spark.table(table)

    @cached_property
    def polls(self) -> DataFrame:
        return self._open("polls", POLLS)

    @cached_property
    def decoded(self) -> DataFrame:
        return self._open("attempts", ATTEMPTS)

    @cached_property
    def matched(self) -> DataFrame:
        return responses.match_attempts(self.polls, self.decoded, together=True)
