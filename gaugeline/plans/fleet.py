"""One fleet's inputs and the shared stages built from them.

``Fleet`` reads the five tables of a directory and builds the stage
DataFrames lazily, once per object.  Reports that need the same stage get
the same plan object, so Spark can reuse its shuffles within one query.
Nothing here is cached in memory: each action reads the tables afresh.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import catalog, gauges, ledger, responses
from gaugeline.sources.tables import Tables


class Fleet:
    """Stage DataFrames of the fleet stored under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    # Inventory, watch lists and mapping files.
    @cached_property
    def targets(self) -> DataFrame:
        return catalog.target_resolve(self.tables.targets)

    @cached_property
    def scanned(self) -> DataFrame:
        return catalog.watchlist_scan(self.tables.watchlist_lines)

    @cached_property
    def validated(self) -> DataFrame:
        return catalog.oid_validate(self.scanned)

    @cached_property
    def capped(self) -> DataFrame:
        return catalog.watchlist_cap(self.validated)

    @cached_property
    def overflow(self) -> DataFrame:
        return catalog.watchlist_overflow_lines(self.validated)

    @cached_property
    def plan(self) -> DataFrame:
        return catalog.poll_plan(self.targets, self.capped)

    @cached_property
    def mapping(self) -> DataFrame:
        return catalog.mapping_scan(self.tables.mapping_files)

    @cached_property
    def bad_mappings(self) -> DataFrame:
        return catalog.bad_mapping_files(self.tables.mapping_files)

    # Replies and polls.
    @cached_property
    def polls(self) -> DataFrame:
        return responses.distinct_polls(self.tables.polls)

    @cached_property
    def decoded(self) -> DataFrame:
        return responses.decoded_captures(self.tables.captures)

    @cached_property
    def matched(self) -> DataFrame:
        return responses.match_attempts(self.tables.polls, self.decoded)

    @cached_property
    def resolved(self) -> DataFrame:
        return responses.resolve_matched(self.matched)

    @cached_property
    def point_rows(self) -> DataFrame:
        return gauges.point_rows(self.resolved, self.mapping)

    @cached_property
    def points(self) -> DataFrame:
        return gauges.points_of(self.point_rows)

    # Rejections.
    def catalog_ledger_parts(self) -> list[DataFrame]:
        return [
            ledger.target_rejects(self.targets),
            ledger.no_oid_rejects(catalog.targets_without_oids(self.targets, self.capped)),
            ledger.watchlist_rejects(self.validated, self.overflow),
            ledger.mapping_rejects(self.bad_mappings),
        ]

    def ledger_parts(self) -> list[DataFrame]:
        return [*self.catalog_ledger_parts(), ledger.poll_rejects(self.point_rows)]

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.failure_ledger(*self.ledger_parts())
