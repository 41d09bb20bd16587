"""Queries that plain SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gaugeline.operators import catalog, reports
from gaugeline.plans import queries as q
from tests.helpers import duck_rows, spark_rows

TABLES = ("targets", "watchlist_lines", "mapping_files", "polls", "captures")

CASES = [
    ("watchlist_scan", q.watchlist_scan, catalog.WATCHLIST_SCAN_SQL),
    ("oid_validate", q.oid_validate, catalog.OID_VALIDATE_SQL),
    ("watchlist_cap", q.watchlist_cap, catalog.WATCHLIST_CAP_SQL),
    ("target_resolve", q.target_resolve, catalog.TARGET_RESOLVE_SQL),
    ("duplicate_target_hosts", q.duplicate_target_hosts, reports.DUPLICATE_TARGET_HOSTS_SQL),
    ("orphan_captures", q.orphan_captures, reports.ORPHAN_CAPTURES_SQL),
    ("capture_quality_daily", q.capture_quality_daily, reports.CAPTURE_QUALITY_DAILY_SQL),
    ("request_id_reuse", q.request_id_reuse, reports.REQUEST_ID_REUSE_SQL),
]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    path = os.path.join(data_root, folder)
    got = query(spark, path)
    cols = got.columns
    assert spark_rows(got, cols) == duck_rows(_duck(path), sql, cols)
