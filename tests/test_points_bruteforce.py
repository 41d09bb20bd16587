"""Point-based reports against plain pandas over the row-by-row pipeline."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import rows_of, spark_rows


@pytest.fixture(scope="module")
def data(data_root):
    path = os.path.join(data_root, "sf0.001")
    points, _ = bruteforce.pipeline(path)
    pts = pd.DataFrame(points, columns=["poll_id", "target_id", "name", "unit", "value", "time_unix_nano"])
    res = bruteforce.resolved_table(path)
    files = pd.read_parquet(os.path.join(path, "mapping_files.parquet"))
    table, bad = bruteforce.mapping_table(files)
    full = pts.merge(res[["poll_id", "oid", "value_tag", "raw_value", "mapping_id"]], on="poll_id")
    full["mapped_name"] = [table.get((m, o), (None, None))[0] for m, o in zip(full["mapping_id"], full["oid"])]
    return path, pts, res, full, files, bad


def test_mapping_coverage(spark, data):
    path, _, _, full, files, bad = data
    rows = []
    for m, g in full[full["mapping_id"].notna()].groupby("mapping_id"):
        named = g["mapped_name"].fillna("") != ""
        rows.append((m, g["oid"].nunique(), g[named]["oid"].nunique(), len(g), int(named.sum()),
                     m in set(files["mapping_id"]) and m not in bad))
    want = pd.DataFrame(rows, columns=["mapping_id", "oids", "named", "points", "named_points", "file_ok"])
    cols = list(want.columns)
    assert spark_rows(q.mapping_coverage(spark, path), cols) == rows_of(want, cols)


def test_unmapped_metrics(spark, data):
    path, _, _, full, _, _ = data
    d = full[full["name"] == "snmp." + full["oid"]].copy()
    d["mapping_id"] = d["mapping_id"].fillna("\x00none")
    g = d.groupby(["mapping_id", "oid"]).agg(points=("poll_id", "size"), targets=("target_id", "nunique")).reset_index()
    g["mapping_id"] = g["mapping_id"].replace("\x00none", None)
    cols = ["mapping_id", "oid", "points", "targets"]
    assert spark_rows(q.unmapped_metrics(spark, path), cols) == rows_of(g, cols)


def test_text_zero_gauges(spark, data):
    path, _, _, full, _, _ = data
    s = full[full["value_tag"] == 4].copy()
    s["textless"] = [not bruteforce.text_number(bytes(r))[1] for r in s["raw_value"]]
    rows = []
    for o, g in s.groupby("oid"):
        if g["textless"].any():
            rows.append((o, int(g["textless"].sum()), len(g), g[g["textless"]]["target_id"].nunique()))
    want = pd.DataFrame(rows, columns=["oid", "textless", "points", "targets"])
    cols = list(want.columns)
    assert spark_rows(q.text_zero_gauges(spark, path), cols) == rows_of(want, cols)


def test_uptime_resets(spark, data):
    path, _, _, full, _, _ = data
    rows = []
    for (t, o), g in full[full["value_tag"] == 67].sort_values(["time_unix_nano", "poll_id"]).groupby(["target_id", "oid"]):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and r.value < prev.value:
                rows.append((t, o, r.poll_id, prev.value, r.value, r.time_unix_nano, prev.time_unix_nano))
            prev = r
    want = pd.DataFrame(rows, columns=["target_id", "oid", "poll_id", "prev_value", "value", "time_unix_nano", "prev_time_unix_nano"])
    cols = list(want.columns)
    assert spark_rows(q.uptime_resets(spark, path), cols) == rows_of(want, cols)


def test_silent_series(spark, data):
    path, pts, _, _, _, _ = data
    targets = q.target_resolve(spark, path).toPandas()
    interval = {t: (i if i > 0 else 10) for t, i in zip(targets["target_id"], targets["interval_s"])}
    newest = pts["time_unix_nano"].max()
    last = pts.groupby(["target_id", "name"])["time_unix_nano"].max().rename("last_time_unix_nano").reset_index()
    last["silent_s"] = (newest - last["last_time_unix_nano"]) / 1e9
    last = last[last["silent_s"] > 3 * last["target_id"].map(lambda t: interval.get(t, 10))]
    cols = ["target_id", "name", "last_time_unix_nano", "silent_s"]
    assert spark_rows(q.silent_series(spark, path), cols) == rows_of(last, cols)


def test_poll_schedule_drift(spark, data):
    path, _, res, _, _, _ = data
    targets = q.target_resolve(spark, path).toPandas().set_index("target_id")["interval_s"]
    rows = []
    for (t, o), g in res.sort_values(["poll_ts", "poll_id"]).groupby(["target_id", "requested_oid"]):
        ts = pd.to_datetime(g["poll_ts"], utc=True)
        gaps = ts.diff().dt.total_seconds().dropna()
        rows.append((t, o, len(g), gaps.mean() if len(gaps) else None, gaps.max() if len(gaps) else None,
                     int(targets[t]) if t in targets.index else None))
    want = pd.DataFrame(rows, columns=["target_id", "requested_oid", "polls", "avg_gap_s", "max_gap_s", "interval_s"])
    cols = list(want.columns)
    assert spark_rows(q.poll_schedule_drift(spark, path), cols) == rows_of(want, cols)


def test_fleet_throughput_hourly(spark, data):
    path, pts, res, _, _, _ = data
    r = res.copy()
    r["hour"] = pd.to_datetime(r["poll_ts"], utc=True).dt.floor("h")
    r["point"] = r["poll_id"].isin(set(pts["poll_id"]))
    g = r.groupby("hour").agg(polls=("poll_id", "size"), captures=("attempts", "sum"), points=("point", "sum")).reset_index()
    g["failed"] = g["polls"] - g["points"]
    cols = ["hour", "polls", "captures", "points", "failed"]
    assert spark_rows(q.fleet_throughput_hourly(spark, path), cols) == rows_of(g, cols)


def test_gauge_rollup_hourly(spark, data):
    path, pts, _, _, _, _ = data
    p = pts.copy()
    p["hour"] = pd.to_datetime(p["time_unix_nano"] // 1000, unit="us", utc=True).dt.floor("h")
    g = p.groupby(["target_id", "name", "hour"]).agg(
        n=("value", "size"), min_value=("value", "min"), max_value=("value", "max"), avg_value=("value", "mean")
    ).reset_index()
    cols = list(g.columns)
    assert spark_rows(q.gauge_rollup_hourly(spark, path), cols) == rows_of(g, cols)
