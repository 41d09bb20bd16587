"""Reports on points and poll fates against plain pandas over the row-by-row pipeline."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import rows_of, spark_rows


@pytest.fixture(scope="module")
def truth(data_root):
    path = os.path.join(data_root, "sf0.001")
    points, ledger = bruteforce.pipeline(path)
    pts = pd.DataFrame(points, columns=["poll_id", "target_id", "name", "unit", "value", "time_unix_nano"])
    led = pd.DataFrame(ledger, columns=["poll_id", "reason"])
    polls = pd.read_parquet(os.path.join(path, "polls.parquet")).drop_duplicates("poll_id")
    return path, pts, led, polls


def test_poll_outcome_counts(spark, truth):
    path, pts, led, polls = truth
    fate = pd.concat([pts[["poll_id"]].assign(fate="point"), led.rename(columns={"reason": "fate"})])
    want = fate.merge(polls[["poll_id", "target_id"]], on="poll_id").groupby(["target_id", "fate"]).size()
    want = want.rename("polls").reset_index()
    assert spark_rows(q.poll_outcome_counts(spark, path)) == rows_of(want, ["target_id", "fate", "polls"])


def test_latest_gauges(spark, truth):
    path, pts, _, _ = truth
    s = pts.sort_values(["time_unix_nano", "poll_id"])
    last = s.groupby(["target_id", "name"]).tail(1)
    counts = pts.groupby(["target_id", "name"]).size().rename("points").reset_index()
    want = last.merge(counts, on=["target_id", "name"])
    cols = ["target_id", "name", "unit", "value", "time_unix_nano", "poll_id", "points"]
    assert spark_rows(q.latest_gauges(spark, path), cols) == rows_of(want, cols)


def test_point_gaps(spark, truth):
    path, pts, _, _ = truth
    targets = q.target_resolve(spark, path).toPandas()[["target_id", "interval_s"]]
    interval = {t: (i if i > 0 else 10) for t, i in zip(targets["target_id"], targets["interval_s"])}
    rows = []
    for (t, n), g in pts.sort_values(["time_unix_nano", "poll_id"]).groupby(["target_id", "name"]):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None:
                gap = (r.time_unix_nano - prev.time_unix_nano) / 1e9
                if gap > 3 * interval.get(t, 10):
                    rows.append((t, n, prev.poll_id, r.poll_id, gap))
            prev = r
    want = pd.DataFrame(rows, columns=["target_id", "name", "from_poll_id", "to_poll_id", "gap_s"])
    cols = list(want.columns)
    assert spark_rows(q.point_gaps(spark, path), cols) == rows_of(want, cols)


def test_outage_intervals(spark, truth):
    path, _, led, polls = truth
    down = set(led[~led["reason"].isin(["unsupported_type", "non_finite"])]["poll_id"])
    rows = []
    for t, g in polls.sort_values(["poll_ts", "poll_id"]).groupby("target_id"):
        run = []
        for r in list(g.itertuples(index=False)) + [None]:
            if r is not None and r.poll_id in down:
                run.append(r)
                continue
            if len(run) >= 3:
                rows.append((t, run[0].poll_id, run[0].poll_ts, run[-1].poll_ts, len(run)))
            run = []
    want = pd.DataFrame(rows, columns=["target_id", "first_poll_id", "start_ts", "end_ts", "polls"])
    cols = list(want.columns)
    assert spark_rows(q.outage_intervals(spark, path), cols) == rows_of(want, cols)


def test_top_failing_targets(spark, truth):
    path, pts, _, polls = truth
    has_point = set(pts["poll_id"])
    g = polls.assign(failed=~polls["poll_id"].isin(has_point)).groupby("target_id").agg(
        failed=("failed", "sum"), polls=("poll_id", "size")
    ).reset_index()
    g = g[g["failed"] > 0].sort_values(["failed", "target_id"], ascending=[False, True]).head(100)
    g["rank"] = range(1, len(g) + 1)
    cols = ["rank", "target_id", "failed", "polls"]
    assert spark_rows(q.top_failing_targets(spark, path), cols) == rows_of(g, cols)


def test_metric_catalog(spark, truth):
    path, pts, _, _ = truth
    got = {r["name"]: r for r in q.metric_catalog(spark, path).collect()}
    for name, g in pts.groupby("name"):
        r = got[name]
        assert list(r["units"]) == sorted(set(g["unit"]))
        assert (r["targets"], r["points"]) == (g["target_id"].nunique(), len(g))
        assert (r["first_time_unix_nano"], r["last_time_unix_nano"]) == (g["time_unix_nano"].min(), g["time_unix_nano"].max())
    assert len(got) == pts["name"].nunique()
