"""Census, audit, grouping and load reports against plain Python renderings."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from gaugeline.operators import reports
from gaugeline.plans import jobs
from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import rows_of, spark_rows


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def decoded(path):
    caps = pd.read_parquet(os.path.join(path, "captures.parquet")).drop_duplicates(["poll_id", "attempt"])
    d = [bruteforce.decode(p) for p in caps["payload"]]
    caps = caps.assign(status=[x["status"] for x in d], community=[x.get("community") for x in d])
    return caps


def test_decode_status_census(spark, path, decoded):
    d = decoded.copy()
    d["day"] = pd.to_datetime(d["recv_ts"], utc=True).dt.date
    g = d.groupby(["day", "status"]).agg(attempts=("poll_id", "size"), targets=("target_id", "nunique")).reset_index()
    cols = ["day", "status", "attempts", "targets"]
    assert spark_rows(q.decode_status_census(spark, path), cols) == rows_of(g, cols)


def test_community_mismatch(spark, path, decoded):
    targets = q.target_resolve(spark, path).toPandas().set_index("target_id")["community"]
    past = {"no_pdu", "bad_pdu_tag", "bad_pdu_header", "bad_varbind_list", "bad_varbind", "bad_oid", "no_value", "ok"}
    d = decoded[decoded["status"].isin(past) & decoded["target_id"].isin(targets.index)].copy()
    d["mismatch"] = [bytes(c) != targets[t].encode("utf-8") for c, t in zip(d["community"], d["target_id"])]
    g = d.groupby("target_id").agg(replies=("poll_id", "size"), mismatched=("mismatch", "sum")).reset_index()
    g = g[g["mismatched"] > 0]
    cols = ["target_id", "replies", "mismatched"]
    assert spark_rows(q.community_mismatch(spark, path), cols) == rows_of(g, cols)


def test_endpoint_load(spark, path, scratch_dir):
    exported = jobs.fleet_export(spark, path, os.path.join(scratch_dir, "out")).toPandas()
    targets = q.target_resolve(spark, path).toPandas()
    valid = targets[targets["reason"].isna()]
    ep = ["endpoint_scheme", "endpoint_host", "endpoint_port", "endpoint_path"]
    t = valid.groupby(ep).size().rename("targets").reset_index()
    exported["bytes"] = exported["body"].map(lambda b: len(b.encode("utf-8")))
    d = exported.groupby(ep).agg(documents=("poll_id", "size"), bytes=("bytes", "sum")).reset_index()
    j = t.merge(d, on=ep, how="left").fillna({"documents": 0, "bytes": 0})
    j["documents"] = j["documents"].astype(int)
    j["bytes"] = j["bytes"].astype(int)
    cols = ep + ["targets", "documents", "bytes"]
    res = reports.endpoint_load(q.target_resolve(spark, path), spark.createDataFrame(exported.drop(columns=["bytes"])))
    assert spark_rows(res, cols) == rows_of(j, cols)
