"""Spark session settings and the shared work folder.

Jobs that write tables (ledgers, stream sinks and their checkpoints) put
them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting, unless the caller names a location.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "gaugeline", **conf: str) -> SparkSession:
    """A local session tuned for small runs: UTC clock, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    A single-machine session (``local`` master) with neither gets a fresh
    temporary folder, since its executors share the machine; on a cluster
    a machine-local folder would not be visible to other executors, so it
    raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "gaugeline", f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that have no copy installed.

    Does once per application what ``--py-files`` does at submission.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="gaugeline-"), "gaugeline")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)
