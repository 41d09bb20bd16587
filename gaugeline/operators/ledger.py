"""The failure ledger: one queryable table of everything any stage rejected.

Each stage keeps its rejected rows with a ``reason``; this module turns them
into ``(stage, key, reason, detail)`` rows and unions them.  ``detail`` is
free text for people and never carries a community string or payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ("stage", "key", "reason", "detail")


def _rows(df: DataFrame, stage: str, key, reason, detail) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        key.cast("string").alias("key"),
        reason.alias("reason"),
        detail.alias("detail"),
    )


def target_rejects(resolved_targets: DataFrame) -> DataFrame:
    """Targets flagged by ``target_resolve``."""
    bad = resolved_targets.filter(F.col("reason").isNotNull())
    detail = F.concat_ws(" ", F.lit("host"), F.coalesce(F.col("host"), F.lit("<none>")))
    return _rows(bad, "target", F.col("target_id"), F.col("reason"), detail)


def no_oid_rejects(targets_without_oids: DataFrame) -> DataFrame:
    """Valid targets whose watch list holds no valid OID."""
    detail = F.concat_ws(" ", F.lit("list"), F.coalesce(F.col("watchlist_id"), F.lit("<none>")))
    return _rows(targets_without_oids, "target", F.col("target_id"), F.lit("no_valid_oids"), detail)


def line_key(watchlist_id, line_no):
    return F.concat(watchlist_id, F.lit(":"), line_no.cast("string"))


def watchlist_rejects(validated: DataFrame, overflow: DataFrame) -> DataFrame:
    """Invalid or non-scalar list lines, and valid lines past the cap."""
    bad = validated.filter(F.col("reason").isNotNull())
    a = _rows(bad, "watchlist", line_key(F.col("watchlist_id"), F.col("line_no")), F.col("reason"), F.col("text"))
    b = _rows(
        overflow,
        "watchlist",
        line_key(F.col("watchlist_id"), F.col("line_no")),
        F.lit("over_limit"),
        F.concat(F.lit("entry "), F.col("ordinal").cast("string"), F.lit(" of list")),
    )
    return a.unionByName(b)


def mapping_rejects(bad_files: DataFrame) -> DataFrame:
    """Mapping files that do not parse."""
    return _rows(
        bad_files, "mapping", F.col("mapping_id"), F.lit("bad_mapping"),
        F.lit("not one JSON object of entry objects"),
    )


def poll_detail():
    """Free-text detail of a rejected poll: attempts seen, value tag and reply OID."""
    return F.concat_ws(
        " ",
        F.lit("attempts"), F.col("attempts").cast("string"),
        F.when(F.col("value_tag").isNotNull(), F.concat(F.lit("value tag "), F.col("value_tag").cast("string"))),
        F.when(F.col("oid").isNotNull(), F.concat(F.lit("oid "), F.col("oid"))),
    )


def poll_rejects(point_rows: DataFrame) -> DataFrame:
    """Polls that give no point: a failed outcome, an unsupported type or a non-finite value."""
    rejected = point_rows.filter(F.col("reason").isNotNull())
    return _rows(rejected, "poll", F.col("poll_id"), F.col("reason"), poll_detail())


def export_rejects(unaddressed_points: DataFrame) -> DataFrame:
    """Points whose target has no usable collector endpoint."""
    return _rows(
        unaddressed_points, "export", F.col("poll_id"), F.lit("no_endpoint"),
        F.concat(F.lit("target "), F.col("target_id").cast("string")),
    )


def failure_ledger(*parts: DataFrame) -> DataFrame:
    """Union ledger parts.

    Every part comes from de-duplicated stage output (distinct polls,
    unique targets, lines and files), so ``(stage, key)`` is already unique
    and no extra shuffle is spent on it.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
