"""Jobs that publish stage tables for later jobs and other tools to read.

Each job writes its tables into one committed output, so readers never mix
two runs and a rerun replaces what the last one published.  The ``*_at``
functions publish into a fresh folder under the checkpoint root and return
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeline.operators import catalog, gauges, ledger, otlp, readings, responses
from gaugeline.plans.commits import committed, publish, published
from gaugeline.plans.fleet import Fleet
from gaugeline.session import new_work_dir
from gaugeline.sources.tables import Tables


CATALOG_TABLES = {
    "watchlist": "watchlist_id string, ordinal int, line_no int, oid string, arcs array<bigint>",
    "mapping": "mapping_id string, oid string, name string, unit string",
    "ledger": "stage string, key string, reason string, detail string",
    "files": "kind string, file_id string, digest string, parsed boolean",
}


def _catalog_table(spark: SparkSession, catalog_dir: str, name: str) -> DataFrame:
    return published(spark, catalog_dir, name, T.StructType.fromDDL(CATALOG_TABLES[name]))


def catalog_build(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish the targets, watch lists, mapping and poll plan, with a ledger of what they left out.

    A later run into the same folder parses only files whose content has changed
    and takes over the rest; the table ``files`` tells which it parsed.  Returns
    each table's number of rows written and rejected.
    """
    t = Tables(spark, tables_dir)
    lines, files = t.watchlist_lines, t.mapping_files
    digests = catalog.file_digests(lines, files)
    kept = None
    if committed(spark, out_dir):
        earlier = _catalog_table(spark, out_dir, "files").select("kind", "file_id", "digest")
        kept = digests.join(earlier, ["kind", "file_id", "digest"], "left_semi").select("kind", "file_id").persist()
        same = lambda kind, name: kept.filter(F.col("kind") == kind).select(F.col("file_id").alias(name))
        lines = lines.join(same("watchlist", "watchlist_id"), "watchlist_id", "left_anti")
        files = files.join(same("mapping", "mapping_id"), "mapping_id", "left_anti")
    validated = catalog.oid_validate(catalog.watchlist_scan(lines))
    watchlist, mapping = catalog.watchlist_cap(validated), catalog.mapping_scan(files)
    rejects = ledger.watchlist_rejects(validated, catalog.watchlist_overflow_lines(validated)).unionByName(
        ledger.mapping_rejects(catalog.bad_mapping_files(files))
    )
    parsed = digests.withColumn("parsed", F.lit(True))
    if kept is not None:
        watchlist = watchlist.unionByName(_catalog_table(spark, out_dir, "watchlist").join(same("watchlist", "watchlist_id"), "watchlist_id", "left_semi"))
        mapping = mapping.unionByName(_catalog_table(spark, out_dir, "mapping").join(same("mapping", "mapping_id"), "mapping_id", "left_semi"))
        # A list line's key is its list and line number.
        file_id = F.when(F.col("stage") == "watchlist", F.regexp_replace("key", ":[0-9]+$", "")).otherwise(F.col("key"))
        old = _catalog_table(spark, out_dir, "ledger").withColumn("kind", F.col("stage")).withColumn("file_id", file_id)
        rejects = rejects.unionByName(old.join(kept, ["kind", "file_id"], "left_semi").drop("kind", "file_id"))
        known = kept.withColumn("_kept", F.lit(True))
        parsed = digests.join(known, ["kind", "file_id"], "left").select(*digests.columns, F.col("_kept").isNull().alias("parsed"))
    targets = catalog.target_resolve(t.targets)
    written = publish(spark, out_dir, {
        "targets": targets.filter(F.col("reason").isNull()),
        "watchlist": watchlist,
        "mapping": mapping,
        "plan": catalog.poll_plan(targets, watchlist),
        "ledger": ledger.failure_ledger(
            ledger.target_rejects(targets), ledger.no_oid_rejects(catalog.targets_without_oids(targets, watchlist)), rejects
        ),
        "files": parsed,
    })
    if kept is not None:
        kept.unpersist()
    unplanned = (F.col("stage") == "target") & (F.col("reason") == "no_valid_oids")
    rejected = written["ledger"].agg(
        F.count_if((F.col("stage") == "target") & ~unplanned).alias("targets"),
        F.count_if(F.col("stage") == "watchlist").alias("watchlist"),
        F.count_if(F.col("stage") == "mapping").alias("mapping"),
        F.count_if(unplanned).alias("plan"),
    ).first()
    rows = [(name, written[name].count(), rejected[name]) for name in ("targets", "watchlist", "mapping", "plan")]
    return spark.createDataFrame(rows, "table_name string, rows long, rejected long")


def catalog_mapping(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The mapping that ``catalog_build`` published last: a name and unit per file and OID."""
    return _catalog_table(spark, catalog_dir, "mapping")


def catalog_build_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a fleet's catalogue and return what each table holds and lacks."""
    return catalog_build(spark, tables_dir, new_work_dir(spark, "catalog"))


def _published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    return publish(spark, new_work_dir(spark, name), {name: table})[name]


def watchlist_cap_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the watch lists: the OIDs kept of each list."""
    return _published(spark, "watchlist", Fleet(spark, tables_dir).capped)


def mapping_scan_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mapping: a name and unit per file and OID."""
    return _published(spark, "mapping", Fleet(spark, tables_dir).mapping)


def poll_plan_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one polling cycle's work list."""
    return _published(spark, "plan", Fleet(spark, tables_dir).plan)


def failure_ledger_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish everything any stage rejected."""
    return _published(spark, "ledger", Fleet(spark, tables_dir).ledger)


def capture_redact_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the capture archive with every community masked."""
    return _published(spark, "shared_captures", responses.capture_redact(Tables(spark, tables_dir).captures))


def gauge_points(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish every poll's result in one pass: its gauge point, or the reason it has none.

    The two kinds lie in folders of their own.  Returns the points.
    """
    rows = Fleet(spark, tables_dir).point_rows
    results = rows.select(
        *gauges.POINT_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), ledger.poll_detail()).alias("detail"),
        F.when(F.col("reason").isNull(), F.lit("point")).otherwise(F.lit("rejected")).alias("kind"),
    )
    written = publish(spark, out_dir, {"poll_results": results}, split_by="kind")["poll_results"]
    return written.filter(F.col("kind") == "point").select(*gauges.POINT_COLUMNS)


def gauge_points_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a fleet's poll results and return the gauge points."""
    return gauge_points(spark, tables_dir, new_work_dir(spark, "gauge_points"))


def counter_rates_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rates of a fleet's counters."""
    f = Fleet(spark, tables_dir)
    return _published(spark, "counter_rates", readings.counter_rates(f.resolved, f.mapping))


def device_history_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the change log of what a fleet's devices say about themselves."""
    return _published(spark, "device_history", readings.device_history(Fleet(spark, tables_dir).resolved))


def poller_assignment(spark: SparkSession, tables_dir: str, out_dir: str, pollers: int = 16) -> DataFrame:
    """Share the poll plan out among pollers; each one's work list is a folder of ``work_lists``."""
    plan = Fleet(spark, tables_dir).plan
    assigned = catalog.poller_assignment(plan, pollers)
    lists = plan.join(assigned.select("target_id", "poller"), "target_id")
    lists = lists.repartitionByRange("poller", "target_id").sortWithinPartitions("poller", "target_id", "ordinal")
    written = publish(spark, out_dir, {"work_lists": lists, "assignment": assigned.withColumnRenamed("poller", "poller_no")}, split_by="poller")
    return written["assignment"].withColumnRenamed("poller_no", "poller")


def poller_assignment_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish work lists for sixteen pollers and return who polls what."""
    return poller_assignment(spark, tables_dir, new_work_dir(spark, "pollers"))


# Delivery.


def answered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every addressed document with its point's time and its collector's recorded answer."""
    f = Fleet(spark, tables_dir)
    documents = otlp.addressed(f.points, catalog.collector_endpoints(f.tables.targets))
    return otlp.recorded_answers(documents, f.tables.collector_replies)


def otlp_delivery_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a receipt per document from the collectors' recorded answers."""
    return _published(spark, "receipts", answered_documents(spark, tables_dir).select(*otlp.RECEIPT_COLUMNS))


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents posted, delivered and failed per endpoint, hour and HTTP status."""
    return otlp.delivery_summary(answered_documents(spark, tables_dir))


def delivery_backfill_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every undelivered point in batches ready to be sent again."""
    undelivered = answered_documents(spark, tables_dir).filter(~F.col("delivered")).select("endpoint", "time_unix_nano", "poll_id", "body")
    # Numbering reads its rows twice.  Stored first, the few undelivered ones don't take all replies to be decoded again.
    batches = otlp.batched_documents(_published(spark, "undelivered", undelivered))
    return _published(spark, "batches", batches.repartitionByRange("endpoint", "batch").sortWithinPartitions("endpoint", "batch"))
