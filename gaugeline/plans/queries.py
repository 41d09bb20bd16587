"""Every batch query of the library as a function of (spark, tables_dir).

Each function reads the fleet's tables from ``tables_dir`` and returns the
query's DataFrame without running it.  Jobs that must also write tables
(the full export cycle, ingest, upserts, delivery) live in
``gaugeline.plans.jobs``; streaming jobs in ``gaugeline.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import catalog, gauges, readings, reports, responses
from gaugeline.plans.fleet import Fleet

# Inventory, lists and mapping files.


def watchlist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List lines in file order, without blank and comment lines."""
    return Fleet(spark, tables_dir).scanned


def oid_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned list line checked as a scalar OID."""
    return Fleet(spark, tables_dir).validated


def watchlist_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 128 valid OIDs of each list."""
    return Fleet(spark, tables_dir).capped


def watchlist_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists with more valid OIDs than the cap."""
    f = Fleet(spark, tables_dir)
    return reports.watchlist_overflow(f.validated, f.targets)


def mapping_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and unit per mapping file and OID key."""
    return Fleet(spark, tables_dir).mapping


def mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OIDs named differently across files, and keys repeated inside a file."""
    f = Fleet(spark, tables_dir)
    entries = catalog.mapping_entries(catalog.parse_mapping_files(f.tables.mapping_files))
    return reports.mapping_conflicts(entries, f.mapping)


def target_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device inventory with defaults, endpoint parts and a reason for unusable rows."""
    return Fleet(spark, tables_dir).targets


def duplicate_target_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices listed under more than one target id."""
    return reports.duplicate_target_hosts(Fleet(spark, tables_dir).targets)


def poll_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One polling cycle's work list."""
    return Fleet(spark, tables_dir).plan


def poll_plan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned OIDs never polled and polled OIDs not planned."""
    f = Fleet(spark, tables_dir)
    return reports.poll_plan_coverage(f.plan, f.polls)


def unpolled_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid targets absent from the poll log."""
    f = Fleet(spark, tables_dir)
    return reports.unpolled_targets(f.targets, f.plan, f.tables.polls)


# Replies and polls.


def response_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct capture decoded."""
    return responses.response_decode(Fleet(spark, tables_dir).tables.captures)


def response_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls paired with their decoded attempts."""
    m = Fleet(spark, tables_dir).matched
    return m.select("poll_id", "target_id", "attempt", "status", "request_id", "response_id", "id_match")


def attempt_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per poll."""
    r = Fleet(spark, tables_dir).resolved
    return r.select("poll_id", "target_id", "outcome", "winning_attempt", "recv_ts", "attempts")


def type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning varbinds with unsupported value types marked."""
    return reports.type_filter_rows(Fleet(spark, tables_dir).resolved)


def gauge_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported varbinds converted to doubles."""
    typed = gauges.with_type_reason(gauges.varbinds(Fleet(spark, tables_dir).resolved))
    valued = gauges.with_gauge_value(typed.filter(F.col("reason").isNull()))
    return valued.select("poll_id", "value_tag", "value", "reason")


def mapping_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping entry of each convertible varbind's response OID."""
    rows = Fleet(spark, tables_dir).point_rows.filter(F.col("reason").isNull())
    return rows.select("poll_id", "mapping_id", "oid", "mapped_name", "mapped_unit")


def metric_naming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric name and unit of each convertible varbind."""
    rows = Fleet(spark, tables_dir).point_rows.filter(F.col("reason").isNull())
    return rows.select("poll_id", "name", "unit")


def gauge_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gauge point per successful poll."""
    return Fleet(spark, tables_dir).points


def failure_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything any stage rejected."""
    return Fleet(spark, tables_dir).ledger


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per stage and reason."""
    return reports.ledger_summary(Fleet(spark, tables_dir).ledger)


def _fates(f: Fleet) -> DataFrame:
    return gauges.poll_fates(f.resolved)


def poll_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's polls by fate."""
    return reports.poll_outcome_counts(_fates(Fleet(spark, tables_dir)))


def fleet_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly polls, captures, points and failures."""
    return reports.fleet_throughput_hourly(_fates(Fleet(spark, tables_dir)))


def oid_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested OID, how often a poll becomes a point."""
    return reports.oid_success_rates(_fates(Fleet(spark, tables_dir)))


def top_failing_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred targets with the most pointless polls."""
    return reports.top_failing_targets(_fates(Fleet(spark, tables_dir)))


def target_availability_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target and hour, the share of polls answered."""
    return reports.target_availability_hourly(Fleet(spark, tables_dir).resolved)


def retry_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, how much of the retry budget is used."""
    return reports.retry_usage(Fleet(spark, tables_dir).resolved)


def response_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, exact latency statistics of successful polls."""
    return reports.response_latency_stats(Fleet(spark, tables_dir).resolved)


def response_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, approximate latency percentiles."""
    return reports.response_latency_quantiles(Fleet(spark, tables_dir).resolved)


def decode_status_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded attempts per day and status."""
    return reports.decode_status_census(Fleet(spark, tables_dir).decoded)


def unsupported_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OIDs answering with value types that cannot become gauges."""
    return reports.unsupported_type_census(Fleet(spark, tables_dir).resolved)


def error_status_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful replies with a nonzero error status."""
    return reports.error_status_census(Fleet(spark, tables_dir).resolved)


def community_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose community differs from the configured one."""
    f = Fleet(spark, tables_dir)
    decoded = responses.decoded_captures(f.tables.captures, keep_community=True)
    return reports.community_mismatch(decoded, f.targets)


def oid_mismatch_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful replies naming another OID than requested."""
    f = Fleet(spark, tables_dir)
    return reports.oid_mismatch_replies(f.resolved)


def value_tag_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series answered with changing value types."""
    return reports.value_tag_drift(Fleet(spark, tables_dir).resolved)


def orphan_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose poll is missing from the poll log."""
    f = Fleet(spark, tables_dir)
    return reports.orphan_captures(responses.distinct_captures(f.tables.captures), f.polls)


def capture_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the capture feed."""
    f = Fleet(spark, tables_dir)
    return reports.capture_quality_daily(f.tables.captures, f.tables.polls)


def request_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids shared by polls of one target."""
    return reports.request_id_reuse(Fleet(spark, tables_dir).polls)


def poll_schedule_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual poll gaps against the configured interval."""
    f = Fleet(spark, tables_dir)
    return reports.poll_schedule_drift(f.polls, f.targets)


def outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more unanswered polls per target."""
    return reports.outage_intervals(Fleet(spark, tables_dir).resolved)


def device_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each agent reports about itself."""
    return reports.device_descriptions(Fleet(spark, tables_dir).resolved)


# Points.


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapping file, how many answered OIDs it names."""
    f = Fleet(spark, tables_dir)
    return reports.mapping_coverage(f.point_rows, catalog.parse_mapping_files(f.tables.mapping_files))


def unmapped_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points exported under the default name, per mapping file and OID."""
    return reports.unmapped_metrics(Fleet(spark, tables_dir).point_rows)


def text_zero_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OIDs whose text values carry no number."""
    return reports.text_zero_gauges(Fleet(spark, tables_dir).point_rows)


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest value of every series."""
    return reports.latest_gauges(Fleet(spark, tables_dir).points)


def gauge_rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly min, max, mean and count per series."""
    return reports.gauge_rollup_hourly(Fleet(spark, tables_dir).points)


def distinct_targets_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting targets per metric name."""
    return reports.distinct_targets_per_metric(Fleet(spark, tables_dir).points)


def gauge_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate value percentiles per metric name."""
    return reports.gauge_value_quantiles(Fleet(spark, tables_dir).points)


def point_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes longer than three poll intervals in each series."""
    f = Fleet(spark, tables_dir)
    return reports.point_gaps(f.points, f.targets)


def silent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that stopped reporting."""
    f = Fleet(spark, tables_dir)
    return reports.silent_series(f.points, f.targets)


def uptime_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops in TimeTicks series: restarts and wraps."""
    return reports.uptime_resets(Fleet(spark, tables_dir).point_rows)


def capture_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long captures took to land, per target and day."""
    return reports.capture_ingest_lag(Fleet(spark, tables_dir).tables.captures)


def metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported metric name with its units, targets and time span."""
    return reports.metric_catalog(Fleet(spark, tables_dir).points)


def mapping_preview(spark: SparkSession, tables_dir: str, candidate: str = "maps/site-overrides.json") -> DataFrame:
    """Series that a mapping file would rename or merge if the whole fleet used it."""
    f = Fleet(spark, tables_dir)
    return readings.mapping_preview(f.point_rows, f.mapping, candidate)


def reading_loss_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings lost per device and day, by the step that lost them."""
    f = Fleet(spark, tables_dir)
    return readings.reading_loss_daily(_fates(f), catalog.collector_endpoints(f.tables.targets), f.tables.collector_replies)
