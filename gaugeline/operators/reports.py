"""Fleet reports built on the shared stages.

Every report is a DataFrame-to-DataFrame function.  Distinct counts are
computed in two aggregation levels (first by the counted key, then by the
report key) so both levels pre-aggregate before their shuffle and a hot
device never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions import numbers
from gaugeline.functions.timecols import millis_between, seconds_between, utc_day, utc_hour
from gaugeline.operators import series
from gaugeline.operators.gauges import OCTET_STRING, SUPPORTED_TAGS, TIMETICKS, sized_broadcast

DEFAULT_INTERVAL_S = 10
LATE_AFTER_S = 15 * 60


def _count_distinct(df: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """Exact distinct count of ``counted`` per ``keys`` in two aggregation levels."""
    pairs = df.select(*keys, counted).filter(F.col(counted).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count("*").alias(name))


# Polls and replies.


def request_id_reuse(polls: DataFrame) -> DataFrame:
    """Request ids used by two or more polls of one target, with the closest pair's gap."""
    p = polls.select("target_id", "request_id", "poll_id", "poll_ts")
    reused = p.groupBy("target_id", "request_id").agg(F.count("*").alias("_n")).filter("_n >= 2")
    r = p.join(reused.select("target_id", "request_id"), ["target_id", "request_id"], "left_semi")
    r = series.with_previous(
        r, ["target_id", "request_id"], ["poll_ts", "poll_id"], ["poll_ts"],
        series.day_bucket_micros(F.unix_micros("poll_ts")),
    )
    r = r.withColumn("_gap", seconds_between(F.col("poll_ts"), F.col("prev_poll_ts")))
    return r.groupBy("target_id", "request_id").agg(
        F.sort_array(F.collect_list("poll_id")).alias("poll_ids"),
        F.min("_gap").alias("min_gap_s"),
    )


def fleet_throughput_hourly(fates: DataFrame) -> DataFrame:
    """Per UTC hour of poll time: polls, their captures, points and failed polls."""
    g = fates.groupBy(utc_hour(F.col("poll_ts")).alias("hour")).agg(
        F.count("*").alias("polls"),
        F.sum("attempts").alias("captures"),
        F.sum(F.when(F.col("fate") == "point", 1).otherwise(0)).cast("long").alias("points"),
    )
    return g.withColumn("failed", F.col("polls") - F.col("points"))


def poll_outcome_counts(fates: DataFrame) -> DataFrame:
    """Per target, polls by fate: a point, or the reason for none."""
    return fates.groupBy("target_id", "fate").agg(F.count("*").alias("polls"))


def target_availability_hourly(resolved: DataFrame) -> DataFrame:
    """Per target and UTC hour: polls, polls answered ``ok`` and their ratio."""
    g = resolved.groupBy("target_id", utc_hour(F.col("poll_ts")).alias("hour")).agg(
        F.count("*").alias("polls"),
        F.sum(F.when(F.col("outcome") == "ok", 1).otherwise(0)).cast("long").alias("answered"),
    )
    return g.withColumn("ratio", F.col("answered") / F.col("polls"))


def retry_usage(resolved: DataFrame) -> DataFrame:
    """Per target: timeouts, stale replies, polls won late, exhausted polls, largest attempt count."""
    return resolved.groupBy("target_id").agg(
        F.count("*").alias("polls"),
        F.sum("timeouts").cast("long").alias("timeouts"),
        F.sum("stale_replies").cast("long").alias("stale_replies"),
        F.sum(F.when(F.col("winning_attempt") > 0, 1).otherwise(0)).cast("long").alias("won_late"),
        F.sum(F.when(F.col("outcome") == "exhausted", 1).otherwise(0)).cast("long").alias("exhausted"),
        F.max("attempts").alias("max_attempts"),
    )


def _latencies(resolved: DataFrame) -> DataFrame:
    ok = resolved.filter(F.col("outcome") == "ok")
    return ok.select("target_id", millis_between(F.col("recv_ts"), F.col("poll_ts")).alias("latency_ms"))


def response_latency_stats(resolved: DataFrame) -> DataFrame:
    """Per target, exact count, minimum, mean and maximum latency of ``ok`` polls."""
    return _latencies(resolved).groupBy("target_id").agg(
        F.count("*").alias("n"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("avg_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


QUANTILE_ACCURACY = 10_000


def response_latency_quantiles(resolved: DataFrame) -> DataFrame:
    """Per target, approximate p50, p95 and p99 latency (rank error at most n / 10,000)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    g = _latencies(resolved).groupBy("target_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select(
        "target_id", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")
    )


def decode_status_census(decoded: DataFrame) -> DataFrame:
    """Decoded reply attempts per UTC day of receipt and status, with distinct targets."""
    d = decoded.select(utc_day(F.col("recv_ts")).alias("day"), "status", "target_id")
    counts = d.groupBy("day", "status").agg(F.count("*").alias("attempts"))
    targets = _count_distinct(d, ["day", "status"], "target_id", "targets")
    return counts.join(targets, ["day", "status"], "left").fillna(0, ["targets"])


def type_filter_rows(resolved: DataFrame) -> DataFrame:
    """Winning ``ok`` varbinds with ``reason`` NULL or unsupported_type."""
    ok = resolved.filter(F.col("outcome") == "ok")
    return ok.select(
        "poll_id",
        "target_id",
        "oid",
        "value_tag",
        F.when(F.col("value_tag").isin(*SUPPORTED_TAGS), F.lit(None).cast("string"))
        .otherwise(F.lit("unsupported_type"))
        .alias("reason"),
    )


def unsupported_type_census(resolved: DataFrame) -> DataFrame:
    """Per response OID and value tag that cannot become a gauge: polls and distinct targets."""
    u = type_filter_rows(resolved).filter(F.col("reason").isNotNull())
    counts = u.groupBy("oid", "value_tag").agg(F.count("*").alias("polls"))
    targets = _count_distinct(u, ["oid", "value_tag"], "target_id", "targets")
    return counts.join(targets, ["oid", "value_tag"], "left")


def error_status_census(resolved: DataFrame) -> DataFrame:
    """``ok`` polls whose reply carries a nonzero error status, per target and status."""
    ok = resolved.filter((F.col("outcome") == "ok") & (F.col("error_status") != 0))
    return ok.groupBy("target_id", "error_status").agg(
        F.count("*").alias("polls"), F.max("error_index").alias("max_error_index")
    )


PAST_COMMUNITY = ("no_pdu", "bad_pdu_tag", "bad_pdu_header", "bad_varbind_list", "bad_varbind", "bad_oid", "no_value", "ok")


def community_mismatch(decoded_with_community: DataFrame, resolved_targets: DataFrame) -> DataFrame:
    """Per target, replies whose community differs from the configured one (no community is output)."""
    replies = decoded_with_community.filter(F.col("status").isin(*PAST_COMMUNITY)).select("target_id", "community")
    conf = sized_broadcast(resolved_targets.select("target_id", F.encode("community", "UTF-8").alias("_conf")))
    j = replies.join(conf, "target_id")
    g = j.groupBy("target_id").agg(
        F.count("*").alias("replies"),
        F.sum(F.when(F.col("community") == F.col("_conf"), 0).otherwise(1)).cast("long").alias("mismatched"),
    )
    return g.filter(F.col("mismatched") > 0)


def oid_success_rates(fates: DataFrame) -> DataFrame:
    """Per requested OID: polls, polls with a point, distinct targets and the ratio."""
    counts = fates.groupBy("requested_oid").agg(
        F.count("*").alias("polls"),
        F.sum(F.when(F.col("fate") == "point", 1).otherwise(0)).cast("long").alias("points"),
    )
    targets = _count_distinct(fates, ["requested_oid"], "target_id", "targets")
    out = counts.join(targets, ["requested_oid"], "left")
    return out.select("requested_oid", "polls", "points", "targets", (F.col("points") / F.col("polls")).alias("ratio"))


def top_failing_targets(fates: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` targets with the most polls that gave no point (ties by target id)."""
    g = fates.groupBy("target_id").agg(
        F.sum(F.when(F.col("fate") != "point", 1).otherwise(0)).cast("long").alias("failed"),
        F.count("*").alias("polls"),
    )
    top = g.filter(F.col("failed") > 0).orderBy(F.col("failed").desc(), F.col("target_id").asc()).limit(k)
    w = Window.orderBy(F.col("failed").desc(), F.col("target_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "target_id", "failed", "polls")


def oid_mismatch_replies(resolved: DataFrame) -> DataFrame:
    """``ok`` replies naming another OID than requested, per target and OID pair."""
    ok = resolved.filter((F.col("outcome") == "ok") & (F.col("oid") != F.col("requested_oid")))
    return ok.groupBy("target_id", "requested_oid", F.col("oid").alias("response_oid")).agg(
        F.count("*").alias("polls")
    )


def value_tag_drift(resolved: DataFrame) -> DataFrame:
    """Series answered with two or more value types over time."""
    ok = resolved.filter(F.col("outcome") == "ok")
    per_tag = ok.groupBy("target_id", "oid", "value_tag").agg(F.count("*").alias("_n"))
    g = per_tag.groupBy("target_id", "oid").agg(
        F.sort_array(F.collect_list("value_tag")).alias("tags"), F.sum("_n").alias("polls")
    )
    return g.filter(F.size("tags") >= 2)


def orphan_captures(decoded_or_captures: DataFrame, polls: DataFrame) -> DataFrame:
    """Distinct captures whose poll is missing from the poll log."""
    c = decoded_or_captures.select("poll_id", "attempt", "target_id", "recv_ts", "ingest_ts")
    return c.join(polls.select("poll_id"), "poll_id", "left_anti")


def capture_quality_daily(captures: DataFrame, polls: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Daily health of the capture feed by UTC day of ingest."""
    copies = captures.groupBy(*captures.columns).agg(F.count("*").alias("_copies"))
    known = polls.select("poll_id").distinct().withColumn("_known", F.lit(True))
    c = copies.join(known, "poll_id", "left")
    lag_s = seconds_between(F.col("ingest_ts"), F.col("recv_ts"))
    return c.groupBy(utc_day(F.col("ingest_ts")).alias("day")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(lag_s > late_after_s, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("payload").isNull(), 1).otherwise(0)).cast("long").alias("timeouts"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("long").alias("orphans"),
        F.max(lag_s).alias("max_lag_s"),
    )


# Inventory and lists.


def unpolled_targets(resolved_targets: DataFrame, plan: DataFrame, polls: DataFrame) -> DataFrame:
    """Valid targets the poll log never shows, with their planned OID count."""
    valid = resolved_targets.filter(F.col("reason").isNull()).select("target_id", "host", "watchlist_id")
    missing = valid.join(polls.select("target_id").distinct(), "target_id", "left_anti")
    planned = plan.groupBy("target_id").agg(F.count("*").alias("planned_oids"))
    return missing.join(planned, "target_id", "left").select(
        "target_id", "host", "watchlist_id", F.coalesce(F.col("planned_oids"), F.lit(0)).cast("long").alias("planned_oids")
    )


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def host_key(host) -> F.Column:
    """Host with surrounding white space removed and ASCII letters lower-cased; NULL when empty."""
    k = F.translate(F.regexp_replace(host, r"^\s+|\s+$", ""), _UPPER, _LOWER)
    return F.when(k != "", k)


def duplicate_target_hosts(resolved_targets: DataFrame) -> DataFrame:
    """Host and port pairs listed under two or more target ids."""
    t = resolved_targets.select(host_key(F.col("host")).alias("host_key"), "port", "target_id")
    g = t.filter(F.col("host_key").isNotNull()).groupBy("host_key", "port").agg(
        F.sort_array(F.collect_list("target_id")).alias("target_ids"), F.count("*").alias("n")
    )
    return g.filter(F.col("n") >= 2)


def watchlist_overflow(validated: DataFrame, resolved_targets: DataFrame, limit: int = 128) -> DataFrame:
    """Lists with more valid lines than the cap, how many are dropped and where dropping starts."""
    valid = validated.filter(F.col("reason").isNull())
    counts = valid.groupBy("watchlist_id").agg(F.count("*").alias("valid")).filter(F.col("valid") > limit)
    ranked = series.with_ordinal(
        valid.join(counts.select("watchlist_id"), "watchlist_id", "left_semi"),
        ["watchlist_id"], ["line_no"], F.floor(F.col("line_no") / F.lit(100_000)),
    )
    first = ranked.filter(F.col("ordinal") == limit + 1).select("watchlist_id", F.col("line_no").alias("first_dropped_line"))
    users = resolved_targets.groupBy("watchlist_id").agg(F.count("*").alias("targets"))
    out = counts.join(first, "watchlist_id", "left").join(users, "watchlist_id", "left")
    return out.select(
        "watchlist_id",
        "valid",
        (F.col("valid") - limit).alias("dropped"),
        "first_dropped_line",
        F.coalesce(F.col("targets"), F.lit(0)).cast("long").alias("targets"),
    )


def poll_plan_coverage(plan: DataFrame, polls: DataFrame) -> DataFrame:
    """Per target and OID: whether it is planned and how many distinct polls asked for it."""
    planned = plan.select("target_id", "oid").distinct().withColumn("planned", F.lit(True))
    polled = polls.groupBy("target_id", F.col("requested_oid").alias("oid")).agg(F.count("*").alias("polls"))
    j = planned.join(polled, ["target_id", "oid"], "full_outer")
    return j.select(
        "target_id",
        "oid",
        F.coalesce(F.col("planned"), F.lit(False)).alias("planned"),
        F.coalesce(F.col("polls"), F.lit(0)).cast("long").alias("polls"),
    )


def poll_schedule_drift(polls: DataFrame, resolved_targets: DataFrame) -> DataFrame:
    """Per target and requested OID: polls, mean and largest gap, and the configured interval."""
    p = polls.select("target_id", "requested_oid", "poll_id", "poll_ts")
    prev = series.with_previous(
        p, ["target_id", "requested_oid"], ["poll_ts", "poll_id"], ["poll_ts"],
        series.day_bucket_micros(F.unix_micros("poll_ts")),
    )
    gaps = prev.withColumn("_gap", seconds_between(F.col("poll_ts"), F.col("prev_poll_ts")))
    g = gaps.groupBy("target_id", "requested_oid").agg(
        F.count("*").alias("polls"),
        F.min("poll_ts").alias("_first"),
        F.max("poll_ts").alias("_last"),
        F.max("_gap").alias("max_gap_s"),
    )
    avg_gap = F.when(F.col("polls") > 1, seconds_between(F.col("_last"), F.col("_first")) / (F.col("polls") - 1))
    conf = sized_broadcast(resolved_targets.select("target_id", "interval_s"))
    return g.join(conf, "target_id", "left").select(
        "target_id", "requested_oid", "polls", avg_gap.alias("avg_gap_s"), "max_gap_s", "interval_s"
    )


# Mapping files.


def mapping_coverage(point_rows: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Per mapping file in use: OIDs answered, OIDs named, points and named points, and file health."""
    rows = point_rows.filter(F.col("reason").isNull() & F.col("mapping_id").isNotNull())
    named = (F.col("mapped_name").isNotNull()) & (F.col("mapped_name") != "")
    per_oid = rows.groupBy("mapping_id", "oid").agg(
        F.count("*").alias("_pts"),
        F.sum(F.when(named, 1).otherwise(0)).alias("_named_pts"),
        F.max(F.when(named, 1).otherwise(0)).alias("_named"),
    )
    g = per_oid.groupBy("mapping_id").agg(
        F.count("*").alias("oids"),
        F.sum("_named").cast("long").alias("named"),
        F.sum("_pts").cast("long").alias("points"),
        F.sum("_named_pts").cast("long").alias("named_points"),
    )
    health = parsed_files.select("mapping_id", F.col("ok").alias("_ok"))
    return g.join(health, "mapping_id", "left").select(
        "mapping_id", "oids", "named", "points", "named_points", F.coalesce(F.col("_ok"), F.lit(False)).alias("file_ok")
    )


def mapping_conflicts(entries: DataFrame, scanned: DataFrame) -> DataFrame:
    """OID keys named differently across files, and keys repeated inside one file."""
    pairs = scanned.select("oid", "name", "unit").distinct()
    conflicted = pairs.groupBy("oid").agg(F.count("*").alias("_pairs")).filter(F.col("_pairs") >= 2)
    holders = scanned.join(conflicted.select("oid"), "oid", "left_semi")
    across = holders.groupBy("oid").agg(
        F.array_sort(F.collect_set("mapping_id")).alias("mapping_ids"),
        F.array_sort(F.collect_set("name")).alias("names"),
    ).select(F.lit("across").alias("kind"), "oid", "mapping_ids", "names")
    within = entries.groupBy("mapping_id", "oid").agg(
        F.count("*").alias("_n"), F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_e")
    ).filter(F.col("_n") > 1)
    within = within.select(
        F.lit("within").alias("kind"),
        "oid",
        F.array("mapping_id").alias("mapping_ids"),
        F.transform("_e", lambda e: e["name"]).alias("names"),
    )
    return across.unionByName(within)


# Points.


def unmapped_metrics(point_rows: DataFrame) -> DataFrame:
    """Per mapping file and OID, points exported under the default ``snmp.<oid>`` name."""
    p = point_rows.filter(F.col("reason").isNull() & (F.col("name") == F.concat(F.lit("snmp."), F.col("oid"))))
    counts = p.groupBy("mapping_id", "oid").agg(F.count("*").alias("points"))
    pairs = p.select("mapping_id", "oid", "target_id").distinct()
    targets = pairs.groupBy("mapping_id", "oid").agg(F.count("*").alias("targets"))
    return counts.join(targets, [counts.mapping_id.eqNullSafe(targets.mapping_id), counts.oid == targets.oid]).select(
        counts.mapping_id, counts.oid, "points", "targets"
    )


def text_zero_gauges(point_rows: DataFrame) -> DataFrame:
    """OIDs whose text values hold no number, so they are exported as zeros."""
    p = point_rows.filter(F.col("reason").isNull() & (F.col("value_tag") == OCTET_STRING))
    textless = ~numbers.has_leading_number(numbers.octet_text(F.col("raw_value")))
    p = p.select("oid", "target_id", textless.alias("_textless"))
    counts = p.groupBy("oid").agg(
        F.sum(F.col("_textless").cast("long")).alias("textless"), F.count("*").alias("points")
    )
    targets = _count_distinct(p.filter("_textless"), ["oid"], "target_id", "targets")
    return counts.filter(F.col("textless") > 0).join(targets, "oid", "left")


def latest_gauges(points: DataFrame) -> DataFrame:
    """The newest point of each (target, name) series, with the series' point count."""
    order = F.struct("time_unix_nano", "poll_id")
    row = F.struct("unit", "value", "time_unix_nano", "poll_id")
    g = points.groupBy("target_id", "name").agg(F.max_by(row, order).alias("_r"), F.count("*").alias("points"))
    return g.select("target_id", "name", "_r.unit", "_r.value", "_r.time_unix_nano", "_r.poll_id", "points")


def gauge_rollup_hourly(points: DataFrame) -> DataFrame:
    """Hourly count, minimum, maximum and mean of each series."""
    from gaugeline.functions.timecols import nanos_to_hour

    return points.groupBy("target_id", "name", nanos_to_hour(F.col("time_unix_nano")).alias("hour")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def distinct_targets_per_metric(points: DataFrame) -> DataFrame:
    """Per metric name: points and distinct reporting targets.

    The distinct count is exact, from (name, target) pairs pre-aggregated on
    the map side; that shuffle carries one row per series, not per point.
    """
    counts = points.groupBy("name").agg(F.count("*").alias("points"))
    targets = _count_distinct(points, ["name"], "target_id", "targets")
    return counts.join(targets, "name", "left")


def gauge_value_quantiles(points: DataFrame) -> DataFrame:
    """Per metric name, exact count and approximate p50, p90 and p99 of values."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = points.groupBy("name").agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select("name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _interval_of(resolved_targets: DataFrame) -> DataFrame:
    return sized_broadcast(resolved_targets.select(
        "target_id",
        F.when(F.col("interval_s") > 0, F.col("interval_s")).otherwise(F.lit(DEFAULT_INTERVAL_S)).alias("_interval"),
    ))


def point_gaps(points: DataFrame, resolved_targets: DataFrame, factor: float = 3.0) -> DataFrame:
    """Consecutive points of a series further apart than ``factor`` poll intervals."""
    p = points.select("target_id", "name", "poll_id", "time_unix_nano")
    prev = series.with_previous(
        p, ["target_id", "name"], ["time_unix_nano", "poll_id"], ["time_unix_nano", "poll_id"],
        series.day_bucket_micros(F.floor(F.col("time_unix_nano") / 1000)),
    )
    j = prev.join(_interval_of(resolved_targets), "target_id", "left")
    interval = F.coalesce(F.col("_interval"), F.lit(DEFAULT_INTERVAL_S))
    gap_s = (F.col("time_unix_nano") - F.col("prev_time_unix_nano")) / F.lit(1e9)
    return j.filter(F.col("prev_poll_id").isNotNull() & (gap_s > F.lit(factor) * interval)).select(
        "target_id", "name", F.col("prev_poll_id").alias("from_poll_id"), F.col("poll_id").alias("to_poll_id"),
        gap_s.alias("gap_s"),
    )


def silent_series(points: DataFrame, resolved_targets: DataFrame, factor: float = 3.0) -> DataFrame:
    """Series whose last point is more than ``factor`` intervals before the newest point overall."""
    last = points.groupBy("target_id", "name").agg(F.max("time_unix_nano").alias("last_time_unix_nano"))
    newest = last.select(F.max("last_time_unix_nano")).scalar()
    j = last.join(_interval_of(resolved_targets), "target_id", "left")
    interval = F.coalesce(F.col("_interval"), F.lit(DEFAULT_INTERVAL_S))
    silent = (newest - F.col("last_time_unix_nano")) / F.lit(1e9)
    return j.filter(silent > F.lit(factor) * interval).select(
        "target_id", "name", "last_time_unix_nano", silent.alias("silent_s")
    )


def uptime_resets(point_rows: DataFrame) -> DataFrame:
    """TimeTicks points lower than the previous point of their (target, OID) series."""
    p = point_rows.filter(F.col("reason").isNull() & (F.col("value_tag") == TIMETICKS)).select(
        "target_id", "oid", "poll_id", "value", "time_unix_nano"
    )
    prev = series.with_previous(
        p, ["target_id", "oid"], ["time_unix_nano", "poll_id"], ["value", "time_unix_nano"],
        series.day_bucket_micros(F.floor(F.col("time_unix_nano") / 1000)),
    )
    return prev.filter(F.col("value") < F.col("prev_value")).select(
        "target_id", "oid", "poll_id", "prev_value", "value", "time_unix_nano", "prev_time_unix_nano"
    )


def outage_intervals(resolved: DataFrame, min_polls: int = 3) -> DataFrame:
    """Runs of at least ``min_polls`` consecutive unanswered polls of a target.

    A run is an island of unanswered polls: its polls' position among all
    polls of the target minus their position among unanswered polls is
    constant.  Positions come from bucketed windows, so one busy target is
    spread over its days.
    """
    p = resolved.select("target_id", "poll_id", "poll_ts", (F.col("outcome") != "ok").alias("_down"))
    bucket = series.day_bucket_micros(F.unix_micros("poll_ts"))
    order = ["poll_ts", "poll_id"]
    p = series.with_running_counts(
        p, ["target_id"], order, bucket, {"_pos_all": F.lit(True), "_pos_down": F.col("_down")}
    )
    runs = p.filter("_down").withColumn("_island", F.col("_pos_all") - F.col("_pos_down"))
    g = runs.groupBy("target_id", "_island").agg(
        F.min_by("poll_id", F.struct(*order)).alias("first_poll_id"),
        F.min("poll_ts").alias("start_ts"),
        F.max("poll_ts").alias("end_ts"),
        F.count("*").alias("polls"),
    )
    return g.filter(F.col("polls") >= min_polls).select("target_id", "first_poll_id", "start_ts", "end_ts", "polls")


# Agents' own identity.

DESCR_OID = "1.3.6.1.2.1.1.1.0"
NAME_OID = "1.3.6.1.2.1.1.5.0"
LOCATION_OID = "1.3.6.1.2.1.1.6.0"


def reported_text(raw_value: Column) -> Column:
    """A device's text: UTF-8 where the bytes are valid, else ISO-8859-1."""
    as_utf8 = raw_value.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(raw_value, "ISO-8859-1"))


def device_descriptions(resolved: DataFrame) -> DataFrame:
    """Latest system description, name and location each target reported about itself."""
    ok = resolved.filter(
        (F.col("outcome") == "ok") & (F.col("value_tag") == OCTET_STRING)
        & F.col("oid").isin(DESCR_OID, NAME_OID, LOCATION_OID)
    )
    text = reported_text(F.col("raw_value"))
    latest = ok.groupBy("target_id", "oid").agg(
        F.max_by(F.struct(text.alias("text"), F.col("recv_ts").alias("recv_ts")), F.struct("recv_ts", "poll_id")).alias("_r")
    )

    def field(oid):
        return F.max(F.when(F.col("oid") == oid, F.col("_r.text")))

    return latest.groupBy("target_id").agg(
        field(DESCR_OID).alias("descr"),
        field(NAME_OID).alias("sys_name"),
        field(LOCATION_OID).alias("location"),
        F.max("_r.recv_ts").alias("seen_ts"),
    )


def endpoint_load(resolved_targets: DataFrame, exported: DataFrame) -> DataFrame:
    """Per collector endpoint: valid targets, documents and body bytes it receives."""
    ep = ["endpoint_scheme", "endpoint_host", "endpoint_port", "endpoint_path"]
    valid = resolved_targets.filter(F.col("reason").isNull())
    t = valid.groupBy(*ep).agg(F.count("*").alias("targets"))
    d = exported.groupBy(*ep).agg(
        F.count("*").alias("documents"), F.sum(F.octet_length("body")).cast("long").alias("bytes")
    )
    cond = [t[c].eqNullSafe(d[c]) for c in ep]
    j = t.join(d, cond, "left")
    return j.select(
        *[t[c] for c in ep],
        "targets",
        F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Ledger rows per stage and reason."""
    return ledger.groupBy("stage", "reason").agg(F.count("*").alias("rows"))


# The same results in plain SQL (DuckDB dialect), over tables registered as views by their names; tests compare the two.

DUPLICATE_TARGET_HOSTS_SQL = r"""
WITH k AS (
    SELECT target_id, coalesce(port, 161) AS port,
           translate(regexp_replace(host, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host_key
    FROM targets
)
SELECT host_key, port, list_sort(list(target_id)) AS target_ids, count(*) AS n
FROM k
WHERE host_key IS NOT NULL AND host_key <> ''
GROUP BY host_key, port
HAVING count(*) >= 2
"""

ORPHAN_CAPTURES_SQL = r"""
SELECT DISTINCT poll_id, attempt, target_id, recv_ts, ingest_ts
FROM captures
WHERE poll_id NOT IN (SELECT poll_id FROM polls)
"""

CAPTURE_QUALITY_DAILY_SQL = r"""
WITH d AS (
    SELECT poll_id, attempt, target_id, recv_ts, ingest_ts, payload, count(*) AS copies
    FROM captures
    GROUP BY ALL
)
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day,
       sum(copies) AS rows,
       count(*) AS distinct_rows,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(recv_ts) > 900000000) AS late_rows,
       count(*) FILTER (WHERE payload IS NULL) AS timeouts,
       count(*) FILTER (WHERE poll_id NOT IN (SELECT poll_id FROM polls)) AS orphans,
       max((epoch_us(ingest_ts) - epoch_us(recv_ts)) / 1e6) AS max_lag_s
FROM d
GROUP BY 1
"""

REQUEST_ID_REUSE_SQL = r"""
WITH p AS (SELECT DISTINCT poll_id, target_id, request_id, poll_ts FROM polls),
g AS (SELECT target_id, request_id FROM p GROUP BY 1, 2 HAVING count(*) >= 2),
x AS (
    SELECT p.*,
           (epoch_us(poll_ts) - epoch_us(lag(poll_ts) OVER (PARTITION BY target_id, request_id ORDER BY poll_ts, poll_id))) / 1e6 AS gap
    FROM p JOIN g USING (target_id, request_id)
)
SELECT target_id, request_id, list_sort(list(poll_id)) AS poll_ids, min(gap) AS min_gap_s
FROM x
GROUP BY 1, 2
"""


def capture_ingest_lag(captures: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per target and UTC day of receipt: how long captures took to land, to size a stream's delay.

    ``p50_s`` and ``p99_s`` are approximate percentiles of ingest minus
    receive time (rank error at most n / 10,000); ``late`` counts captures
    that landed more than ``late_after_s`` seconds after their receipt.
    """
    d = captures.distinct().select(
        "target_id", utc_day(F.col("recv_ts")).alias("day"),
        seconds_between(F.col("ingest_ts"), F.col("recv_ts")).alias("_lag"),
    )
    q = F.percentile_approx("_lag", [0.5, 0.99], QUANTILE_ACCURACY)
    g = d.groupBy("target_id", "day").agg(
        F.count("*").alias("captures"),
        q.alias("_q"),
        F.max("_lag").alias("max_s"),
        F.sum(F.when(F.col("_lag") > late_after_s, 1).otherwise(0)).cast("long").alias("late"),
    )
    return g.select("target_id", "day", "captures", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s"), "max_s", "late")


def metric_catalog(points: DataFrame) -> DataFrame:
    """One row per metric name: the units it was exported with, its series, targets and time span."""
    per_series = points.groupBy("name", "target_id").agg(
        F.count("*").alias("_n"),
        F.min("time_unix_nano").alias("_first"),
        F.max("time_unix_nano").alias("_last"),
    )
    units = points.select("name", "unit").distinct().groupBy("name").agg(F.array_sort(F.collect_list("unit")).alias("units"))
    g = per_series.groupBy("name").agg(
        F.count("*").alias("targets"),
        F.sum("_n").alias("points"),
        F.min("_first").alias("first_time_unix_nano"),
        F.max("_last").alias("last_time_unix_nano"),
    )
    return g.join(units, "name").select("name", "units", "targets", "points", "first_time_unix_nano", "last_time_unix_nano")
