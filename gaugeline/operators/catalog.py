"""Dimension tables: watch lists, mapping files, targets and the poll plan.

These are the small, slowly changing inputs of a fleet.  Every operator
keeps bad rows and says why in a ``reason`` column (or, for mapping files,
in a separate list of bad files) so the failure ledger can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions import oidurl
from gaugeline.operators.gauges import sized_broadcast
from gaugeline.operators.series import with_ordinal
from gaugeline.functions.plan import fence

WATCHLIST_LIMIT = 128
#: Groups of targets whose loads are added up in parallel; one row each is broadcast.
ASSIGNMENT_GROUPS = 1024

DEFAULT_PORT = 161
DEFAULT_COMMUNITY = "public"
DEFAULT_INTERVAL_S = 10
DEFAULT_RETRIES = 2
DEFAULT_TIMEOUT_MS = 1000


def watchlist_scan(lines: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines of OID list files, in file order.

    One trailing carriage return is removed (CRLF files read like LF files),
    then leading spaces and tabs.  Lines that are then empty or start with
    ``#`` are skipped.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r\\z", ""), "^[ \t]+", "")
    return (
        lines.select("watchlist_id", "line_no", text.alias("text"))
        .filter((F.col("text") != "") & ~F.col("text").startswith("#"))
    )


def oid_validate(scanned: DataFrame) -> DataFrame:
    """Check each scanned line as a scalar OID.

    Adds ``oid`` (canonical text), ``arcs`` and ``reason`` (``invalid_oid``,
    ``not_scalar`` or NULL); ``oid`` and ``arcs`` are NULL when reason is set.
    """
    s = scanned.withColumn("_arcs", oidurl.oid_arcs(F.col("text")))
    s = s.withColumn("reason", oidurl.oid_reason(F.col("text"), F.col("_arcs")))
    ok = F.col("reason").isNull()
    return s.select(
        "watchlist_id",
        "line_no",
        "text",
        F.when(ok, oidurl.canonical_oid(F.col("_arcs"))).alias("oid"),
        F.when(ok, F.col("_arcs")).alias("arcs"),
        "reason",
    )


# Lines per bucket when numbering a list's valid lines; a huge list is
# numbered bucket by bucket in parallel.
ORDINAL_BUCKET_LINES = 100_000


def valid_ordinals(validated: DataFrame) -> DataFrame:
    """Valid lines numbered 1, 2, ... in line order within each list."""
    valid = validated.filter(F.col("reason").isNull())
    bucket = F.floor(F.col("line_no") / F.lit(ORDINAL_BUCKET_LINES))
    numbered = with_ordinal(valid, ["watchlist_id"], ["line_no"], bucket)
    return numbered.withColumn("ordinal", F.col("ordinal").cast("int"))


def watchlist_cap(validated: DataFrame, limit: int = WATCHLIST_LIMIT) -> DataFrame:
    """The first ``limit`` valid OIDs of each list, with their ordinal."""
    return (
        valid_ordinals(validated)
        .filter(F.col("ordinal") <= limit)
        .select("watchlist_id", "ordinal", "line_no", "oid", "arcs")
    )


def watchlist_overflow_lines(validated: DataFrame, limit: int = WATCHLIST_LIMIT) -> DataFrame:
    """Valid lines past the cap, which poll nothing."""
    return valid_ordinals(validated).filter(F.col("ordinal") > limit)


# The body is parsed inside brackets, as a one-element array: Spark's JSON
# reader stops after the first complete value, so text after the object
# only fails the parse once the object is no longer the last value.
_ENTRY_SCHEMA = "array<map<string, struct<name: variant, unit: variant>>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_mapping_files(files: DataFrame) -> DataFrame:
    """Parse each mapping file body; adds ``entries`` (NULL for a bad file) and ``ok``.

    A good body is one JSON object, with nothing but white space around it,
    whose values are all objects, whose ``name`` and ``unit`` are strings
    where present.  Repeated OID keys are kept in file order; a field
    repeated in one entry keeps its last value.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _ENTRY_SCHEMA, _STRICT_JSON)
    # Text that closes the array early, such as "] x", would pass; inside an
    # object it can't, and what closes the object early fails in the array.
    named = F.from_json(F.concat(F.lit('{"b":'), F.col("body"), F.lit("}")), "b map<string, struct<name: variant, unit: variant>>", _STRICT_JSON)
    parsed = F.when((F.size(wrapped) == 1) & named["b"].isNotNull(), wrapped[0])
    s = fence(files.select("mapping_id", parsed.alias("_m")))

    def is_text(v):
        return v.isNull() | (F.schema_of_variant(v) == "STRING")

    fields_ok = F.forall(
        F.map_values(F.col("_m")), lambda e: e.isNotNull() & is_text(e["name"]) & is_text(e["unit"])
    )
    ok = F.col("_m").isNotNull() & fields_ok
    entries = F.transform(
        F.map_entries(F.col("_m")),
        lambda e: F.struct(
            e["key"].alias("oid"),
            F.coalesce(F.variant_get(e["value"]["name"], "$", "string"), F.lit("")).alias("name"),
            F.coalesce(F.variant_get(e["value"]["unit"], "$", "string"), F.lit("")).alias("unit"),
        ),
    )
    return s.select("mapping_id", F.when(ok, entries).alias("entries"), F.coalesce(ok, F.lit(False)).alias("ok"))


def mapping_entries(parsed: DataFrame) -> DataFrame:
    """Every entry of every good file, with its position in the file."""
    return parsed.filter("ok").select(
        "mapping_id", F.posexplode("entries").alias("pos", "e")
    ).select("mapping_id", "pos", "e.oid", "e.name", "e.unit")


def mapping_scan(files: DataFrame) -> DataFrame:
    """One ``(mapping_id, oid, name, unit)`` per distinct key of each good file; the first entry wins."""
    e = mapping_entries(parse_mapping_files(files))
    first = e.groupBy("mapping_id", "oid").agg(F.min_by(F.struct("name", "unit"), F.col("pos")).alias("_e"))
    return first.select("mapping_id", "oid", "_e.name", "_e.unit")


def bad_mapping_files(files: DataFrame) -> DataFrame:
    """Mapping files that give no entries because they do not parse."""
    return parse_mapping_files(files).filter(~F.col("ok")).select("mapping_id")


def _blank(c):
    return c.isNull() | (c == "")


def target_resolve(targets: DataFrame, *carry: str) -> DataFrame:
    """Fill inventory defaults, split the endpoint and flag unusable targets.

    ``reason`` is the first of missing_host, missing_watchlist,
    missing_endpoint, bad_interval and invalid_endpoint that applies; the
    endpoint columns are NULL when it is set.  ``carry`` names further columns
    of the inventory to keep as they are.
    """
    s = targets.select(
        "target_id",
        "host",
        F.coalesce(F.col("port"), F.lit(DEFAULT_PORT)).alias("port"),
        F.coalesce(F.col("community"), F.lit(DEFAULT_COMMUNITY)).alias("community"),
        "watchlist_id",
        "mapping_id",
        "endpoint_url",
        F.coalesce(F.col("interval_s"), F.lit(DEFAULT_INTERVAL_S)).alias("interval_s"),
        F.coalesce(F.col("retries"), F.lit(DEFAULT_RETRIES)).alias("retries"),
        F.coalesce(F.col("timeout_ms"), F.lit(DEFAULT_TIMEOUT_MS)).alias("timeout_ms"),
        oidurl.split_endpoint(F.col("endpoint_url")).alias("_ep"),
    )
    reason = (
        F.when(_blank(F.col("host")), F.lit("missing_host"))
        .when(_blank(F.col("watchlist_id")), F.lit("missing_watchlist"))
        .when(_blank(F.col("endpoint_url")), F.lit("missing_endpoint"))
        .when(F.col("interval_s") <= 0, F.lit("bad_interval"))
        .when(F.col("_ep").isNull(), F.lit("invalid_endpoint"))
    )
    s = s.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return s.select(
        "target_id",
        "host",
        "port",
        "community",
        "watchlist_id",
        "mapping_id",
        "interval_s",
        "retries",
        "timeout_ms",
        F.when(ok, F.col("_ep.scheme")).alias("endpoint_scheme"),
        F.when(ok, F.col("_ep.host")).alias("endpoint_host"),
        F.when(ok, F.col("_ep.port")).alias("endpoint_port"),
        F.when(ok, F.col("_ep.path")).alias("endpoint_path"),
        "reason",
        *carry,
    )


PLAN_COLUMNS = (
    "target_id",
    "ordinal",
    "oid",
    "host",
    "port",
    "community",
    "retries",
    "timeout_ms",
    "interval_s",
    "mapping_id",
)


def poll_plan(resolved_targets: DataFrame, capped: DataFrame) -> DataFrame:
    """Every valid target with every kept entry of its list, in list order.

    The kept entries are at most ``limit`` per list, so they are broadcast
    (behind a size check) and a list shared by many targets causes no skew.
    """
    valid = resolved_targets.filter(F.col("reason").isNull()).drop("reason")
    entries = sized_broadcast(capped.select("watchlist_id", "ordinal", "oid"))
    return valid.join(entries, "watchlist_id").select(*PLAN_COLUMNS)


def collector_endpoints(targets: DataFrame) -> DataFrame:
    """Valid targets with their collector: the URL as configured (``endpoint``) and its parts."""
    valid = target_resolve(targets, "endpoint_url").filter(F.col("reason").isNull())
    parts = ["endpoint_scheme", "endpoint_host", "endpoint_port", "endpoint_path"]
    return valid.select("target_id", *parts, F.col("endpoint_url").alias("endpoint"))


def poller_assignment(plan: DataFrame, pollers: int = 16) -> DataFrame:
    """Share one polling cycle's targets out so that no poller waits much longer than the rest.

    A target's weight is how long its poller waits when it never answers.
    Laid end to end, the weights are cut into ``pollers`` equal stretches
    and each target goes to the poller whose stretch it starts in, so no
    poller exceeds the mean by more than one target.
    """
    wait_ms = (
        F.count("*") * F.greatest(F.first("retries").cast("double") + 1, F.lit(0.0))
        * F.greatest(F.first("timeout_ms").cast("double"), F.lit(0.0))
    )
    loads = plan.groupBy("target_id").agg(F.count("*").alias("oids"), wait_ms.alias("_ms"))
    loads = loads.withColumn("_group", F.pmod(F.xxhash64("target_id"), F.lit(ASSIGNMENT_GROUPS)))
    # Running totals inside each group start from the totals of the groups before it.
    groups = loads.groupBy("_group").agg(F.sum("_ms").alias("_sum"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    inside = Window.partitionBy("_group").orderBy("target_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum("_ms").over(inside), F.lit(0.0))
    laid = loads.join(F.broadcast(groups), "_group").withColumn("_start", start)
    stretch = F.floor(F.col("_start") * pollers / F.nullif("_total", F.lit(0.0)))
    poller = F.least(F.coalesce(stretch, F.pmod("_group", F.lit(pollers))), F.lit(pollers - 1)).cast("int")
    return laid.select("target_id", poller.alias("poller"), "oids", (F.col("_ms") / 1000).alias("worst_s"))


def targets_without_oids(resolved_targets: DataFrame, capped: DataFrame) -> DataFrame:
    """Valid targets whose list is missing or has no valid line."""
    valid = resolved_targets.filter(F.col("reason").isNull())
    lists = capped.select("watchlist_id").distinct()
    return valid.join(lists, "watchlist_id", "left_anti")


# The same results in plain SQL (DuckDB dialect), over tables registered as views by their names; tests compare the two.

WATCHLIST_SCAN_SQL = r"""
SELECT watchlist_id, line_no, text
FROM (
    SELECT watchlist_id, line_no,
           regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+', '') AS text
    FROM watchlist_lines
)
WHERE text <> '' AND NOT starts_with(text, '#')
"""

OID_VALIDATE_SQL = r"""
WITH scanned AS (""" + WATCHLIST_SCAN_SQL + r"""),
shaped AS (
    SELECT *, regexp_full_match(text, '[0-9]+([.][0-9]+){0,63}') AS ok_shape FROM scanned
),
parsed AS (
    SELECT *,
           CASE WHEN ok_shape THEN list_transform(string_split(text, '.'),
                lambda x: CASE WHEN length(ltrim(x, '0')) > 10 THEN NULL
                          ELSE CAST(coalesce(nullif(ltrim(x, '0'), ''), '0') AS BIGINT) END) END AS a
    FROM shaped
),
judged AS (
    SELECT *,
           CASE WHEN a IS NULL OR list_count(a) <> len(a) OR list_max(a) > 4294967295 THEN 'invalid_oid'
                WHEN len(a) = 1 AND a[1] = 0 THEN 'invalid_oid'
                WHEN a[len(a)] <> 0 THEN 'not_scalar' END AS reason
    FROM parsed
)
SELECT watchlist_id, line_no, text,
       CASE WHEN reason IS NULL THEN array_to_string(list_transform(a, lambda x: CAST(x AS VARCHAR)), '.') END AS oid,
       CASE WHEN reason IS NULL THEN a END AS arcs,
       reason
FROM judged
"""

WATCHLIST_CAP_SQL = r"""
SELECT watchlist_id, ordinal, line_no, oid, arcs
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY line_no) AS INTEGER) AS ordinal
    FROM (""" + OID_VALIDATE_SQL + r""")
    WHERE reason IS NULL
)
WHERE ordinal <= 128
"""

TARGET_RESOLVE_SQL = r"""
WITH t AS (
    SELECT target_id, host, coalesce(port, 161) AS port, coalesce(community, 'public') AS community,
           watchlist_id, mapping_id, endpoint_url,
           coalesce(interval_s, 10) AS interval_s, coalesce(retries, 2) AS retries,
           coalesce(timeout_ms, 1000) AS timeout_ms,
           strpos(endpoint_url, '://') AS sep
    FROM targets
),
u AS (
    SELECT *,
           CASE WHEN sep > 0 THEN substr(endpoint_url, 1, sep - 1) END AS scheme,
           CASE WHEN sep > 0 THEN substr(endpoint_url, sep + 3) END AS rest
    FROM t
),
v AS (
    SELECT *,
           CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) ELSE rest END AS hostport,
           CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/')) ELSE '/' END AS path
    FROM u
),
w AS (
    SELECT *,
           CASE WHEN strpos(hostport, ':') > 0 THEN substr(hostport, 1, strpos(hostport, ':') - 1) ELSE hostport END AS ep_host,
           CASE WHEN strpos(hostport, ':') > 0
                THEN coalesce(TRY_CAST(nullif(ltrim(regexp_extract(substr(hostport, strpos(hostport, ':') + 1), '^[0-9]*'), '0'), '') AS BIGINT), 0)
                WHEN scheme = 'https' THEN 443 ELSE 80 END AS ep_port
    FROM v
),
r AS (
    SELECT *,
           CASE WHEN host IS NULL OR host = '' THEN 'missing_host'
                WHEN watchlist_id IS NULL OR watchlist_id = '' THEN 'missing_watchlist'
                WHEN endpoint_url IS NULL OR endpoint_url = '' THEN 'missing_endpoint'
                WHEN interval_s <= 0 THEN 'bad_interval'
                WHEN sep = 0 OR strlen(scheme) > 7 OR ep_host = '' OR ep_port < 1 OR ep_port > 65535
                     OR ep_port IS NULL THEN 'invalid_endpoint' END AS reason
    FROM w
)
SELECT target_id, host, port, community, watchlist_id, mapping_id, interval_s, retries, timeout_ms,
       CASE WHEN reason IS NULL THEN scheme END AS endpoint_scheme,
       CASE WHEN reason IS NULL THEN ep_host END AS endpoint_host,
       CASE WHEN reason IS NULL THEN CAST(ep_port AS INTEGER) END AS endpoint_port,
       CASE WHEN reason IS NULL THEN path END AS endpoint_path,
       reason
FROM r
"""


def file_digests(lines: DataFrame, files: DataFrame) -> DataFrame:
    """A digest of every OID list and mapping file (``kind``, ``file_id``, ``digest``), equal only for equal content."""
    line = lambda seed: F.bit_xor(F.xxhash64("line_no", "line", F.lit(seed)))
    lists = lines.groupBy(F.col("watchlist_id").alias("file_id")).agg(F.concat_ws(":", F.count("*"), line(1), line(2)).alias("digest"))
    mappings = files.select(F.col("mapping_id").alias("file_id"), F.sha2("body", 256).alias("digest"))
    kind = lambda df, name: df.select(F.lit(name).alias("kind"), "file_id", "digest")
    return kind(lists, "watchlist").unionByName(kind(mappings, "mapping"))
