"""From winning varbinds to named gauge points.

The chain is ``type_filter`` -> ``gauge_value`` -> ``mapping_join`` ->
``metric_naming``.  All steps are projections except the mapping lookup,
a left equi-join on ``(mapping_id, oid)`` against a dimension table that is
broadcast only when its row count is under a checked limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import numbers
from gaugeline.functions.plan import fence
from gaugeline.functions.timecols import epoch_nanos

INTEGER = 2
OCTET_STRING = 4
TIMETICKS = 67
SUPPORTED_TAGS = (INTEGER, OCTET_STRING, TIMETICKS)

# Dimension tables of at most this many rows, and bytes as text, are broadcast to their join.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether a table has at most ``max_rows`` rows and ``max_bytes`` bytes.

    This is a proven bound, unlike the optimizer's size estimate; counting stops
    after ``max_rows + 1`` rows, so the check stays cheap for the dimension
    tables it is meant for.
    """
    some = df.limit(max_rows + 1).select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    rows, size = some.agg(F.count("*"), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` is small, else ``df`` unchanged.

    Beyond the limit the join stays a shuffled sort-merge join instead of
    shipping a large table to every executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def varbinds(resolved: DataFrame) -> DataFrame:
    """Polls whose outcome is ``ok``, with their winning attempt's fields."""
    return resolved.filter(F.col("outcome") == "ok")


def with_type_reason(vb: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for INTEGER, OCTET STRING and TimeTicks, else unsupported_type."""
    return vb.withColumn(
        "reason",
        F.when(F.col("value_tag").isin(*SUPPORTED_TAGS), F.lit(None).cast("string")).otherwise(
            F.lit("unsupported_type")
        ),
    )


def gauge_number(value_tag: Column, int_value: Column, raw_value: Column) -> Column:
    """The double a supported varbind becomes (may be non-finite for text)."""
    text_value = numbers.leading_number(numbers.octet_text(raw_value))
    return (
        F.when(value_tag == TIMETICKS, int_value.cast("double") * F.lit(10.0))
        .when(value_tag == INTEGER, int_value.cast("double"))
        .otherwise(text_value)
    )


def with_gauge_value(typed: DataFrame) -> DataFrame:
    """Add ``value`` to rows whose ``reason`` is NULL; a non-finite number sets reason non_finite."""
    raw = gauge_number(F.col("value_tag"), F.col("int_value"), F.col("raw_value"))
    s = typed.withColumn("_raw_number", F.when(F.col("reason").isNull(), raw))
    finite = numbers.is_finite(F.col("_raw_number"))
    return (
        s.withColumn("value", F.when(finite, F.col("_raw_number")))
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason")).when(~finite, F.lit("non_finite")),
        )
        .drop("_raw_number")
    )


#: Parts that a busy entry's rows are split into where the mapping is too large to broadcast.
MAPPING_PARTS = 16


def join_mapping(gauges: DataFrame, mapping: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join the mapping entry of each row's response OID in its poll's mapping file.

    ``mapping`` has unique ``(mapping_id, oid)``, so rows are never
    multiplied.  Adds ``mapped_name`` and ``mapped_unit`` (NULL on a miss).
    A mapping of more than ``max_rows`` rows is shuffled: each entry goes to
    several tasks, which share the rows of a busy one, and rows without a
    mapping file are spread over all tasks, as they match nothing.
    """
    dim = mapping.select(
        "mapping_id", "oid", F.col("name").alias("mapped_name"), F.col("unit").alias("mapped_unit")
    )
    if is_small(dim, max_rows):
        return gauges.join(F.broadcast(dim), ["mapping_id", "oid"], "left")
    spread = F.xxhash64("poll_id")
    part = F.when(F.col("mapping_id").isNull() | F.col("oid").isNull(), -1 - F.pmod(spread, F.lit(1 << 20))).otherwise(F.pmod(spread, F.lit(MAPPING_PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MAPPING_PARTS - 1).cast("long")))
    joined = gauges.withColumn("_part", part).join(dim.withColumn("_part", parts).hint("merge"), ["mapping_id", "oid", "_part"], "left")
    return joined.drop("_part")


def metric_name(mapped_name: Column, oid: Column) -> Column:
    """The mapped name, or ``snmp.<oid>`` when it is missing or empty."""
    n = F.coalesce(mapped_name, F.lit(""))
    return F.when(n != "", n).otherwise(F.concat(F.lit("snmp."), oid))


def metric_unit(mapped_name: Column, mapped_unit: Column, value_tag: Column) -> Column:
    """The unit: the mapped one with a name, ``ms`` for TimeTicks lacking a unit, else ''."""
    n = F.coalesce(mapped_name, F.lit(""))
    u = F.coalesce(mapped_unit, F.lit(""))
    ticks_default = (value_tag == TIMETICKS) & (u == "")
    return F.when(ticks_default, F.lit("ms")).when(n != "", u).otherwise(F.lit(""))


def with_metric_naming(joined: DataFrame) -> DataFrame:
    """Add ``name`` and ``unit`` from the mapping entry, the OID and the value type."""
    return joined.withColumn(
        "name", metric_name(F.col("mapped_name"), F.col("oid"))
    ).withColumn("unit", metric_unit(F.col("mapped_name"), F.col("mapped_unit"), F.col("value_tag")))


def with_poll_reason(resolved: DataFrame) -> DataFrame:
    """Add ``reason`` to every resolved poll: its failed outcome, unsupported_type, or NULL."""
    return resolved.withColumn(
        "reason",
        F.when(F.col("outcome") != "ok", F.col("outcome")).when(
            ~F.col("value_tag").isin(*SUPPORTED_TAGS), F.lit("unsupported_type")
        ),
    )


def point_rows(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every resolved poll carried through typing, conversion, mapping and naming, in one pass.

    ``reason`` is NULL for a gauge point, else why the poll gives none: the
    failed outcome, unsupported_type or non_finite.  One pass serves both
    the points and the ledger, so the replies are decoded once.
    """
    valued = fence(with_gauge_value(with_poll_reason(resolved)))
    named = with_metric_naming(join_mapping(valued, mapping))
    return named.withColumn(
        "time_unix_nano", F.when(F.col("reason").isNull(), epoch_nanos(F.col("recv_ts")))
    )


POINT_COLUMNS = ("poll_id", "target_id", "name", "unit", "value", "time_unix_nano")


def points_of(rows: DataFrame) -> DataFrame:
    """The gauge points among ``point_rows`` output."""
    return rows.filter(F.col("reason").isNull()).select(*POINT_COLUMNS)


def poll_fates(resolved: DataFrame) -> DataFrame:
    """Add ``fate`` to every resolved poll: ``point``, or why it gave no point.

    The fate needs no mapping lookup: it follows from the outcome, the value
    tag and whether the number is finite.
    """
    valued = with_gauge_value(with_poll_reason(resolved))
    return valued.withColumn("fate", F.coalesce(F.col("reason"), F.lit("point")))
