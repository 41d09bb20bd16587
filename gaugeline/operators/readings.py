"""Reports that follow single readings: counters, device texts, renamed series and losses on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.plan import fence
from gaugeline.functions.timecols import epoch_nanos, seconds_between, utc_day
from gaugeline.operators import gauges, otlp
from gaugeline.operators.reports import DESCR_OID, LOCATION_OID, NAME_OID, reported_text
from gaugeline.operators.series import day_bucket_micros, with_previous, with_running_counts

COUNTER32, COUNTER64 = 65, 70
CONTACT_OID = "1.3.6.1.2.1.1.4.0"

_NUMBER = "decimal(20,0)"


def counter_reading(value_tag: Column, raw_value: Column) -> Column:
    """A counter's value as a whole number; null if it is empty or too large for its type."""
    digits = F.ltrim(F.hex(raw_value), F.lit("0"))
    fits = F.length(digits) <= F.when(value_tag == COUNTER32, 8).otherwise(16)
    number = F.when(digits == "", F.lit("0")).otherwise(F.conv(digits, 16, 10)).cast(_NUMBER)
    return F.when((F.octet_length(raw_value) > 0) & fits, number)


def counter_rates(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """The increase of each counter since its previous reading, and its rate per second.

    A 32-bit counter that fell has wrapped once; a 64-bit one was reset, and
    its increase isn't known.
    """
    counters = gauges.varbinds(resolved).filter(F.col("value_tag").isin(COUNTER32, COUNTER64))
    read = counters.withColumn("reading", counter_reading(F.col("value_tag"), F.col("raw_value"))).filter(F.col("reading").isNotNull())
    named = fence(gauges.join_mapping(read, mapping).select(
        "poll_id", "target_id", "oid", "value_tag", gauges.metric_name(F.col("mapped_name"), F.col("oid")).alias("name"), "recv_ts", "reading"
    ))
    bucket = day_bucket_micros(F.unix_micros("recv_ts"))
    pairs = with_previous(named, ["target_id", "oid", "value_tag"], ["recv_ts", "poll_id"], ["recv_ts", "reading"], bucket)
    more = F.col("reading") - F.col("prev_reading")
    delta = F.when(more >= 0, more).when(F.col("value_tag") == COUNTER32, more + F.lit(1 << 32)).cast(_NUMBER)
    seconds = seconds_between(F.col("recv_ts"), F.col("prev_recv_ts"))
    return pairs.filter(F.col("prev_recv_ts").isNotNull()).select(
        "poll_id", "target_id", "oid", "value_tag", "name", epoch_nanos(F.col("recv_ts")).alias("time_unix_nano"),
        seconds.alias("seconds"), delta.alias("delta"), F.when(seconds != 0, delta.cast("double") / seconds).alias("rate"),
    )


def device_history(resolved: DataFrame) -> DataFrame:
    """Each stretch of replies in which a device says the same about itself.

    A text that comes back later starts a new row.
    """
    oids = {"descr": DESCR_OID, "sys_name": NAME_OID, "location": LOCATION_OID, "contact": CONTACT_OID}
    field = F.coalesce(*[F.when(F.col("oid") == oid, F.lit(name)) for name, oid in oids.items()])
    said = gauges.varbinds(resolved).filter((F.col("value_tag") == gauges.OCTET_STRING) & F.col("oid").isin(*oids.values()))
    replies = fence(said.select("target_id", field.alias("field"), "poll_id", "recv_ts", reported_text(F.col("raw_value")).alias("text")))
    series, order, bucket = ["target_id", "field"], ["recv_ts", "poll_id"], day_bucket_micros(F.unix_micros("recv_ts"))
    starts = ~F.col("text").eqNullSafe(F.col("prev_text"))
    numbered = with_running_counts(with_previous(replies, series, order, ["text"], bucket), series, order, bucket, {"stretch": starts})
    stretches = numbered.groupBy(*series, "stretch").agg(
        F.min_by("poll_id", F.struct(*order)).alias("first_poll_id"), F.first("text").alias("text"),
        F.min("recv_ts").alias("from_ts"), F.max("recv_ts").alias("last_seen_ts"), F.count("*").alias("replies"),
    )
    following = stretches.select(*series, (F.col("stretch") - 1).alias("stretch"), F.col("from_ts").alias("to_ts"))
    return stretches.join(following, [*series, "stretch"], "left").select(
        *series, "first_poll_id", "text", "from_ts", "last_seen_ts", "to_ts", "replies"
    )


def mapping_preview(point_rows: DataFrame, mapping: DataFrame, candidate: str) -> DataFrame:
    """Series that would change their name or unit if every device used the mapping file ``candidate``.

    ``merged`` counts the devices on which another OID's points would end up
    under the same new name, though not under the same name today.
    """
    entries = mapping.filter(F.col("mapping_id") == candidate).select("oid", F.col("name").alias("_name"), F.col("unit").alias("_unit"))
    points = point_rows.filter(F.col("reason").isNull()).groupBy("target_id", "oid", "value_tag", "name", "unit").agg(F.count("*").alias("points"))
    joined = points.join(gauges.sized_broadcast(entries.withColumn("_listed", F.lit(True))), "oid", "left")
    listed = F.col("_listed").isNotNull()
    renamed = joined.withColumn("new_name", F.when(listed, gauges.metric_name(F.col("_name"), F.col("oid"))).otherwise(F.col("name"))).withColumn(
        "new_unit", F.when(listed, gauges.metric_unit(F.col("_name"), F.col("_unit"), F.col("value_tag"))).otherwise(F.col("unit"))
    )
    series = ["target_id", "oid", "name", "unit", "new_name", "new_unit"]
    per_target = renamed.groupBy(*series).agg(F.sum("points").alias("points"))

    # Of the device's series with the new name, those of neither this OID nor this name.
    names = per_target.select("target_id", "new_name", "oid", "name").distinct()
    count = lambda *keys: F.count("*").over(Window.partitionBy("target_id", "new_name", *keys))
    others = names.withColumn("_others", count() - count("oid") - count("name") + 1)
    changed = (F.col("name") != F.col("new_name")) | (F.col("unit") != F.col("new_unit"))
    return per_target.filter(changed).join(others, ["target_id", "new_name", "oid", "name"]).groupBy(*series[1:]).agg(
        F.sum("points").alias("points"), F.count("*").alias("targets"), F.count_if(F.col("_others") > 0).alias("merged")
    )


def refused_points(response: Column) -> Column:
    """Whether a collector's answer says that it refused points of the document it took."""
    body = F.regexp_extract(F.decode(response, "ISO-8859-1"), r"(?s)\r\n\r\n(.*)", 1)
    # Text after the object closes one of the two wrappings early, so the other one fails.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    refused = F.try_variant_get(parsed, "$.body.partialSuccess.rejectedDataPoints", "string").try_cast("double")
    return F.coalesce(alone & (refused > 0), F.lit(False))


LOSSES = ("unanswered", "unusable", "unaddressed", "undelivered", "refused", "accepted")


def reading_loss_daily(fates: DataFrame, endpoints: DataFrame, answers: DataFrame) -> DataFrame:
    """Per device and UTC day of the poll, how far its readings came on the way to the collector."""
    replies = answers.groupBy("poll_id").agg(
        F.first(otlp.answer_status(F.col("response"))).alias("http_status"), F.first(refused_points(F.col("response"))).alias("_refused")
    )
    addressed = gauges.sized_broadcast(endpoints.select("target_id", F.lit(True).alias("_addressed")))
    polls = fates.select("poll_id", "target_id", "poll_ts", "outcome", "fate").join(addressed, "target_id", "left").join(replies, "poll_id", "left")
    lost = (
        F.when(F.col("outcome") != "ok", "unanswered").when(F.col("fate") != "point", "unusable").when(F.col("_addressed").isNull(), "unaddressed")
        .when(~F.coalesce(otlp.accepted(F.col("http_status")), F.lit(False)), "undelivered").when(F.col("_refused"), "refused").otherwise("accepted")
    )
    counts = polls.withColumn("_lost", lost).groupBy("target_id", utc_day(F.col("poll_ts")).alias("day")).agg(
        F.count("*").alias("polls"), *[F.count_if(F.col("_lost") == step).alias(step) for step in LOSSES]
    )
    return counts.withColumn("accepted_ratio", F.col("accepted") / F.col("polls"))
