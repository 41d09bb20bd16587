"""Decode captured replies and settle each poll's attempts.

``response_decode`` turns datagrams into typed rows with a status.
``response_match`` pairs polls with their attempts on ``poll_id`` and flags
stale replies, and ``attempt_resolve`` reduces the attempts of a poll to one
outcome: the first decisive attempt wins.

Partitioning: captures and polls are hash-partitioned on ``poll_id`` once.
De-duplication, the join and the per-poll aggregation all reuse that
partitioning, so the whole chain costs one shuffle per input table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeline.functions import ber_arrow
from gaugeline.functions.plan import fence

# Failures of the envelope end the poll whatever the request id says.
ENVELOPE_FAILURES = (
    "bad_message",
    "no_version",
    "version_mismatch",
    "no_community",
    "no_pdu",
    "bad_pdu_tag",
    "bad_pdu_header",
)
# Statuses that settle a poll only when the reply carries the poll's request id.
MATCHED_STATUSES = ("ok", "bad_varbind_list", "bad_varbind", "bad_oid", "no_value")

DECODED_COLUMNS = (
    "status",
    "response_id",
    "error_status",
    "error_index",
    "oid",
    "value_tag",
    "int_value",
    "raw_value",
)


_DECODED_TYPES = (
    T.StringType(), T.LongType(), T.LongType(), T.LongType(), T.StringType(), T.IntegerType(), T.LongType(), T.BinaryType(),
)
DECODED_FIELDS = [T.StructField(name, kind) for name, kind in zip(DECODED_COLUMNS, _DECODED_TYPES)]
COMMUNITY_FIELD = T.StructField("community", T.BinaryType())


def decode_payloads(df: DataFrame, keep_community: bool = False) -> DataFrame:
    """``df`` with its datagrams, the column ``payload``, replaced by their decoded fields.

    ``keep_community`` adds the community's bytes, for audits.
    """
    fields = T.StructType([*DECODED_FIELDS, *([COMMUNITY_FIELD] if keep_community else [])])
    names = fields.names

    def decode(payloads: pa.Array) -> pa.Array:
        return ber_arrow.decode_struct(payloads, names)

    # Only the datagrams go to Python.  Spark may repeat a deterministic function in
    # filters above; this one runs once a row.
    decoded = df.withColumn("_decoded", F.arrow_udf(decode, fields).asNondeterministic()(F.col("payload")))
    return decoded.select(*[c for c in df.columns if c != "payload"], "_decoded.*")


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Captures hash-partitioned on ``poll_id`` with identical rows collapsed.

    The hash partitioning serves every later per-poll join and aggregation;
    the distinct is a hash aggregate on that same partitioning.
    """
    return captures.repartition("poll_id").distinct()


def distinct_polls(polls: DataFrame, together: bool = False) -> DataFrame:
    """Polls hash-partitioned on ``poll_id`` with identical rows collapsed.

    ``together`` says that they are stored so already.
    """
    return (polls if together else polls.repartition("poll_id")).distinct()


def decoded_captures(captures: DataFrame, keep_community: bool = False) -> DataFrame:
    """Every distinct capture with its decoded fields (orphans included).

    Datagrams are decoded where they are read.  Rows that come out of a Python
    function have no known partitioning, so the one shuffle follows it.
    """
    return distinct_captures(decode_payloads(captures, keep_community=keep_community))


def response_decode(captures: DataFrame) -> DataFrame:
    """One decoded row per ``(poll_id, attempt)`` of the captures."""
    d = decoded_captures(captures)
    return d.select("poll_id", "attempt", "recv_ts", *DECODED_COLUMNS)


def capture_redact(captures: DataFrame) -> DataFrame:
    """Distinct captures with the community masked in every datagram.

    Nothing else changes.  A datagram whose community can't be located is
    withheld: its payload is NULL and ``withheld`` true.
    """
    masked = F.arrow_udf(ber_arrow.mask_community, "binary")(F.col("payload"))
    shared = fence(distinct_captures(captures).withColumn("_masked", masked))
    return shared.select(
        "poll_id", "attempt", "target_id", "recv_ts", "ingest_ts", F.col("_masked").alias("payload"),
        (F.col("payload").isNotNull() & F.col("_masked").isNull()).alias("withheld"),
    )


def match_attempts(polls: DataFrame, decoded: DataFrame, together: bool = False) -> DataFrame:
    """Polls left-joined to their decoded attempts on ``poll_id``.

    Carries every poll column, the attempt's decoded fields, ``recv_ts`` and
    ``id_match``.  A poll without captures gets one row with status
    ``no_capture`` and NULL attempt.
    """
    att = decoded.drop("target_id", "ingest_ts", "payload")
    # Both sides are already hash-partitioned on poll_id: a sort-merge join
    # needs no further shuffle and leaves rows sorted for the per-poll
    # aggregation, where broadcasting the decoded replies would copy the
    # largest table to every executor.
    joined = distinct_polls(polls, together).join(att.hint("merge"), "poll_id", "left")
    return joined.withColumn("status", F.coalesce(F.col("status"), F.lit("no_capture"))).withColumn(
        "id_match",
        F.when(F.col("response_id").isNotNull(), F.col("response_id") == F.col("request_id")),
    )


def response_match(polls: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per (poll, attempt) with the request and response ids."""
    m = match_attempts(polls, decoded_captures(captures))
    return m.select("poll_id", "target_id", "attempt", "status", "request_id", "response_id", "id_match")


def decisive(status: Column, id_match: Column) -> Column:
    """Whether an attempt settles its poll."""
    return status.isin(*ENVELOPE_FAILURES) | (
        F.coalesce(id_match, F.lit(False)) & status.isin(*MATCHED_STATUSES)
    )


def resolve_matched(matched: DataFrame, keys: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """Reduce matched attempts to one row per poll.

    Keeps the poll columns, ``outcome``, ``winning_attempt``, ``recv_ts``,
    ``attempts``, ``timeouts``, ``stale_replies`` and the winning attempt's
    decoded fields.  The grouping key is the join key, so no new shuffle is
    needed.  Streams add their event-time column to ``keys``.
    """
    order = F.when(decisive(F.col("status"), F.col("id_match")), F.col("attempt"))
    winner = F.struct(
        F.col("attempt").alias("attempt"),
        F.col("recv_ts").alias("recv_ts"),
        *[F.col(c).alias(c) for c in DECODED_COLUMNS],
    )
    poll_cols = [c for c in ("target_id", "mapping_id", "requested_oid", "request_id", "retries", "poll_ts") if c not in keys]
    g = matched.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in poll_cols],
        F.min_by(winner, order).alias("_w"),
        F.count("attempt").alias("attempts"),
        F.sum(F.when(F.col("status") == "timeout", 1).otherwise(0)).alias("timeouts"),
        F.sum(F.when(F.col("id_match") == F.lit(False), 1).otherwise(0)).alias("stale_replies"),
    )
    outcome = (
        F.when(F.col("_w").isNotNull(), F.col("_w.status"))
        .when(F.col("attempts") > 0, F.lit("exhausted"))
        .otherwise(F.lit("no_capture"))
    )
    return g.select(
        *keys,
        *poll_cols,
        outcome.alias("outcome"),
        F.col("_w.attempt").alias("winning_attempt"),
        F.col("_w.recv_ts").alias("recv_ts"),
        "attempts",
        "timeouts",
        "stale_replies",
        *[F.col("_w")[c].alias(c) for c in DECODED_COLUMNS],
    )


def resolved_polls(polls: DataFrame, captures: DataFrame) -> DataFrame:
    """Each distinct poll with its outcome and winning decoded attempt."""
    return resolve_matched(match_attempts(polls, decoded_captures(captures)))


def attempt_resolve(polls: DataFrame, captures: DataFrame) -> DataFrame:
    """One outcome per poll: the first decisive attempt, else exhausted or no_capture."""
    r = resolved_polls(polls, captures)
    return r.select("poll_id", "target_id", "outcome", "winning_attempt", "recv_ts", "attempts")
