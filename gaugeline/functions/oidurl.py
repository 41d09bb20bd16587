"""OID text and collector URL rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 64 runs of ASCII digits joined by single dots, and nothing else.
_OID_SHAPE = r"\A[0-9]+(?:\.[0-9]+){0,63}\z"
_MAX_ARC = 4294967295


def oid_arcs(text: Column) -> Column:
    """Arc values of a well-formed OID text, else NULL.

    Each run may carry leading zeros but its value must not exceed
    4294967295.
    """
    runs = F.split(text, r"\.", -1)
    trimmed = F.transform(runs, lambda r: F.regexp_replace(r, "^0+(?=[0-9])", ""))
    fits = F.forall(
        trimmed, lambda r: (F.length(r) <= 10) & (r.cast("bigint") <= F.lit(_MAX_ARC))
    )
    arcs = F.transform(trimmed, lambda r: r.cast("bigint"))
    return F.when(text.rlike(_OID_SHAPE) & fits, arcs)


def oid_reason(text: Column, arcs: Column) -> Column:
    """``invalid_oid`` or ``not_scalar`` for a text and its arcs, else NULL.

    The lone OID ``0`` cannot be sent, so it counts as invalid.
    """
    return (
        F.when(arcs.isNull(), F.lit("invalid_oid"))
        .when(F.size(arcs) == 1, F.when(arcs[0] == 0, F.lit("invalid_oid")).otherwise(F.lit("not_scalar")))
        .when(F.element_at(arcs, -1) != 0, F.lit("not_scalar"))
    )


def canonical_oid(arcs: Column) -> Column:
    """Dotted decimal text of arcs, without leading zeros."""
    return F.array_join(F.transform(arcs, lambda a: a.cast("string")), ".")


# scheme :// host [: port] [/ path]; the scheme is what precedes the first '://'.
_URL = r"(?s)\A(.*?)://([^:/]*)(:[^/]*)?(/.*)?\z"


def split_endpoint(url: Column) -> Column:
    """Split a collector URL into ``struct(scheme, host, port, path)``, or NULL when unusable.

    The scheme is at most 7 bytes and the host must not be empty.  A port
    after ':' is its leading decimal number (none counts as 0) and must be
    1-65535; without one the port is 443 for exactly ``https``, else 80.  The
    path keeps any query and defaults to ``/``.
    """
    scheme = F.regexp_extract(url, _URL, 1)
    host = F.regexp_extract(url, _URL, 2)
    port_part = F.regexp_extract(url, _URL, 3)
    path = F.regexp_extract(url, _URL, 4)
    port_digits = F.regexp_extract(port_part, r"\A:([0-9]*)", 1)
    given = F.when(port_digits == "", F.lit(0)).otherwise(
        F.coalesce(F.regexp_replace(port_digits, "^0+(?=[0-9])", "").try_cast("int"), F.lit(-1))
    )
    port = F.when(port_part != "", given).when(scheme == "https", F.lit(443)).otherwise(F.lit(80))
    good = (
        url.rlike(_URL)
        & (F.octet_length(scheme) <= 7)
        & (host != "")
        & (port >= 1)
        & (port <= 65535)
    )
    return F.when(
        good,
        F.struct(
            scheme.alias("scheme"),
            host.alias("host"),
            port.alias("port"),
            F.when(path == "", F.lit("/")).otherwise(path).alias("path"),
        ),
    )
