"""Text-to-number and number-to-text rules of the gauge path.

``leading_number`` reads an OCTET STRING the way C's ``atof`` does: the
longest leading number of the text, 0 when there is none.
``format_g10`` prints a double as C's ``%.10g``: ten significant digits,
trailing zeros removed, exponent form below 1e-4 or from 1e10 on, and exact
ties rounded to even.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number at the start of the text (after white space is skipped).
DECIMAL_PREFIX = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A hexadecimal number at the start of the text.
HEX_PREFIX = r"^([+-]?)0[xX]([0-9A-Fa-f]+)"
# Infinity and not-a-number, in any case (so 'Information' counts too).
NON_FINITE_PREFIX = r"(?i)^[+-]?(?:inf|nan)"

_INF = float("inf")


def octet_text(raw: Column) -> Column:
    """What ``atof`` sees of a string value.

    At most the first 127 bytes, cut at the first NUL byte, read as
    ISO-8859-1 so any byte is one character, with leading white space
    skipped.
    """
    text = F.decode(F.substring(raw, 1, 127), "ISO-8859-1")
    text = F.substring_index(text, "\u0000", 1)
    return F.regexp_replace(text, r"^\s+", "")


def _hex_value(sign: Column, digits: Column) -> Column:
    """The double nearest to a hexadecimal number of any length."""
    trimmed = F.regexp_replace(digits, "^0+", "")
    head, rest = F.substring(trimmed, 1, 16), F.substring(trimmed, 17, 200)
    # Sixteen digits hold more bits than a double; of the rest only matters whether
    # anything is left, which an odd last digit says just as well.
    odd = F.concat(F.substring(head, 1, 15), F.translate(F.substring(head, 16, 1), "02468ACEace", "13579BDFBDF"))
    whole = F.conv(F.when(rest.rlike("[^0]"), odd).otherwise(head), 16, 10).cast("double")
    magnitude = F.when(trimmed == "", F.lit(0.0)).otherwise(whole * F.pow(F.lit(16.0), F.length(rest).cast("double")))
    return F.when(sign == "-", -magnitude).otherwise(magnitude)


def leading_number(text: Column) -> Column:
    """Value of the leading number of ``text`` (already whitespace-trimmed).

    Hexadecimal (``0x1A``) is tried first, then infinity and NaN, then a
    decimal number.  No number gives 0.0; overflow gives infinity.
    """
    hex_digits = F.regexp_extract(text, HEX_PREFIX, 2)
    hex_sign = F.regexp_extract(text, HEX_PREFIX, 1)
    decimal = F.regexp_extract(text, DECIMAL_PREFIX, 0)
    return (
        F.when(hex_digits != "", _hex_value(hex_sign, hex_digits))
        .when(text.rlike(NON_FINITE_PREFIX), F.lit(float("nan")))
        .when(decimal != "", decimal.try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def has_leading_number(text: Column) -> Column:
    """Whether ``text`` (whitespace-trimmed) starts with any number at all."""
    return text.rlike(DECIMAL_PREFIX) | text.rlike(HEX_PREFIX) | text.rlike(NON_FINITE_PREFIX)


def is_finite(x: Column) -> Column:
    """True for a finite double."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def format_g10(x: Column) -> Column:
    """C ``%.10g`` of a finite double: rounded from its exact binary value, ties to even.

    Java's formatter rounds the shortest decimal form instead, which differs
    for some values, so Python's does the work, an Arrow batch at a time.
    """

    def printed(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else f"{v:.10g}" for v in values.to_pylist()], pa.string())

    return F.arrow_udf(printed, "string")(x)
