"""Text helpers for the ``::``-delimited deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional minus sign.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# A plain decimal number: digits with an optional fractional part.
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
BYTE_ORDER_MARK = "\ufeff"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of ``line``."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_leading_bom(line: Column) -> Column:
    """Remove one byte-order mark at the very start of ``line``."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def split_fixed(text: Column, separator: str, n: int) -> list[Column]:
    """Split into exactly ``n`` fields at the first ``n - 1`` separators.

    Further separators stay inside the last field and missing fields are empty
    strings. ``separator`` is a regular expression.
    """
    parts = F.split(text, separator, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def parse_long(text: Column) -> Column:
    """A 64-bit decimal integer, or null when ``text`` is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as a double, or null when ``text`` is not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
