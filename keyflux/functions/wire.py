"""The counts topic's wire format: a count is an 8-byte big-endian
two's-complement signed integer.  Both directions are exact for every 64-bit
value, including the extremes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LONG_WIDTH = 8


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def encode_long(c) -> Column:
    """BIGINT -> 8 bytes, big-endian.  ``hex`` of a negative long already
    yields the 16-digit two's-complement form; positives are left-padded."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 2 * LONG_WIDTH, "0"))


def is_long_width(c) -> Column:
    """True when a binary value is exactly 8 bytes long."""
    return F.octet_length(_col(c)) == LONG_WIDTH


def decode_long(c) -> Column:
    """8 bytes, big-endian -> BIGINT.  Callers check the width first; any
    other width decodes to null rather than to a wrong number."""
    b = _col(c)
    value = F.conv(F.hex(b), 16, -10).cast("long")
    return F.when(is_long_width(b), value)
