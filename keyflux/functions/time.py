"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / _SECONDS_PER_DAY).cast("int"))
