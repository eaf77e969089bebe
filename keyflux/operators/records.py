"""Stateless record operators: copies, case folding, re-keying and parsing.

All of them are projections and filters, identical in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflux.functions.text import fold_case, has_delimiter, leading_field, strip_trailing

# Parse outcomes of a delimited payload.
VALID = "valid"            # two or more fields
NO_DELIMITER = "ignored"   # no delimiter at all: dropped silently, not an error
MALFORMED = "malformed"    # null, or a delimiter but fewer than two fields


def drop_copies(df: DataFrame, order: str = "seq") -> DataFrame:
    """Keep one row per log position.

    A record delivered twice repeats in full, position included, so rows with
    equal ``order`` are equal in every column and ``distinct`` over the
    projected columns keeps exactly one of them.  That plans as hash
    aggregation throughout, with no sort, and shuffles by the whole row, which
    spreads evenly whatever the key skew.  ``order`` must be among the
    columns so distinct records are never merged.
    """
    if order not in df.columns:
        raise ValueError(f"the position column {order!r} must be kept")
    return df.distinct()


def fold_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Lower-case the value and keep the key."""
    return df.withColumn(value, fold_case(value))


def key_by_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Replace the key with the value."""
    return df.withColumn(key, F.col(value))


def keep_with_delimiter(df: DataFrame, value: str = "value", delimiter: str = ":") -> DataFrame:
    """Keep records whose value contains the delimiter; drop the rest silently."""
    return df.filter(has_delimiter(value, delimiter))


def parse_pairs(df: DataFrame, value: str = "value", first: str = "user",
                second: str = "colour", delimiter: str = ":", status: str = "status") -> DataFrame:
    """Split ``first:second`` payloads and classify every record.

    Trailing delimiters are removed, then the value is split at each
    delimiter; field 1 becomes ``first`` and field 2 ``second``, later fields
    are ignored.  Nothing is trimmed and case is kept.  ``status`` is

    * ``valid``     -- two or more fields (``':c'`` gives first ``''``,
      ``'u::c'`` gives second ``''``);
    * ``ignored``   -- no delimiter at all, including ``''``;
    * ``malformed`` -- a null value, or a delimiter but under two fields
      (``'u:'``, ``'u::'``, ``':'``, ``'::'``).

    ``first`` and ``second`` are null unless the record is valid.
    """
    # After trailing delimiters are stripped, a second field exists exactly
    # when a delimiter is left; the fields are then found by substring search.
    stripped = strip_trailing(value, delimiter)
    state = (F.when(F.col(value).isNull(), F.lit(MALFORMED))
             .when(~has_delimiter(value, delimiter), F.lit(NO_DELIMITER))
             .when(~has_delimiter(stripped, delimiter), F.lit(MALFORMED))
             .otherwise(F.lit(VALID)))
    ok = state == VALID
    return df.withColumns({
        status: state,
        first: F.when(ok, leading_field(stripped, 0, delimiter)),
        second: F.when(ok, leading_field(stripped, 1, delimiter)),
    })


def valid_pairs(parsed: DataFrame, status: str = "status") -> DataFrame:
    return parsed.filter(F.col(status) == VALID).drop(status)


def malformed_pairs(parsed: DataFrame, status: str = "status") -> DataFrame:
    return parsed.filter(F.col(status) == MALFORMED).drop(status)


def fail_on_malformed(parsed: DataFrame, status: str = "status", order: str = "seq") -> DataFrame:
    """Raise at run time on the first malformed record instead of routing it
    to quarantine, for jobs that must stop on bad input."""
    bad = F.col(status) == MALFORMED
    message = F.concat(F.lit("malformed record at "), F.col(order).cast("string"))
    return parsed.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
