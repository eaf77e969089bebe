"""String expressions for keys and delimited payloads.

Nothing here trims white space: padding, carriage returns and empty strings
are ordinary parts of a key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: ColumnLike) -> Column:
    """Lower case by the Unicode case mapping, independent of any locale.

    Under a binary collation the mapping of non-ASCII text follows the JVM's
    locale, so it is done under the Unicode collation; the result compares
    byte by byte again.
    """
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def has_delimiter(c: ColumnLike, delimiter: str = ":") -> Column:
    """True when the value contains the delimiter; null for a null value."""
    return F.instr(_col(c), delimiter) > 0


def split_fields(c: ColumnLike, delimiter: str = ":") -> Column:
    """Fields of a delimited value after trailing delimiters are removed.

    ``'a:b:c' -> [a, b, c]``, ``'a:' -> [a]``, ``':b' -> ['', b]``,
    ``'a::c' -> [a, '', c]``, ``':' -> ['']``.  Dropping the trailing
    delimiters first makes ``'u:'`` and ``'u::'`` parse to a single field, as a
    split that discards trailing empty fields would.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    return F.split(F.rtrim(_col(c), F.lit(delimiter)), re.escape(delimiter))


def strip_trailing(c: ColumnLike, delimiter: str = ":") -> Column:
    """The value without its trailing delimiters."""
    return F.rtrim(_col(c), F.lit(delimiter))


def leading_field(c: ColumnLike, index: int, delimiter: str = ":") -> Column:
    """Zero-based field ``index`` of a value already stripped of trailing
    delimiters, found by plain substring search (no regular expression and
    no array).  Callers check first that the value has that many fields."""
    head = F.substring_index(_col(c), delimiter, index + 1)
    return head if index == 0 else F.substring_index(head, delimiter, -1)


def field_count(fields: Column) -> Column:
    return F.size(fields)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, or null when there are not that many fields."""
    return F.get(fields, index)
