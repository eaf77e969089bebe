"""Text renderings of counts, enrichment sentences and pair payloads.

Callers filter out null inputs first: the formatting functions would print a
null as the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def occurrence_line(key, n) -> Column:
    """``<key> occurred <n> times.`` -- the wording stays plural for 1."""
    return F.concat(_col(key), F.lit(" occurred "), _col(n).cast("string"), F.lit(" times."))


def preference_sentence(name, colour) -> Column:
    """``<name> now likes '<colour>' the most``."""
    return F.concat(_col(name), F.lit(" now likes '"), _col(colour), F.lit("' the most"))


def alias_line(alias, text) -> Column:
    """``<alias> alias <text>``: a report line for one enrichment sentence."""
    return F.concat(_col(alias), F.lit(" alias "), _col(text))


def pair_payload(first, second, delimiter: str = ":") -> Column:
    """``<first>:<second>``, the payload the choice log carries."""
    return F.concat(_col(first), F.lit(delimiter), _col(second))
