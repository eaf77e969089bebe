"""Column expressions shared by the operators: parsing, case folding, wire
encoding of counts and report formatting.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from keyflux.functions.text import (
    fold_case, split_fields, field, field_count, has_delimiter, strip_trailing, leading_field,
)
from keyflux.functions.wire import encode_long, decode_long, is_long_width, LONG_WIDTH
from keyflux.functions.formatting import (
    occurrence_line, preference_sentence, alias_line, pair_payload,
)
from keyflux.functions.time import utc_date

__all__ = [
    "fold_case", "split_fields", "field", "field_count", "has_delimiter", "strip_trailing", "leading_field",
    "encode_long", "decode_long", "is_long_width", "LONG_WIDTH",
    "occurrence_line", "preference_sentence", "alias_line", "pair_payload",
    "utc_date",
]
