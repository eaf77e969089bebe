"""Record, ordering, table and join operators over keyed logs."""

from keyflux.operators.records import (
    VALID, NO_DELIMITER, MALFORMED, drop_copies, fold_values, key_by_value,
    keep_with_delimiter, parse_pairs, valid_pairs, malformed_pairs, fail_on_malformed,
)
from keyflux.operators.ordering import heavy_keys, running_total, previous_value
from keyflux.operators.tables import (
    count_by_key, latest_by_key, current_table, current_members, membership_deltas,
)
from keyflux.operators.joins import lookup_as_of, lookup_current

__all__ = [
    "VALID", "NO_DELIMITER", "MALFORMED", "drop_copies", "fold_values", "key_by_value",
    "keep_with_delimiter", "parse_pairs", "valid_pairs", "malformed_pairs", "fail_on_malformed",
    "heavy_keys", "running_total", "previous_value",
    "count_by_key", "latest_by_key", "current_table", "current_members", "membership_deltas",
    "lookup_as_of", "lookup_current",
]
