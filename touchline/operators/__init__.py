"""Reusable DataFrame operators: data rules and shaping."""

from touchline.operators.checks import (
    check_accepted_values,
    check_grain,
    check_group_size,
    check_not_null,
    check_part_within_whole,
    check_relationship,
    check_unique,
    count_rows,
    key_profile,
)
from touchline.operators.shaping import (
    conditional_counts,
    flatten,
    join_onto_spine,
    pct_where,
    rounded_sums,
    stack_labelled,
    unnest,
)

__all__ = [
    "check_accepted_values", "check_grain", "check_group_size", "check_not_null",
    "check_part_within_whole", "check_relationship", "check_unique", "count_rows",
    "key_profile", "conditional_counts", "flatten",
    "join_onto_spine", "pct_where", "rounded_sums", "stack_labelled", "unnest",
]
