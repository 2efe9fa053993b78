"""Column expressions: exact aggregates, rounding, rates, keys and labels."""

from touchline.functions.exact import exact_mean, exact_sum
from touchline.functions.keys import fixture_label, surrogate_key, zero_fill
from touchline.functions.rounding import pct, per_30, round_half_away

__all__ = [
    "exact_mean", "exact_sum", "fixture_label", "pct", "per_30",
    "round_half_away", "surrogate_key", "zero_fill",
]
