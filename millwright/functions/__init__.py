"""Column expressions shared by the jobs: time parsing, limits, rates, keys."""

from millwright.functions.limits import (
    ANOMALY_LABEL,
    LIMITS,
    any_breach,
    breach,
    breach_count,
)
from millwright.functions.rates import percentage, rate_or_zero
from millwright.functions.text import normalize_key, strip_upper
from millwright.functions.timeparse import (
    TIME_FORMATS,
    format_number,
    parse_mixed,
)

__all__ = [
    "ANOMALY_LABEL",
    "LIMITS",
    "TIME_FORMATS",
    "any_breach",
    "breach",
    "breach_count",
    "format_number",
    "normalize_key",
    "parse_mixed",
    "percentage",
    "rate_or_zero",
    "strip_upper",
]
