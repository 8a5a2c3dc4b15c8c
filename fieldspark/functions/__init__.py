"""Column-level functions: cleaning, guarded casts, keys, durations and SLA outcomes."""

from fieldspark.functions.columns import (
    as_of_literal,
    clean_text,
    count_if,
    hours_between,
    is_blank,
    is_valid_value,
    month_start,
    parse,
    safe_cast,
    safe_divide,
    sla_outcome,
    strip,
    surrogate_key,
    text,
)

__all__ = [
    "as_of_literal",
    "clean_text",
    "count_if",
    "hours_between",
    "is_blank",
    "is_valid_value",
    "month_start",
    "parse",
    "safe_cast",
    "safe_divide",
    "sla_outcome",
    "strip",
    "surrogate_key",
    "text",
]
