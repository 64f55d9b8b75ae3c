"""Column expressions: cleaning rules and row predicates, all native Spark."""

from ventaflow.functions.cleaning import (
    MISSING_TOKENS,
    clean_amount,
    clean_code,
    clean_text,
    composite_key,
    null_tokens,
)
from ventaflow.functions.predicates import (
    all_blank,
    compare,
    compound,
    contains_any,
    criteria,
    empty_or_zero,
    matches,
    not_contains_any,
    starts_with_any,
)

__all__ = [
    "MISSING_TOKENS",
    "all_blank",
    "clean_amount",
    "clean_code",
    "clean_text",
    "compare",
    "composite_key",
    "compound",
    "contains_any",
    "criteria",
    "empty_or_zero",
    "matches",
    "not_contains_any",
    "null_tokens",
    "starts_with_any",
]
