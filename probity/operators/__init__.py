"""Reusable relational operators built from DataFrame primitives."""

from probity.operators.aggregate import (
    exact_small_distinct,
    first_per_key,
    key_bands,
    latest_per_key,
    profile_widths,
    string_aggregate,
)
from probity.operators.graph import connected_components
from probity.operators.reshape import (
    as_indicator,
    conform,
    normalize_headers,
    union_aligned,
    union_all,
    union_distinct,
    unpivot_metrics,
)

__all__ = [
    "exact_small_distinct", "first_per_key", "key_bands", "latest_per_key", "profile_widths",
    "string_aggregate", "connected_components",
    "as_indicator", "conform", "normalize_headers", "union_aligned", "union_all", "union_distinct", "unpivot_metrics",
]
