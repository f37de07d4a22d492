"""Code-to-label decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_codes(value, labels: dict, default: str | None = None) -> Column:
    """Map codes to labels with one CASE expression; unknown codes (null included) get ``default``."""
    v = F.col(value) if isinstance(value, str) else value
    out = None
    for code, label in labels.items():
        out = (F.when(v == code, F.lit(label)) if out is None else out.when(v == code, F.lit(label)))
    default_col = F.lit(default).cast("string")
    return default_col if out is None else out.otherwise(default_col)
