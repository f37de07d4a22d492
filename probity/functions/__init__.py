"""Column expressions shared by the marts and feed loads. All run on the JVM (no Python UDFs)."""

from probity.functions.dates import as_of_date, as_of_literal, date_of, ends_on_or_after, in_force, parse_date_or_null
from probity.functions.labels import decode_codes
from probity.functions.taxids import pad_tax_id, split_tax_id, strip_tax_id, zero_pad
from probity.functions.text import (
    blank_to_int,
    canonical_label,
    decimal_text,
    is_blank_or_digits,
    normalize_header,
    plain_name,
    ratio_text,
    regex_rewrite,
    remove_nul,
    scrub_text,
    slice_strip,
    strip_accents,
    strip_blanks,
)

__all__ = [
    "as_of_date", "as_of_literal", "date_of", "ends_on_or_after", "in_force", "parse_date_or_null",
    "decode_codes", "pad_tax_id", "split_tax_id", "strip_tax_id", "zero_pad", "blank_to_int",
    "canonical_label", "decimal_text", "is_blank_or_digits", "normalize_header", "plain_name",
    "ratio_text", "regex_rewrite", "remove_nul", "scrub_text", "slice_strip", "strip_accents", "strip_blanks",
]
