"""Sources: landed files (archives, delimited, fixed-width, JSON, documents) and JDBC.

Web-page extraction (links, HTML tables) lives with the feed loads in :mod:`probity.plans.feeds`.
"""

from probity.sources.database import band_predicates, scan_database, scan_key_bands, scan_key_range
from probity.sources.files import (
    archive_rejects,
    decoded_rows,
    delimited_lines,
    document_pages,
    fixed_width,
    json_records,
    json_rejects,
    latest_file_per_feed,
    latin1_text,
    normalized_columns,
    read_delimited,
    read_json_records,
    read_positional,
    scan_files,
    sheet_rows,
    zip_member_lines,
)

__all__ = [
    "archive_rejects",
    "band_predicates", "scan_database",
    "scan_key_bands", "scan_key_range", "decoded_rows", "delimited_lines", "document_pages", "fixed_width",
    "json_records", "json_rejects", "latest_file_per_feed", "latin1_text", "normalized_columns", "read_delimited",
    "read_json_records", "read_positional", "scan_files", "sheet_rows", "zip_member_lines",
]
