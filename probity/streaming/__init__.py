"""Incremental (Structured Streaming) versions of the registry load, purchase summary and
penalty counts."""

from probity.streaming.incremental import (
    ingest_new_files,
    ingest_registry_files,
    merged_purchase_summary,
    stream_penalty_counts,
    stream_purchase_summary,
)

__all__ = ["ingest_new_files", "ingest_registry_files", "merged_purchase_summary", "stream_penalty_counts", "stream_purchase_summary"]
