"""Sinks: writes, publication with backup, key checks, reject capture and the load log."""

from probity.sinks.publish import (
    PublishError,
    ensure_database,
    init_load_log,
    key_check,
    publish_with_backup,
    record_load,
    update_load_log,
)
from probity.sinks.quality import key_violations, split_rejects, width_rules
from probity.sinks.tables import (
    append_table,
    overwrite_path,
    overwrite_table,
    write_bucketed,
    write_clustered,
    write_delimited,
)

__all__ = [
    "PublishError", "ensure_database", "init_load_log", "key_check", "publish_with_backup", "record_load",
    "update_load_log", "key_violations", "split_rejects", "width_rules", "append_table", "overwrite_path",
    "overwrite_table", "write_bucketed", "write_clustered", "write_delimited",
]
