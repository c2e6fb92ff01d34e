"""Sources and sinks: declared-schema reads, held results, stored tables."""

from closekit.sources.loader import (
    CloseSources,
    SchemaMismatch,
    conform,
    load_sources,
    read_table,
    readable_as,
    table_path,
)
from closekit.sources.staging import checkpointed, discard, finished_writes, new_location, staged, work_dir

__all__ = [
    "CloseSources",
    "SchemaMismatch",
    "checkpointed",
    "conform",
    "discard",
    "finished_writes",
    "load_sources",
    "new_location",
    "read_table",
    "readable_as",
    "staged",
    "table_path",
    "work_dir",
]
