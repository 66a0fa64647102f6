"""Writers: catalog tables, single-file reports, dated snapshots, partitions."""

from taxilens.sinks.files import (
    dated_snapshot_path,
    list_subfolders,
    overwrite_single_file,
    path_exists,
    write_dated_snapshot,
)
from taxilens.sinks.tables import create_namespace, overwrite_table

__all__ = [
    "create_namespace",
    "dated_snapshot_path",
    "list_subfolders",
    "overwrite_single_file",
    "overwrite_table",
    "path_exists",
    "write_dated_snapshot",
]
