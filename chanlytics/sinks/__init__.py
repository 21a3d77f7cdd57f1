"""Writers for published tables.

``store`` keeps lasting tables that are published together, all or none.
``tables`` maintains tables of a catalog database: their definition, their rows
and merges.  There, too, new rows are written completely before any old row is
touched, but each table is replaced by itself, and a crash during the final copy
can leave it partly written until the job runs again.
"""

from chanlytics.sinks.store import Release, TableStore
from chanlytics.sinks.tables import (
    Warehouse,
    add_missing_columns,
    create_table_like,
    replace_rows,
    replace_table,
    overwrite_partitions,
    merge_latest,
)

__all__ = [
    "Release",
    "TableStore",
    "Warehouse",
    "add_missing_columns",
    "create_table_like",
    "replace_rows",
    "replace_table",
    "overwrite_partitions",
    "merge_latest",
]
