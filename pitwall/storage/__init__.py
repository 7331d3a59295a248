"""Stored tables, incremental writes and catalog objects."""
from pitwall.storage.tables import (
    Layer,
    MergeKeyError,
    Partitioning,
    TableSpec,
    check_merge_keys,
    drop_partitions_append,
    keep_latest,
    overwrite_partitions,
    replace_keys,
    replace_table,
    rewrite_table,
    stage_rows,
    swap_in,
    take_in,
    upsert_columns,
    upsert_rows,
    write_overwrite,
    write_partitioned,
)

__all__ = [
    "Layer", "MergeKeyError", "Partitioning", "TableSpec", "check_merge_keys",
    "drop_partitions_append",
     "keep_latest", "overwrite_partitions",
    "replace_keys", "replace_table",
    "rewrite_table",
    "stage_rows", "swap_in", "take_in", "upsert_columns", "upsert_rows", "write_overwrite",
    "write_partitioned",
]
