"""Generic, table-agnostic DataFrame operators."""

from pitwall.operators.relational import (
    add_lineage,
    conditional_count,
    count_rows,
    dedupe_by_key,
    distinct_values,
    drop_columns,
    filter_batch,
    filter_in_list,
    filter_top_finishers,
    filter_year_range,
    grouped_stats,
    grouped_sum,
    having_min_count,
    join_dimension,
    join_semi,
    join_snowflake,
    latest_by_key,
    pick_one_per_key,
    rank_global,
    rank_within,
    rename_columns,
    select_columns,
    sort_descending,
    sort_mixed,
    top_k_with_ties,
)

__all__ = [
    "add_lineage", "conditional_count", "count_rows", "dedupe_by_key", "distinct_values",
    "drop_columns", "filter_batch", "filter_in_list", "filter_top_finishers", "filter_year_range",
    "grouped_stats", "grouped_sum", "having_min_count", "join_dimension", "join_semi",
    "join_snowflake", "latest_by_key", "pick_one_per_key", "rank_global",
    "rank_within", "rename_columns", "select_columns", "sort_descending", "sort_mixed",
    "top_k_with_ties",
]
