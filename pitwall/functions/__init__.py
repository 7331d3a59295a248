"""Native column expressions of the racing model."""

from pitwall.functions.scalars import (
    CLOCK_TIME,
    LAP_TIME,
    audit_timestamp,
    combine_date_time,
    full_name,
    lap_time_ms,
    nullif_marker,
    position_score,
    round_mean,
    struct_field,
)

__all__ = [
    "CLOCK_TIME", "LAP_TIME", "audit_timestamp", "combine_date_time", "full_name",
    "lap_time_ms", "nullif_marker", "position_score", "round_mean", "struct_field",
]
