"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file in ``sql/`` is a standalone query over the raw landing tables,
registered as views under their dataset names.  The SQL is a second,
independent statement of a query's result, used to test the Spark jobs.
Columns that hold load times are left out: they cannot be stated in advance.
"""

from __future__ import annotations

from importlib import resources

# Queries whose reference SQL returns every column of the job's output.
COMPLETE = (
    "dominant_drivers", "dominant_drivers_era", "dominant_teams", "dominant_teams_era",
    "ranked_drivers", "ranked_teams", "top_drivers_by_year", "top_teams_by_year",
    "driver_standings", "constructor_standings", "full_reload", "process_drop", "replay_drop",
    "ingest_drop", "fastest_laps", "circuit_lap_records", "driver_race_pace", "gap_to_leader",
    "lap_position_changes", "laps_led", "lap_outliers", "pit_stop_summary",
    "team_pit_performance", "qualifying_times", "grid_penalties", "pole_positions",
    "race_winners", "driver_career", "constructor_career", "season_summary", "points_rollup",
    "standings_by_round", "season_points_progression", "leader_changes", "grid_gains", "teammate_head_to_head",
    "youngest_winners", "circuit_summary", "validate_drop", "quarantine_results",
    "orphan_results", "result_corrections", "dimension_changes", "constructor_history",
    "driver_history", "drop_inventory", "lap_totals_check", "late_arrivals",
    "repair_scored_results", "standings_revisions", "entry_features", "neutralised_periods",
    "close_battles", "undercuts", "race_timeline", "rescored_titles",
)


def available() -> list[str]:
    """Names of every query with reference SQL (complete or without load-time columns)."""
    files = resources.files("pitwall.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("pitwall.plans").joinpath("sql", f"{name}.sql").read_text()
