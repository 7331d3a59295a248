"""Plan checks: no Python in batch plans, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from pitwall import entrypoints

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "dominant_drivers", "top_teams_by_year", "gap_to_leader", "circuit_lap_records", "standings_by_round",
    "teammate_head_to_head", "points_rollup", "result_corrections", "dimension_changes", "late_arrivals",
    "orphan_results", "youngest_winners", "lap_outliers", "sample_lap_times", "finish_position_model",
    "pit_strategy_clusters", "validate_drop", "drop_inventory", "season_summary",
])
def test_batch_plans_stay_native(spark, small_dir, name):
    plan = _plan(getattr(entrypoints, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_drop_filter_reaches_the_parquet_scan(spark, small_dir):
    from pitwall.sources import LandingTables

    df = LandingTables(spark, small_dir).read("results", "2024-01-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2024-01-01)]" in plan
