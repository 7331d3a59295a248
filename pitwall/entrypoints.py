"""Job entry points: each takes a session and the folder of landing tables.

The landing folder holds one Parquet table per raw dataset
(``<dataset>.parquet``) with every drop, each row tagged by ``file_date``.
Jobs that keep stored tables work in a new folder under the session's
``spark.checkpoint.dir``.  Jobs parameterised by a drop use the latest drop;
the state before it is backfilled set-wise (see :mod:`pitwall.plans.state`)
and the drop itself runs through the incremental jobs, so the returned table
is exactly what loading every drop in date order leaves behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import (
    approx, documents, dominance, duels, features, graph, laps, model, models, names, odds, publish, quality, repair, revisions,
    seasons, stints, timeline,
)
from pitwall.plans.pipeline import PRESENTATION, PROCESSED, Lakehouse
from pitwall.plans.state import DropState
from pitwall.session import run_folder
from pitwall.sources import DropFolders, LandingTables
from pitwall.storage import TableSpec, reset_layer, write_overwrite

SNAPSHOT_TABLES = ("circuits", "races", "constructors", "drivers")


def lakehouse(spark: SparkSession, landing_dir: str, job: str) -> Lakehouse:
    """A new, empty generation for ``job`` fed from the landing tables."""
    return Lakehouse(spark, run_folder(spark, job), LandingTables(spark, landing_dir))


def current_state(spark: SparkSession, landing_dir: str) -> DropState:
    """The tables as they stand after every drop, as DataFrames (nothing is written)."""
    return DropState(LandingTables(spark, landing_dir))


def _before_last_drop(spark: SparkSession, landing_dir: str, job: str,
                      tables: Sequence[str]) -> tuple[Lakehouse, str]:
    """A lakehouse holding ``tables`` as after every drop but the last; and the last drop."""
    lake = lakehouse(spark, landing_dir, job)
    dates = lake.drop_dates()
    if not dates:
        raise ValueError(f"no drops found under {landing_dir}")
    if len(dates) > 1 and tables:
        lake.backfill(dates[-2], tables, record=False)
    return lake, dates[-1]


# ------------------------------------------------------------------ ingestion


def ingest_circuits(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_circuits", ["circuits"])
    return lake.ingest_circuits(d)


def ingest_races(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_races", ["races"])
    return lake.ingest_races(d)


def ingest_constructors(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_constructors", ["constructors"])
    return lake.ingest_constructors(d)


def ingest_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_drivers", ["drivers"])
    return lake.ingest_drivers(d)


def ingest_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_results", ["results"])
    return lake.ingest_results(d)


def ingest_pit_stops(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_pit_stops", ["pit_stops"])
    return lake.ingest_pit_stops(d)


def ingest_lap_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_lap_times", ["lap_times"])
    return lake.ingest_lap_times(d)


def ingest_qualifying(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake, d = _before_last_drop(spark, landing_dir, "ingest_qualifying", ["qualifying"])
    return lake.ingest_qualifying(d)


def ingest_drop(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads the latest drop's eight datasets; input and stored rows per dataset."""
    lake, d = _before_last_drop(spark, landing_dir, "ingest_drop", model.PROCESSED_TABLES)
    return lake.ingest_drop(d)


def reload_result_partitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Results loaded by whole-race replacement instead of keyed upserts."""
    lake = lakehouse(spark, landing_dir, "reload_result_partitions")
    dates = lake.drop_dates()
    base = lake.specs["results"]
    spec = TableSpec("results_by_race", base.ddl, (), base.partitioning)
    if len(dates) > 1:
        write_overwrite(lake.state(dates[-2]).results_by_race(), lake.layers["processed"], spec)
    return lake.reload_result_partitions(dates[-1], spec.name)


def load_delivery_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Loads every dated folder of CSV and JSON files, in date order; a profile of each stored column.

    ``delivery_dir`` holds the folders as they were delivered, see
    :class:`pitwall.sources.DropFolders`.
    """
    lake = Lakehouse(spark, run_folder(spark, "load_delivery_files"), DropFolders(spark, delivery_dir))
    for d in lake.drop_dates():
        lake.load_datasets(d)
    return quality.profile_columns({n: lake.table(n).drop("ingestion_date") for n in model.PROCESSED_TABLES})


# ------------------------------------------------------------ derived tables


def _ingest_for_race_results(lake: Lakehouse, d: str) -> None:
    for name in ("circuits", "races", "constructors", "drivers", "results"):
        getattr(lake, f"ingest_{name}")(d)


def race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = (*SNAPSHOT_TABLES, "results", "race_results")
    lake, d = _before_last_drop(spark, landing_dir, "race_results", tables)
    _ingest_for_race_results(lake, d)
    return lake.refresh_race_results(d)


def affected_season_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = (*SNAPSHOT_TABLES, "results", "race_results")
    lake, d = _before_last_drop(spark, landing_dir, "affected_season_rows", tables)
    _ingest_for_race_results(lake, d)
    lake.refresh_race_results(d)
    return lake.affected_season_rows(d)


def driver_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = (*SNAPSHOT_TABLES, "results", "race_results", "driver_standings")
    lake, d = _before_last_drop(spark, landing_dir, "driver_standings", tables)
    _ingest_for_race_results(lake, d)
    lake.refresh_race_results(d)
    return lake.refresh_driver_standings(d)


def constructor_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = (*SNAPSHOT_TABLES, "results", "race_results", "constructor_standings")
    lake, d = _before_last_drop(spark, landing_dir, "constructor_standings", tables)
    _ingest_for_race_results(lake, d)
    lake.refresh_race_results(d)
    return lake.refresh_constructor_standings(d)


def calculated_race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = ("races", "constructors", "drivers", "results", "calculated_race_results")
    lake, d = _before_last_drop(spark, landing_dir, "calculated_race_results", tables)
    for name in ("races", "constructors", "drivers", "results"):
        getattr(lake, f"ingest_{name}")(d)
    return lake.refresh_calculated_race_results(d)


# ----------------------------------------------------------------- schedules


def process_drop(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Processes the latest drop on top of all earlier ones; rows per stored table."""
    lake, d = _before_last_drop(spark, landing_dir, "process_drop", model.ALL_TABLES)
    return lake.process_drop(d)


def full_reload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuilds every table from scratch in a new generation; rows per stored table.

    The names in both layers are dropped first and then lead to the new tables.
    """
    for layer in (PROCESSED, PRESENTATION):
        reset_layer(spark, layer)
    lake = lakehouse(spark, landing_dir, "full_reload")
    counts = lake.run_all()
    publish.publish_catalog(lake)
    return counts


def replay_drop(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Processes the latest drop a second time; rows changed per stored table."""
    lake = lakehouse(spark, landing_dir, "replay_drop")
    lake.run_all()
    return lake.replay(lake.drop_dates()[-1])


def compact_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merges the small files that all drops left; rows and files per stored table."""
    lake = lakehouse(spark, landing_dir, "compact_tables")
    lake.run_all()
    return lake.compact_tables()


def publish_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Makes the stored tables and the ranking views readable by name; rows behind each name."""
    lake = lakehouse(spark, landing_dir, "publish_catalog")
    lake.run_all()
    return publish.publish_catalog(lake)


def repair_scored_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repairs the scored results left by all drops; every row added, removed or changed."""
    tables = ("races", "constructors", "drivers", "results", "calculated_race_results")
    lake, d = _before_last_drop(spark, landing_dir, "repair_scored_results", tables)
    for name in ("races", "constructors", "drivers", "results"):
        getattr(lake, f"ingest_{name}")(d)
    lake.refresh_calculated_race_results(d)
    return repair.repair_scored_results(lake)


# ------------------------------------------------------------------ dominance


def dominant_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.dominant_drivers(current_state(spark, landing_dir).calculated_race_results())


def dominant_drivers_era(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.dominant_drivers_era(current_state(spark, landing_dir).calculated_race_results())


def dominant_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.dominant_teams(current_state(spark, landing_dir).calculated_race_results())


def dominant_teams_era(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.dominant_teams_era(current_state(spark, landing_dir).calculated_race_results())


def ranked_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.ranked_drivers(current_state(spark, landing_dir).calculated_race_results())


def ranked_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.ranked_teams(current_state(spark, landing_dir).calculated_race_results())


def top_drivers_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.top_drivers_by_year(current_state(spark, landing_dir).calculated_race_results())


def top_teams_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dominance.top_teams_by_year(current_state(spark, landing_dir).calculated_race_results())


# ------------------------------------------------------- laps, pits, qualifying


def fastest_laps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.fastest_laps(current_state(spark, landing_dir).lap_times("milliseconds"))


def circuit_lap_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.circuit_lap_records(current_state(spark, landing_dir).current_laps_with_races("milliseconds"))


def driver_race_pace(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.driver_race_pace(current_state(spark, landing_dir).lap_times("milliseconds"))


def gap_to_leader(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.gap_to_leader(current_state(spark, landing_dir).lap_times("milliseconds"))


def lap_position_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.lap_position_changes(current_state(spark, landing_dir).lap_times("position"))


def laps_led(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.laps_led(current_state(spark, landing_dir).current_laps_with_races("position"))


def lap_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.lap_outliers(current_state(spark, landing_dir).lap_times("milliseconds"))


def pit_stop_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.pit_stop_summary(current_state(spark, landing_dir).pit_stops())


def team_pit_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return laps.team_pit_performance(st.pit_stops(), st.results(), st.race_facts())


def neutralised_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return stints.neutralised_periods(st.lap_times("milliseconds"), st.pit_stops())


def stint_pace(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return stints.stint_pace(st.lap_times("milliseconds"), st.pit_stops())


def close_battles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return duels.close_battles(current_state(spark, landing_dir).lap_times("milliseconds"))


def undercuts(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return duels.undercuts(st.lap_times("milliseconds"), st.pit_stops())


def race_timeline(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return timeline.race_timeline(st.lap_times("milliseconds", "position", lap_by_lap=True), st.pit_stops(), st.results())


def qualifying_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.qualifying_times(current_state(spark, landing_dir).qualifying())


def grid_penalties(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return laps.grid_penalties(st.qualifying(), st.results())


def pole_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return laps.pole_positions(current_state(spark, landing_dir).qualifying())


def approx_lap_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx.approx_lap_quantiles(current_state(spark, landing_dir).current_laps_with_races("milliseconds"))


def approx_distinct_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    rows = st.raw("lap_times").join(
        st.race_facts().withColumnRenamed("race_id", "raceId"), on="raceId"
    )
    return approx.approx_distinct_drivers(rows)


def sample_lap_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx.sample_lap_times(current_state(spark, landing_dir).lap_times("position", "milliseconds"))


# ------------------------------------------------------ seasons and careers


def race_winners(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.race_winners(st.results(), st.race_facts())


def driver_career(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.driver_career(st.results(), st.race_facts())


def constructor_career(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.constructor_career(st.results(), st.race_facts())


def season_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.season_summary(st.results(), st.race_facts())


def points_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.points_rollup(st.results(), st.race_facts(), st.driver_facts())


def standings_by_round(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.standings_by_round(st.results(), st.race_facts())


def rescored_titles(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.rescored_titles(st.results(), st.race_facts())


def season_points_progression(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.season_points_progression(st.results(), st.race_facts())


def standings_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return revisions.standings_revisions(LandingTables(spark, landing_dir))


def title_odds(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return odds.title_odds(st.results(), st.race_facts())


def leader_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.leader_changes(st.results(), st.race_facts())


def grid_gains(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.grid_gains(st.results(), st.race_facts())


def teammate_head_to_head(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.teammate_head_to_head(st.results(), st.race_facts())


def youngest_winners(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.youngest_winners(st.results(), st.race_facts(), st.driver_facts())


def circuit_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return seasons.circuit_summary(st.results(), st.race_facts(), st.circuit_facts())


def driver_pagerank(spark: SparkSession, landing_dir: str) -> DataFrame:
    return graph.driver_pagerank(current_state(spark, landing_dir).results())


def teammate_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return graph.teammate_components(st.results(), st.race_facts())


# --------------------------------------------------- quality and change tracking


def validate_drop(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validates the latest drop and stores the report next to the processed layer."""
    lake = lakehouse(spark, landing_dir, "validate_drop")
    d = lake.drop_dates()[-1]
    path = f"{lake.root}/reports/validation/file_date={d}"
    quality.validate_drop(lake.source, d).write.mode("overwrite").parquet(path)
    return spark.read.schema("dataset STRING, rule STRING, bad_rows BIGINT").parquet(path)


def quarantine_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads the latest drop's acceptable results and stores the rest with a reason."""
    lake, d = _before_last_drop(spark, landing_dir, "quarantine_results", ["results"])
    return lake.ingest_results_with_quarantine(d)


def orphan_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.orphan_results(LandingTables(spark, landing_dir))


def result_corrections(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.result_corrections(LandingTables(spark, landing_dir))


def dimension_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.dimension_changes(LandingTables(spark, landing_dir))


def drop_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.drop_inventory(LandingTables(spark, landing_dir))


def lap_totals_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return quality.lap_totals_check(st.results(), st.lap_times("milliseconds"))


def late_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    source = LandingTables(spark, landing_dir)
    st = DropState(source)
    race_dates = st.latest_listing("races").select("raceId", "date")
    return quality.late_arrivals(source, race_dates, source.drop_dates())


def constructor_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake = lakehouse(spark, landing_dir, "constructor_history")
    return lake.build_history("constructors")


def driver_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    lake = lakehouse(spark, landing_dir, "driver_history")
    return lake.build_history("drivers")


def clean_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    return names.clean_names(LandingTables(spark, landing_dir))


def race_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Writes a JSON document per race; the documents as read from the files."""
    rows = documents.race_documents(current_state(spark, landing_dir))
    return documents.write_documents(rows, f"{run_folder(spark, 'race_documents')}/documents")


# -------------------------------------------------------------------- models


def entry_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return features.entry_features(st.results(), st.race_facts())


def retirement_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return models.retirement_risk(st.results(), st.race_facts())


def finish_position_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return models.finish_position(st.results(), st.qualifying(), st.race_facts())


def pit_strategy_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = current_state(spark, landing_dir)
    return models.pit_strategy_clusters(st.pit_stops(), st.results(), st.race_facts())


def driver_strength_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    return models.driver_strength(current_state(spark, landing_dir).results())
