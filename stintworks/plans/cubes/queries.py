"""Predefined cube jobs that read from a store folder."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import StoreError
from stintworks.operators.frames import aggregate_by, union_all
from stintworks.plans.cubes import cube, layer
from stintworks.plans.cubes.cube import (
    build_all_reports,
    build_cube_report,
    build_podium_report,
)
from stintworks.plans.cubes.slicing import Slice
from stintworks.sources.schemas import LATEST_SEASON
from stintworks.sources.store import Store
from stintworks.sources.workspace import save_table, new_scratch_folder

# Columns that must be non-null for a row to count as complete, by relation.
_COMPLETENESS_COLUMNS = {
    "dim_drivers": "country",
    "dim_teams": "color",
    "dim_circuits": "rotation",
    "dim_sessions": "session_name, event_name, session_date",
    "dim_weather": "air_temp, track_temp, rainfall",
    "fact_race_results": "points_scored, position_gain, laps_completed",
    "fact_laps": """lap_time_sec, s1_time, s2_time, s3_time,
        tyre_life, lap_number, current_position, is_personal_best""",
    "fact_telemetry": "speed, rpm, throttle_pct, distance_in_lap, gear, brake_applied",
}


def build_cube_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Register dimension and fact views, then count total and complete rows per view and season."""
    views = layer.register_views(spark, folder)
    if not views:
        raise StoreError(f"No table of {folder} can be opened")
    return union_all(
        aggregate_by(
            view,
            ["season"],
            row_count="count(*)",
            complete_rows=f"count({_COMPLETENESS_COLUMNS[name]})",
        ).selectExpr(f"'{name}' AS relation_name", "*")
        for name, view in views.items()
    )


def cube_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver, team, session and circuit dimension members with their attributes."""
    store = Store(spark, folder)
    return union_all(
        relation(store).selectExpr(
            f"'{name}' AS dimension_name",
            "season",
            f"{name}_id AS member_key",
            f"{name}_name AS member_name",
            *attributes,
        )
        for name, relation, *attributes in (
            ("driver", layer.dim_drivers, "abbrevation", "country"),
            ("team", layer.dim_teams, "color"),
            ("session", layer.dim_sessions, "event_name", "session_date"),
            ("circuit", layer.dim_circuits, "rotation"),
        )
    )


def fact_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed results with their circuit and positions gained."""
    return layer.fact_race_results(Store(spark, folder))


def fact_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed laps with times in seconds."""
    return layer.fact_laps(Store(spark, folder))


def fact_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed telemetry samples."""
    return layer.fact_telemetry(Store(spark, folder))


def session_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum rainfall and mean temperatures for each session."""
    return layer.session_weather(Store(spark, folder))


def cube_points_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top drivers by total points across all seasons (the default cube request)."""
    return build_cube_report(
        Store(spark, folder), "results", "Driver", "points_scored", "sum"
    )


def cube_podiums_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top drivers by podium count, with their mean finishing position."""
    return build_podium_report(Store(spark, folder), "Driver")


def cube_results_both_reports(
    spark: SparkSession, folder: str, years: str = "2023, 2024, 2025"
) -> DataFrame:
    """Return the top (driver, team) pairs by points and by podiums in a single request."""
    store = Store(spark, folder)
    where = Slice.parse("Year", years)
    return build_all_reports(
        store, "results", "Driver", "points_scored", pivot="Team", where=where
    )


def cube_team_points_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top (team, year) pairs by total points."""
    store = Store(spark, folder)
    return build_cube_report(
        store, "results", "Team", "points_scored", "sum", pivot="Year"
    )


def cube_gain_by_circuit(
    spark: SparkSession, folder: str, years: str = "2023, 2024"
) -> DataFrame:
    """Return the top circuits by mean positions gained in the given years."""
    store = Store(spark, folder)
    where = Slice.parse("Year", years)
    return build_cube_report(
        store, "results", "Circuit", "position_gain", "avg", where=where
    )


def cube_max_laps_by_event(
    spark: SparkSession,
    folder: str,
    teams: str = "Velvane Racing , Ishrêsk's Garage,Zalrêsk Works",
) -> DataFrame:
    """Return the top events by maximum laps completed for the given teams."""
    store = Store(spark, folder)
    where = Slice.parse("Team", teams)
    return build_cube_report(
        store, "results", "Event", "laps_completed", "max", where=where
    )


def cube_podiums_by_team_and_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top (team, circuit) pairs by podium count, for race sessions only."""
    race_slice = Slice("Session", ("Race",))
    return build_podium_report(
        Store(spark, folder), "Team", pivot="Circuit", where=race_slice
    )


def cube_pace_by_lap_and_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slowest (lap number, tyre compound) pairs by mean lap time."""
    store = Store(spark, folder)
    return build_cube_report(
        store, "laps", "Lap Number", "lap_time_sec", "avg", pivot="Compound"
    )


def cube_tyre_life_by_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum tyre life per compound, split by fresh and used sets."""
    store = Store(spark, folder)
    return build_cube_report(
        store, "laps", "Compound", "tyre_life", "max", pivot="Is Fresh Tyre"
    )


def cube_early_lap_sector_times(
    spark: SparkSession, folder: str, lap_numbers: str = "1, 2, 3"
) -> DataFrame:
    """Return the slowest drivers by mean sector 2 time on the given laps."""
    store = Store(spark, folder)
    where = Slice.parse("Lap Number", lap_numbers)
    return build_cube_report(store, "laps", "Driver", "s2_time", "avg", where=where)


def cube_speed_by_drs(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean speed by DRS status and year."""
    store = Store(spark, folder)
    return build_cube_report(
        store, "telemetry", "DRS Status", "speed", "avg", pivot="Year"
    )


def cube_throttle_by_driver(
    spark: SparkSession, folder: str, sessions: str = "Race, Sprint"
) -> DataFrame:
    """Return the top drivers by mean throttle in the given session types."""
    store = Store(spark, folder)
    where = Slice.parse("Session", sessions)
    return build_cube_report(
        store, "telemetry", "Driver", "throttle_pct", "avg", where=where
    )
