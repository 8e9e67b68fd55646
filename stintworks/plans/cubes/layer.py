"""Dimension and typed fact tables that form the base layer for all analysis.

These are lazy projections, so a job only reads and parses the string columns it uses. Malformed
values become null and never cause a row to be dropped.
"""

import logging
from collections.abc import Callable
from operator import itemgetter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import StoreError
from stintworks.functions.stored_text import (
    parse_clock_seconds,
    parse_boolean,
    parse_integer,
    number,
)
from stintworks.operators.frames import aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.session import run_concurrently
from stintworks.sources.schemas import (
    CIRCUIT_KEY,
    DRIVER_KEY,
    LAP_KEY,
    SESSION_KEY,
    TEAM_KEY,
)
from stintworks.sources.store import Store, Tables, get_failure_reason

log = logging.getLogger(__name__)

IS_PODIUM = "finish_position <= 3"

# Parsers for the string columns used in analysis, by table and column.
COLUMN_PARSERS = {
    "race_results": {
        "points": number,
        **dict.fromkeys(("finish_position", "classified_position"), parse_integer),
        **dict.fromkeys(("grid_position", "laps_completed"), parse_integer),
    },
    "weather": dict.fromkeys(("rainfall", "track_temp"), number),
    "laps": {
        "lap_time": parse_clock_seconds,
        **dict.fromkeys(
            ("sector1_time", "sector2_time", "sector3_time"), parse_clock_seconds
        ),
        **dict.fromkeys(("tyre_life", "lap_number", "lap_position"), parse_integer),
        "personal_best": parse_boolean,
    },
    "telemetry": {
        **dict.fromkeys(("speed", "rpm", "throttle", "distance"), number),
        "ngear": parse_integer,
        "brake": parse_boolean,
    },
}


def dim_drivers(tables: Tables) -> DataFrame:
    """Return the per-season driver dimension, without deduplicating drivers by name."""
    return tables["drivers"].select(
        *DRIVER_KEY, "driver_name", "abbrevation", "country"
    )


def dim_teams(tables: Tables) -> DataFrame:
    """Return the per-season team dimension."""
    return tables["teams"].select(*TEAM_KEY, "team_name", "color")


def dim_circuits(tables: Tables) -> DataFrame:
    """Return the per-season circuit dimension."""
    return tables["circuits"].select(*CIRCUIT_KEY, "circuit_name", "rotation")


def dim_sessions(tables: Tables) -> DataFrame:
    """Return sessions with their calendar year, `session_year`, which may differ from `season`."""
    return tables["race_sessions"].selectExpr(
        *SESSION_KEY,
        *("session_name", "event_name", "session_date"),
        "BIGINT(year(session_date)) AS session_year",
        "circuit_id",
    )


def dim_weather(tables: Tables) -> DataFrame:
    """Return weather readings as unparsed strings."""
    return tables["weather"].select(
        "season", "weather_id", "session_id", "air_temp", "track_temp", "rainfall"
    )


def typed_results(tables: Tables, *extra_exprs: str) -> DataFrame:
    """Return all results with typed measures, appending the SQL expressions `extra_exprs`."""
    finish_expr = parse_integer("finish_position")
    return tables["race_results"].selectExpr(
        *("season", "result_id", "driver_id", "team_id", "session_id"),
        f"{number('points')} AS points_scored",
        f"{finish_expr} AS finish_position",
        f"try_subtract({parse_integer('grid_position')}, {finish_expr}) AS position_gain",
        f"{parse_integer('laps_completed')} AS laps_completed",
        *extra_exprs,
    )


def fact_race_results(tables: Tables) -> DataFrame:
    """Return typed results with their session's `circuit_id`, dropping those with no session."""
    circuit_ids = tables["race_sessions"].select(*SESSION_KEY, "circuit_id")
    return lookup_join(typed_results(tables), circuit_ids, SESSION_KEY).select(
        *("season", "result_id", "driver_id", "team_id", "session_id", "circuit_id"),
        *("points_scored", "finish_position", "position_gain", "laps_completed"),
    )


def fact_laps(tables: Tables, *extra_exprs: str) -> DataFrame:
    """Return all laps with times in seconds, appending the SQL expressions `extra_exprs`."""
    return tables["laps"].selectExpr(
        *LAP_KEY,
        *("driver_id", "session_id", "compound", "fresh_tyre"),
        f"{parse_clock_seconds('lap_time')} AS lap_time_sec",
        *(f"{parse_clock_seconds(f'sector{n}_time')} AS s{n}_time" for n in (1, 2, 3)),
        f"{parse_integer('tyre_life')} AS tyre_life",
        f"{parse_boolean('personal_best')} AS is_personal_best",
        f"{parse_integer('lap_number')} AS lap_number",
        f"{parse_integer('lap_position')} AS current_position",
        "pit_in_time",
        *extra_exprs,
    )


def fact_telemetry(tables: Tables, *extra_exprs: str) -> DataFrame:
    """Return all samples with typed channels, appending the SQL expressions `extra_exprs`."""
    return tables["telemetry"].selectExpr(
        *("season", "telemetry_id", "lap_id"),
        f"{number('speed')} AS speed",
        f"{number('rpm')} AS rpm",
        f"{number('throttle')} AS throttle_pct",
        f"{parse_boolean('brake')} AS brake_applied",
        f"{parse_integer('ngear')} AS gear",
        f"{number('distance')} AS distance_in_lap",
        "drs AS drs_status",
        *extra_exprs,
    )


def session_weather(tables: Tables) -> DataFrame:
    """Return the maximum rainfall and mean temperatures for each session that has readings."""
    return aggregate_by(
        tables["weather"].where("session_id IS NOT NULL"),
        SESSION_KEY,
        reading_count="count(*)",
        rainfall=f"max({number('rainfall')})",
        track_temp=f"avg({number('track_temp')})",
        air_temp=f"avg({number('air_temp')})",
    )


def lap_foreign_keys(tables: Tables) -> DataFrame:
    """Return each lap's key with its session and driver foreign keys."""
    return tables["laps"].select(*LAP_KEY, "session_id", "driver_id")


def lap_context(tables: Tables) -> DataFrame:
    """Inner-join lap keys to the driver and session dimensions."""
    with_driver = lookup_join(lap_foreign_keys(tables), dim_drivers(tables), DRIVER_KEY)
    return lookup_join(with_driver, dim_sessions(tables), SESSION_KEY)


def session_context(tables: Tables) -> DataFrame:
    """Inner-join sessions to the circuit dimension."""
    return lookup_join(dim_sessions(tables), dim_circuits(tables), CIRCUIT_KEY)


RELATIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_drivers": dim_drivers,
    "dim_teams": dim_teams,
    "dim_circuits": dim_circuits,
    "dim_sessions": dim_sessions,
    "dim_weather": dim_weather,
    "fact_race_results": fact_race_results,
    "fact_laps": fact_laps,
    "fact_telemetry": fact_telemetry,
}


def register_views(
    spark: SparkSession, root: str, with_tables: bool = False
) -> dict[str, DataFrame]:
    """Register the relations over the store at `root` as temporary views and return them.

    `with_tables` also registers the source tables under their own names. A relation whose table
    cannot be opened is logged and skipped; a missing root raises an error.
    """
    store = Store(spark, root, inspect=True)
    relations = RELATIONS | {table: itemgetter(table) for table in store if with_tables}

    def register_view(name: str) -> DataFrame | None:
        try:
            relation = relations[name](store)
        except (StoreError, AnalysisException) as error:
            log.warning("Skipped %s: %s", name, get_failure_reason(error))
            spark.catalog.dropTempView(name)
            return None
        relation.createOrReplaceTempView(name)
        return spark.table(name)

    views = dict(zip(relations, run_concurrently(spark, register_view, relations)))
    return {name: view for name, view in views.items() if view is not None}
