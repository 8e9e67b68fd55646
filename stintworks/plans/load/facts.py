"""Transform sessions, results, weather and laps to the storage schema."""

from functools import partial

from pyspark.sql import DataFrame

from stintworks.functions.feed_values import (
    parse_car_number,
    format_clock_duration,
    truncate_to_int,
    format_iso_duration,
    nan_to_null,
)
from stintworks.operators.frames import with_sql_columns
from stintworks.operators.joins import lookup_join, deduplicate_and_enrich
from stintworks.plans.load.dimensions import CIRCUIT_NAME, explode_result_entries

RESULT_VALUES = {
    "finish_position": truncate_to_int("finish_position"),
    "classified_position": "classified_position",
    "grid_position": truncate_to_int("grid_position"),
    **{
        name: format_clock_duration(f"{name}_ms")
        for name in ("q1", "q2", "q3", "race_time")
    },
    "finish_status": "finish_status",
    "points": f"coalesce({truncate_to_int('points')}, 0)",
    "laps_completed": truncate_to_int("laps_completed"),
}

WEATHER_VALUES = {
    "session_time": format_iso_duration("session_time_ms"),
    **{name: nan_to_null(name) for name in ("air_temp", "humidity", "pressure")},
    "rainfall": "coalesce(rainfall, false)",
    "track_temp": nan_to_null("track_temp"),
    "wind_direction": truncate_to_int("wind_direction"),
    "wind_speed": nan_to_null("wind_speed"),
}

LAP_VALUES = {
    "session_time": format_iso_duration("session_time_ms"),
    "lap_number": truncate_to_int("lap_number"),
    "lap_time": format_clock_duration("lap_time_ms"),
    "stint": truncate_to_int("stint"),
    **{
        f"sector{n}_time": format_clock_duration(f"sector{n}_time_ms")
        for n in (1, 2, 3)
    },
    **{
        f"sector{n}_session_time": format_iso_duration(f"sector{n}_session_time_ms")
        for n in (1, 2, 3)
    },
    **{
        name: nan_to_null(name) for name in ("speed1", "speed2", "speed_fl", "speed_st")
    },
    "personal_best": "coalesce(personal_best, false)",
    "compound": "compound",
    "tyre_life": truncate_to_int("tyre_life"),
    "fresh_tyre": "coalesce(fresh_tyre, false)",
    "lap_start_time": format_iso_duration("lap_start_time_ms"),
    "lap_start_date": "lap_start_date",
    "track_status": "track_status",
    "lap_position": truncate_to_int("lap_position"),
    "pit_in_time": format_iso_duration("pit_in_time_ms"),
    "pit_out_time": format_iso_duration("pit_out_time_ms"),
}


def to_storage_schema(
    df: DataFrame, keys: list[str], values: dict[str, str]
) -> DataFrame:
    """Select `keys` unchanged, followed by the columns converted by the SQL in `values`."""
    return df.selectExpr(*keys, *(f"{expr} AS {name}" for name, expr in values.items()))


def with_driver(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add a `driver` struct by car number, or null if the driver is unknown as of that session.

    Sessions are ordered by `session_id` (storage order) if available, otherwise by `feed_id`
    (fetch order).
    """
    order_column = "session_id" if "session_id" in drivers.columns else "feed_id"
    driver_fields = ", ".join(
        name for name in ("driver_id", "driver_name") if name in drivers.columns
    )
    join_keys = ["season", "driver_number"]
    driver_lookup = drivers.selectExpr(
        *join_keys,
        f"{order_column} AS known_from",
        f"struct({driver_fields}) AS driver",
    )
    joined = lookup_join(df, driver_lookup, join_keys, "left")
    return with_sql_columns(
        joined, driver=f"IF(known_from <= {order_column}, driver, NULL)"
    ).drop("known_from")


def race_sessions(sessions: DataFrame, circuits: DataFrame) -> DataFrame:
    """Build one session row per fetch, with its `circuit_id`."""
    circuit_ids = circuits.select("season", "circuit_name", "circuit_id")
    circuit_sessions = with_sql_columns(sessions, circuit_name=CIRCUIT_NAME)
    return lookup_join(
        circuit_sessions, circuit_ids, ["season", "circuit_name"]
    ).select(
        "season", "event_name", "session_name", "session_date", "circuit_id", "feed_id"
    )


def explode_weather_readings(sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per weather reading."""
    exploded = sessions.selectExpr(
        "season", "feed_id", "posexplode(readings) AS (offset, reading)"
    )
    return exploded.selectExpr(
        "season", "feed_id", "offset + 1 AS list_position", "reading.*"
    )


def validate_entries(sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return every result entry with its `driver` and, if invalid, a rejection `reason`."""
    return with_sql_columns(
        with_driver(explode_result_entries(sessions), drivers),
        reason="""CASE WHEN driver IS NULL THEN 'unknown_driver'
            WHEN team_name IS NULL THEN 'unknown_team' END""",
    )


def validate_laps(
    feed_laps: DataFrame, session_keys: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return the given sessions' laps, each with its `driver` or a rejection `reason`.

    `session_keys` holds `feed_id`, `season` and any other columns to add to the laps. Duplicates
    are not removed.
    """
    session_laps = lookup_join(feed_laps, session_keys, ["feed_id"])
    laps = with_driver(
        with_sql_columns(session_laps, driver_number=parse_car_number("driver_number")),
        drivers,
    )
    return with_sql_columns(laps, reason="IF(driver IS NULL, 'unknown_driver', NULL)")


def validate_distinct_laps(
    feed_laps: DataFrame, session_keys: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Apply `validate_laps` and deduplicate by `row_id`, for jobs that need all lap columns."""
    validate = partial(validate_laps, session_keys=session_keys, drivers=drivers)
    return deduplicate_and_enrich(
        feed_laps, "row_id", ["feed_id", "driver_number"], validate
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the entries or laps that passed validation."""
    return validated.where("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the entries or laps that failed validation."""
    return validated.where("reason IS NOT NULL")
