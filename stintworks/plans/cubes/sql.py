"""DuckDB reference SQL for the cube jobs, over views named after the tables."""

from itertools import combinations

from stintworks.functions.sql import (
    parse_clock_seconds,
    parse_boolean,
    parse_integer,
    number,
)

FACT_RACE_RESULTS = f"""
SELECT season, result_id, driver_id, team_id, session_id, circuit_id,
    {number("points")} AS points_scored, {parse_integer("r.finish_position")} AS finish_position,
    {parse_integer("grid_position")} - {parse_integer("r.finish_position")} AS position_gain,
    {parse_integer("laps_completed")} AS laps_completed
FROM race_results r JOIN race_sessions USING (season, session_id)
"""

FACT_LAPS = f"""
SELECT season, lap_id, driver_id, session_id, compound, fresh_tyre,
    {parse_clock_seconds("lap_time")} AS lap_time_sec, {parse_clock_seconds("sector1_time")} AS s1_time,
    {parse_clock_seconds("sector2_time")} AS s2_time, {parse_clock_seconds("sector3_time")} AS s3_time,
    {parse_integer("tyre_life")} AS tyre_life, {parse_boolean("personal_best")} AS is_personal_best,
    {parse_integer("lap_number")} AS lap_number, {parse_integer("lap_position")} AS current_position,
    pit_in_time
FROM laps
"""

FACT_TELEMETRY = f"""
SELECT season, telemetry_id, lap_id, {number("speed")} AS speed, {number("rpm")} AS rpm,
    {number("throttle")} AS throttle_pct, {parse_boolean("brake")} AS brake_applied,
    {parse_integer("ngear")} AS gear, {number("distance")} AS distance_in_lap, drs AS drs_status
FROM telemetry
"""

SESSION_WEATHER = f"""
SELECT season, session_id, count(*) AS reading_count, max({number("rainfall")}) AS rainfall,
    avg({number("track_temp")}) AS track_temp, avg({number("air_temp")}) AS air_temp
FROM weather WHERE session_id IS NOT NULL GROUP BY season, session_id
"""

DIMENSION_MEMBERS = """
SELECT 'driver' AS dimension_name, season, driver_id AS member_key, driver_name AS member_name,
    abbrevation, country FROM drivers
UNION ALL BY NAME SELECT 'team' AS dimension_name, season, team_id AS member_key,
    team_name AS member_name, color FROM teams
UNION ALL BY NAME SELECT 'session' AS dimension_name, season, session_id AS member_key,
    session_name AS member_name, event_name, session_date FROM race_sessions
UNION ALL BY NAME SELECT 'circuit' AS dimension_name, season, circuit_id AS member_key,
    circuit_name AS member_name, rotation FROM circuits
"""

RELATION_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, season, count(*) AS row_count,
        count(*) FILTER ({" AND ".join(f"{column} IS NOT NULL" for column in required_columns.split())})
            AS complete_rows
    FROM {relation} GROUP BY season"""
    for name, relation, required_columns in (
        ("dim_drivers", "drivers", "country"),
        ("dim_teams", "teams", "color"),
        ("dim_circuits", "circuits", "rotation"),
        ("dim_sessions", "race_sessions", "session_name event_name session_date"),
        ("dim_weather", "weather", "air_temp track_temp rainfall"),
        (
            "fact_race_results",
            f"({FACT_RACE_RESULTS})",
            "points_scored position_gain laps_completed",
        ),
        (
            "fact_laps",
            f"({FACT_LAPS})",
            """lap_time_sec s1_time s2_time s3_time
            tyre_life lap_number current_position is_personal_best""",
        ),
        (
            "fact_telemetry",
            f"({FACT_TELEMETRY})",
            "speed rpm throttle_pct distance_in_lap gear brake_applied",
        ),
    )
)

_DRIVER_AND_SESSION = """JOIN drivers USING (season, driver_id)
    JOIN (SELECT *, year(session_date) AS session_year FROM race_sessions)
        USING (season, session_id)"""

RESULTS_CUBE = f"""(SELECT * FROM (SELECT * EXCLUDE (circuit_id) FROM ({FACT_RACE_RESULTS}))
    {_DRIVER_AND_SESSION} JOIN teams USING (season, team_id)
    JOIN circuits USING (season, circuit_id))"""
LAP_CUBE = f"(SELECT * FROM ({FACT_LAPS}) {_DRIVER_AND_SESSION})"
TELEMETRY_CUBE = f"""(SELECT * FROM ({FACT_TELEMETRY})
    JOIN laps USING (season, lap_id) {_DRIVER_AND_SESSION})"""


def _top_groups_sql(
    cube: str, group_columns: str, aggregate: str, measure: str, where: str = "true"
) -> str:
    return f"""SELECT {group_columns}, {aggregate}(c.{measure}) AS {measure} FROM {cube} c WHERE {where}
        GROUP BY {group_columns} ORDER BY {aggregate}(c.{measure}) DESC NULLS LAST, {group_columns} LIMIT 100"""


def _top_podiums_sql(group_columns: str, where: str = "true") -> str:
    return f"""SELECT {group_columns}, count(*) FILTER (finish_position <= 3) AS podiums,
        avg(finish_position) AS avg_finish_position FROM {RESULTS_CUBE} WHERE {where}
        GROUP BY {group_columns} ORDER BY podiums DESC, avg_finish_position NULLS LAST, {group_columns}
        LIMIT 100"""


def _rollups_sql(cube: str, dimensions: dict[str, str], measures: str) -> str:
    single_dimensions = [
        (dimension, ("None", "NULL")) for dimension in dimensions.items()
    ]
    selects = (
        f"""SELECT '{name_a}' AS dimension_a, {column_a}::VARCHAR AS value_a, '{name_b}' AS dimension_b,
            {column_b}::VARCHAR AS value_b, '{measure}' AS measure_name, count({measure}) AS value_count,
            sum({measure})::DOUBLE AS sum_value, avg({measure}) AS avg_value, max({measure})::DOUBLE AS max_value
        FROM facts GROUP BY value_a, value_b"""
        for (name_a, column_a), (name_b, column_b) in [
            *single_dimensions,
            *combinations(dimensions.items(), 2),
        ]
        for measure in measures.split()
    )
    return f"WITH facts AS MATERIALIZED {cube} {' UNION ALL '.join(selects)}"


POINTS_BY_DRIVER = _top_groups_sql(RESULTS_CUBE, "driver_name", "sum", "points_scored")
PODIUMS_BY_DRIVER = _top_podiums_sql("driver_name")
_PAIRING = "driver_name, team_name"
_RECENT = "session_year IN (2023, 2024, 2025)"
POINTS_AND_PODIUMS = f"""
SELECT 'measure' AS report_name,
    row_number() OVER (ORDER BY points_scored DESC NULLS LAST, {_PAIRING})::INT AS report_rank, *
FROM ({_top_groups_sql(RESULTS_CUBE, _PAIRING, "sum", "points_scored", _RECENT)})
UNION ALL BY NAME
SELECT 'podiums' AS report_name, row_number() OVER (
    ORDER BY podiums DESC, avg_finish_position NULLS LAST, {_PAIRING})::INTEGER AS report_rank, *
FROM ({_top_podiums_sql(_PAIRING, _RECENT)})
"""
TEAM_POINTS_BY_YEAR = _top_groups_sql(
    RESULTS_CUBE, "team_name, session_year", "sum", "points_scored"
)
GAIN_BY_CIRCUIT = _top_groups_sql(
    RESULTS_CUBE, "circuit_name", "avg", "position_gain", "session_year IN (2023, 2024)"
)
MAX_LAPS_BY_EVENT = _top_groups_sql(
    RESULTS_CUBE,
    "event_name",
    "max",
    "laps_completed",
    "team_name IN ('Velvane Racing', 'Ishrêsk''s Garage', 'Zalrêsk Works')",
)
PODIUMS_BY_TEAM_AND_CIRCUIT = _top_podiums_sql(
    "team_name, circuit_name", "session_name = 'Race'"
)
PACE_BY_LAP_AND_COMPOUND = _top_groups_sql(
    LAP_CUBE, "lap_number, compound", "avg", "lap_time_sec"
)
TYRE_LIFE_BY_COMPOUND = _top_groups_sql(
    LAP_CUBE, "compound, fresh_tyre", "max", "tyre_life"
)
EARLY_LAP_SECTOR_TIMES = _top_groups_sql(
    LAP_CUBE, "driver_name", "avg", "s2_time", "lap_number IN (1, 2, 3)"
)
SPEED_BY_DRS = _top_groups_sql(
    TELEMETRY_CUBE, "drs_status, session_year", "avg", "speed"
)
THROTTLE_BY_DRIVER = _top_groups_sql(
    TELEMETRY_CUBE,
    "driver_name",
    "avg",
    "throttle_pct",
    "session_name IN ('Race', 'Sprint')",
)

RESULTS_ROLLUPS = _rollups_sql(
    RESULTS_CUBE,
    {
        "Driver": "driver_name",
        "Team": "team_name",
        "Session": "session_name",
        "Event": "event_name",
        "Circuit": "circuit_name",
        "Year": "session_year",
    },
    "points_scored position_gain laps_completed",
)
LAP_ROLLUPS = _rollups_sql(
    LAP_CUBE,
    {
        "Driver": "driver_name",
        "Session": "session_name",
        "Compound": "compound",
        "Is Fresh Tyre": "fresh_tyre",
        "Lap Number": "lap_number",
        "Year": "session_year",
    },
    "tyre_life lap_time_sec s1_time s2_time s3_time",
)
TELEMETRY_ROLLUPS = _rollups_sql(
    TELEMETRY_CUBE,
    {
        "Driver": "driver_name",
        "Session": "session_name",
        "DRS Status": "drs_status",
        "Year": "session_year",
    },
    "speed rpm throttle_pct",
)

REFRESHED_LAP_ROLLUP = f"""
SELECT driver_name, compound, count(*) AS lap_count, count(*) FILTER (season >= 2025) AS added_laps,
    avg(lap_time_sec) AS avg_lap_time_sec, max(tyre_life) AS max_tyre_life
FROM {LAP_CUBE} GROUP BY ALL
"""
