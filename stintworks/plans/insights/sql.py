"""Expected results of the combined reports, as DuckDB SQL over views named after the tables."""

from stintworks.functions.sql import parse_boolean, parse_integer, number
from stintworks.plans.cubes.sql import FACT_LAPS, SESSION_WEATHER
from stintworks.plans.merge.sql import resolved_drivers_ctes

CAREERS = f"""
WITH RECURSIVE {resolved_drivers_ctes("drivers")},
won AS (
    SELECT kept_n AS n, count(DISTINCT season) AS seasons, count(*) AS results,
        sum({number("points")}) AS scored,
        count(*) FILTER ({parse_integer("finish_position")} <= 3) AS top3
    FROM people JOIN race_results USING (season, driver_id) GROUP BY kept_n),
driven AS (
    SELECT kept_n AS n, count(DISTINCT (season, lap_id)) AS lapped,
        max({number("speed")}) AS fastest
    FROM people JOIN laps USING (season, driver_id) LEFT JOIN telemetry USING (season, lap_id)
    GROUP BY kept_n)
SELECT season, driver_id, driver_name, coalesce(seasons, 0) AS season_count,
    coalesce(results, 0) AS result_count, coalesce(lapped, 0) AS lap_count,
    coalesce(scored, 0) AS points_scored, coalesce(top3, 0) AS podiums, fastest::DOUBLE AS top_speed
FROM people LEFT JOIN won USING (n) LEFT JOIN driven USING (n) WHERE n = kept_n
"""

WET_AND_DRY_PACE = f"""
SELECT circuit_name, compound,
    CASE WHEN rainfall IS NULL THEN 'unknown' WHEN rainfall > 0 THEN 'wet' ELSE 'dry' END
        AS rain_state,
    count(*) AS lap_count, count(DISTINCT (season, session_id)) AS session_count,
    avg(lap_time_sec) AS avg_lap_time_sec, min(lap_time_sec) AS best_lap_time_sec,
    count(pit_in_time) / count(*) AS pit_rate
FROM ({FACT_LAPS}) JOIN race_sessions USING (season, session_id)
JOIN circuits USING (season, circuit_id) LEFT JOIN ({SESSION_WEATHER}) USING (season, session_id)
WHERE compound <> 'UNKNOWN' GROUP BY ALL
"""

STRATEGY_RESULTS = f"""
WITH stints AS (
    SELECT season, session_id, driver_id, {parse_integer("stint")} AS stint_number,
        coalesce(arg_min(compound, lap_id), 'UNKNOWN') AS tyre
    FROM laps WHERE stint_number IS NOT NULL GROUP BY ALL),
sequences AS (
    SELECT season, session_id, driver_id,
        string_agg(tyre, ' > ' ORDER BY stint_number) AS tyre_sequence
    FROM stints GROUP BY ALL)
SELECT tyre_sequence, count(*) AS result_count,
    count(*) FILTER ({parse_integer("finish_position")} <= 3) AS podiums,
    avg({number("points")}) AS avg_points,
    avg({parse_integer("grid_position")} - {parse_integer("finish_position")}) AS avg_position_gain
FROM race_results JOIN sequences USING (season, session_id, driver_id)
JOIN race_sessions USING (season, session_id)
WHERE finish_status = 'Finished' AND session_name = 'Race' GROUP BY ALL
"""

CORNER_SPEEDS = f"""
WITH placed AS (
    SELECT season, marker_id, circuit_name, marker_number, letter, lap_id, speed, ngear, brake,
        abs({parse_integer("t.distance")} - m.distance) AS gap
    FROM telemetry t JOIN laps USING (season, lap_id) JOIN race_sessions USING (season, session_id)
    JOIN circuits USING (season, circuit_id) JOIN track_markers m USING (season, circuit_id)
    WHERE marker_kind = 'corner' AND gap <= 50
    QUALIFY row_number() OVER (PARTITION BY season, telemetry_id ORDER BY gap, marker_id) = 1)
SELECT season, marker_id, circuit_name, marker_number, letter, count(*) AS sample_count,
    count(DISTINCT lap_id) AS lap_count, min({number("speed")})::DOUBLE AS min_speed,
    avg({number("speed")}) AS avg_speed, avg({parse_integer("ngear")}) AS avg_gear,
    avg(({parse_boolean("brake")})::INTEGER) AS avg_brake
FROM placed GROUP BY ALL
"""
