"""DuckDB reference queries for the pit training sets, over views named after the tables."""

from stintworks.functions.sql import parse_integer, parse_iso_seconds, number
from stintworks.plans.cubes.sql import SESSION_WEATHER

_PAIRS_AND_READINGS_CTES = f"""
pairs AS (
    SELECT * FROM (
        SELECT season, session_id, lap_id, result_id, compound,
            {parse_integer("lap_number")} AS lap_number, {parse_integer("tyre_life")} AS tyre_life,
            {parse_integer("finish_position")} - {parse_integer("lap_position")} AS position_delta,
            {parse_integer("grid_position")} - {parse_integer("classified_position")} AS gain,
            (pit_in_time IS NOT NULL)::INTEGER AS pitted, {parse_iso_seconds("session_time")} AS ended
        FROM laps JOIN race_results USING (season, session_id, driver_id)
        JOIN race_sessions USING (season, session_id) WHERE finish_status = 'Finished')
    WHERE tyre_life IS NOT NULL AND position_delta IS NOT NULL),
readings AS (
    SELECT season, session_id, weather_id, {number("w.track_temp")}::DOUBLE AS track_temp,
        {number("rainfall")}::DOUBLE AS rainfall, {parse_iso_seconds("session_time")} AS measured
    FROM weather w WHERE {number("w.track_temp")} IS NOT NULL)
"""


def _build_weighted_query(weather_source: str, key_columns: str) -> str:
    return f"""
    WITH {_PAIRS_AND_READINGS_CTES}
    SELECT {key_columns}, lap_number, tyre_life, track_temp, rainfall::DOUBLE AS rainfall,
        IF(compound = 'SOFT', 1, 0) AS is_soft, IF(compound = 'MEDIUM', 1, 0) AS is_medium,
        IF(compound = 'HARD', 1, 0) AS is_hard, position_delta, pitted,
        0.1 + 1.9 * (g - min(g) OVER ()) / (max(g) OVER () - min(g) OVER () + 0.000001)
            AS sample_weight
    FROM (
        SELECT *, (CASE WHEN gain > 10 THEN 10 WHEN gain < -10 THEN -10 ELSE gain END)::DOUBLE AS g
        FROM pairs JOIN {weather_source} USING (season, session_id) WHERE track_temp IS NOT NULL)
    """


ROWS_PER_READING = _build_weighted_query(
    "readings", "season, lap_id, result_id, weather_id"
)
ROWS_WITH_SESSION_WEATHER = _build_weighted_query(
    f"({SESSION_WEATHER})", "season, lap_id, result_id"
)

ROWS_WITH_LATEST_WEATHER = f"""
WITH {_PAIRS_AND_READINGS_CTES}
SELECT p.season, lap_id, result_id, weather_id, tyre_life, track_temp, rainfall,
    ended - measured AS reading_age_sec, pitted
FROM pairs p LEFT JOIN readings r
    ON r.season = p.season AND r.session_id = p.session_id AND measured <= ended
QUALIFY row_number() OVER (
    PARTITION BY p.season, lap_id, result_id ORDER BY measured DESC, weather_id DESC) = 1
"""

READINESS = f"""
WITH {_PAIRS_AND_READINGS_CTES}
SELECT coalesce(season::VARCHAR, 'all') AS store_name, count(lap_id) AS training_rows,
    count(*) FILTER (pitted = 1) AS pitted_rows,
    count(DISTINCT (season, lap_id)) FILTER (pitted = 1) AS pitted_laps,
    count(lap_id) FILTER (lap_number IS NULL OR gain IS NULL OR rainfall IS NULL) AS unusable_rows,
    pitted_rows >= 5 AS enough_data
FROM (SELECT DISTINCT season FROM race_sessions)
LEFT JOIN (SELECT * FROM pairs JOIN readings USING (season, session_id)) USING (season)
GROUP BY ROLLUP (season)
"""
