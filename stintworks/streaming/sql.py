"""DuckDB reference queries for the streaming jobs' final output, over views named after the tables."""

from stintworks.functions.sql import parse_car_number, truncate_to_int, nan_to_null
from stintworks.plans.cubes.sql import RESULTS_CUBE
from stintworks.plans.load.sql import LOADED_FEED
from stintworks.plans.styles.sql import build_profiles_query

STORED_SAMPLES = f"""
WITH {LOADED_FEED}
SELECT sample_id, feed_id, season, abbreviation, {truncate_to_int("lap_number")} AS lap_number,
    {parse_car_number("driver_ahead")} AS driver_ahead, sample_date, {nan_to_null("speed")} AS speed,
    {nan_to_null("throttle")} AS throttle, brake IS TRUE AS brake
FROM kept_samples
"""

LAPS_WITH_SAMPLES = f"""
WITH cars AS (
    SELECT feed_id, e.abbreviation, arg_min({parse_car_number("e.driver_number")}, pos) AS car
    FROM (SELECT feed_id, generate_subscripts(entries, 1) AS pos, unnest(entries) AS e
        FROM feed_sessions)
    GROUP BY ALL),
timed AS (
    SELECT DISTINCT row_id, feed_id, {parse_car_number("driver_number")} AS car,
        {truncate_to_int("lap_number")} AS lap
    FROM feed_laps),
owners AS (
    SELECT sample_id, speed, min(row_id) AS row_id
    FROM (SELECT *, {truncate_to_int("lap_number")} AS lap FROM feed_telemetry)
    JOIN cars USING (feed_id, abbreviation) JOIN timed USING (feed_id, car, lap) GROUP BY ALL)
SELECT row_id, feed_id, lap AS lap_number, count(sample_id) AS sample_count,
    max({nan_to_null("speed")}) AS top_speed
FROM timed LEFT JOIN owners USING (row_id) GROUP BY ALL
"""

CURRENT_DRIVERS = f"""
WITH {LOADED_FEED}, ordered AS (SELECT *, (season, feed_id, pos) AS turn FROM sheet)
SELECT e.abbreviation, arg_min(e.full_name, turn) AS full_name,
    arg_min(e.broadcast_name, turn) AS broadcast_name,
    arg_min(e.country_code, turn) AS country_code,
    arg_min(e.first_name, turn) AS first_name, arg_min(e.last_name, turn) AS last_name,
    min(season) AS first_season, max(season) AS last_season, count(*) AS entry_count
FROM ordered WHERE e.abbreviation <> '' GROUP BY ALL
"""

FEED_STATUSES = f"""
WITH {LOADED_FEED}, listed AS (
    SELECT DISTINCT feed_id, e.abbreviation FROM sheet WHERE e.abbreviation IS NOT NULL),
silent AS (SELECT * FROM listed EXCEPT SELECT feed_id, abbreviation FROM kept_samples),
counted AS (
    SELECT feed_id, entries,
        (SELECT count(*) FROM listed x WHERE x.feed_id = s.feed_id) AS driver_count,
        (SELECT count(*) FROM silent x WHERE x.feed_id = s.feed_id) AS missing_drivers,
        (SELECT count(*) FROM kept_samples x WHERE x.feed_id = s.feed_id) AS sample_count,
        (SELECT max(sample_date) FROM kept_samples x WHERE x.feed_id = s.feed_id) AS latest_sample
    FROM loaded s)
SELECT * EXCLUDE (entries), CASE WHEN coalesce(len(entries), 0) = 0 THEN 'No Results'
    WHEN missing_drivers = driver_count THEN 'No Telemetry' WHEN missing_drivers = 0 THEN 'OK'
    ELSE printf('Missing Telemetry (%d/%d drivers)', missing_drivers, driver_count)
    END AS feed_status
FROM counted
"""

STANDINGS = f"""
WITH totals AS (
    SELECT session_year, driver_name, count(*) AS result_count, sum(points_scored) AS points_scored,
        count(*) FILTER (finish_position <= 3) AS podiums
    FROM {RESULTS_CUBE} GROUP BY ALL)
SELECT *, IF(points_scored IS NULL, NULL, 1 + (
    SELECT count(*) FROM totals o
    WHERE o.session_year IS NOT DISTINCT FROM t.session_year AND o.points_scored > t.points_scored
    )) AS standing
FROM totals t
"""

STYLE_PROFILES = build_profiles_query("driver_name, segment_name")
