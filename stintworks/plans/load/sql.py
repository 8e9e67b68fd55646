"""Expected results of the load jobs, as DuckDB SQL over views named after the tables."""

from stintworks.functions.sql import (
    parse_car_number,
    format_clock_duration,
    truncate_to_int,
    format_iso_duration,
    nan_to_null,
)

LOADED_FEED = f"""
wanted AS (
    SELECT * FROM feed_sessions
    WHERE season BETWEEN 2018 AND 2025 AND round_number > 0 AND session_number = 5),
loaded AS (
    SELECT *, coalesce(venue, 'Unknown') AS circuit_name FROM wanted WHERE fetch_error IS NULL),
sheet AS (
    SELECT *, {parse_car_number("e.driver_number")} AS car FROM (
        SELECT season, feed_id, generate_subscripts(entries, 1) AS pos, unnest(entries) AS e
        FROM loaded)),
first_visits AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY feed_id) AS circuit_id,
        {nan_to_null("circuit_info.rotation")} AS rotation
    FROM (SELECT * FROM loaded
        QUALIFY row_number() OVER (PARTITION BY season, circuit_name ORDER BY feed_id) = 1)),
marks AS (
    SELECT * FROM (
        SELECT season, circuit_name, kind, generate_subscripts(listed, 1) AS pos,
            unnest(listed) AS m
        FROM (
            SELECT *, 'corner' AS kind, circuit_info.corners AS listed FROM first_visits
            UNION ALL SELECT *, 'marshal_light', circuit_info.marshal_lights FROM first_visits
            UNION ALL SELECT *, 'marshal_sector', circuit_info.marshal_sectors FROM first_visits)
        WHERE rotation IS NOT NULL)
    WHERE m.marker_number IS NOT NULL
        AND {nan_to_null("m.x")} IS NOT NULL AND {nan_to_null("m.y")} IS NOT NULL
        AND {nan_to_null("m.angle")} IS NOT NULL AND {nan_to_null("m.distance")} IS NOT NULL),
cars AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY feed_id, pos) AS driver_id FROM (
        SELECT * FROM sheet
        WHERE car IS NOT NULL AND e.full_name IS NOT NULL AND e.abbreviation IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY season, car ORDER BY feed_id, pos) = 1)),
squads AS (
    SELECT * FROM sheet WHERE e.team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, e.team_name ORDER BY feed_id, pos) = 1),
checked_sheet AS (
    SELECT s.*, c.driver_id, c.e.full_name AS driver_name
    FROM sheet s LEFT JOIN cars c ON c.season = s.season AND c.car = s.car
        AND c.feed_id <= s.feed_id),
kept_sheet AS (SELECT * FROM checked_sheet WHERE driver_id IS NOT NULL AND e.team_name IS NOT NULL),
checked_laps AS (
    SELECT DISTINCT l.*, s.season, c.car FROM feed_laps l JOIN loaded s ON s.feed_id = l.feed_id
    LEFT JOIN cars c
        ON c.season = s.season AND c.car = {parse_car_number("l.driver_number")}
            AND c.feed_id <= l.feed_id),
kept_laps AS (SELECT * FROM checked_laps WHERE car IS NOT NULL),
kept_samples AS (SELECT DISTINCT t.*, season FROM feed_telemetry t JOIN loaded USING (feed_id)),
stored AS (
    SELECT season, feed_id, 'race_sessions' AS name FROM loaded
    UNION ALL SELECT season, feed_id, 'circuits' FROM first_visits
    UNION ALL SELECT season, NULL, kind || 's' FROM marks
    UNION ALL SELECT season, feed_id, 'drivers' FROM cars
    UNION ALL SELECT season, feed_id, 'teams' FROM squads
    UNION ALL SELECT season, feed_id, 'race_results' FROM kept_sheet
    UNION ALL SELECT season, feed_id, 'weather' FROM (SELECT *, unnest(readings) FROM loaded)
    UNION ALL SELECT season, feed_id, 'laps' FROM kept_laps
    UNION ALL SELECT season, feed_id, 'telemetry' FROM kept_samples)
"""

STORED_ROW_COUNTS = f"""
WITH {LOADED_FEED}, names AS (
    SELECT DISTINCT season, unnest([
        'race_sessions', 'circuits', 'corners', 'marshal_lights', 'marshal_sectors', 'drivers',
        'teams', 'race_results', 'weather', 'laps', 'telemetry']) AS table_name FROM loaded)
SELECT n.season, table_name, count(name) AS row_count
FROM names n LEFT JOIN stored s ON s.season = n.season AND name = table_name GROUP BY ALL
"""

NEWEST_RACE_ADDITIONS = f"""
WITH {LOADED_FEED}
SELECT season, feed_id,
    count(*) FILTER (name = 'circuits') AS new_circuits,
    count(*) FILTER (name = 'drivers') AS new_drivers,
    count(*) FILTER (name = 'teams') AS new_teams,
    count(*) FILTER (name = 'race_results') AS new_results,
    count(*) FILTER (name = 'weather') AS new_weather,
    count(*) FILTER (name = 'laps') AS new_laps,
    count(*) FILTER (name = 'telemetry') AS new_samples
FROM stored WHERE feed_id IN (SELECT max(feed_id) FROM loaded GROUP BY season) GROUP BY ALL
"""

SCHEDULE_DECISIONS = """
SELECT feed_id, season, event_name, CASE
    WHEN season NOT BETWEEN 2018 AND 2025 THEN 'other_season'
    WHEN round_number <= 0 THEN 'testing'
    WHEN session_number <> 5 THEN 'other_session'
    WHEN fetch_error IS NOT NULL THEN 'fetch_failed' ELSE 'load' END AS decision
FROM feed_sessions
"""

CIRCUITS = f"""
WITH {LOADED_FEED}
SELECT season, circuit_name, circuit_id, coalesce(v.rotation, 0) AS rotation,
    v.rotation IS NULL AS is_fallback
FROM first_visits v
"""

TRACK_MARKERS = f"""
WITH {LOADED_FEED}
SELECT season, circuit_name, kind AS marker_kind, pos::INTEGER AS list_position,
    m.marker_number, m.letter, m.x, m.y, m.angle, m.distance
FROM marks
"""

DRIVERS = f"""
WITH {LOADED_FEED}
SELECT season, car AS driver_number, driver_id, e.full_name AS driver_name, e.broadcast_name,
    e.abbreviation AS abbrevation, e.country_code AS country, e.first_name, e.last_name
FROM cars
"""

TEAMS = f"""
WITH {LOADED_FEED}
SELECT season, e.team_name,
    row_number() OVER (PARTITION BY season ORDER BY feed_id, pos) AS team_id,
    coalesce(e.team_color, '#FFFFFF') AS color
FROM squads
"""

SESSIONS = f"""
WITH {LOADED_FEED}
SELECT s.feed_id, season, row_number() OVER (PARTITION BY season ORDER BY s.feed_id) AS session_id,
    s.event_name, s.session_name, s.session_date, circuit_id
FROM loaded s JOIN first_visits USING (season, circuit_name)
"""

RESULTS = f"""
WITH {LOADED_FEED}
SELECT feed_id, pos::INTEGER AS list_position, season, car AS driver_number, driver_name,
    e.team_name, {truncate_to_int("e.finish_position")} AS finish_position, e.classified_position,
    {truncate_to_int("e.grid_position")} AS grid_position,
    {format_clock_duration("e.q1_ms")} AS q1, {format_clock_duration("e.q2_ms")} AS q2, {format_clock_duration("e.q3_ms")} AS q3,
    {format_clock_duration("e.race_time_ms")} AS race_time, e.finish_status,
    coalesce({truncate_to_int("e.points")}, 0) AS points, {truncate_to_int("e.laps_completed")} AS laps_completed
FROM kept_sheet
"""

WEATHER = f"""
WITH {LOADED_FEED}
SELECT feed_id, pos::INTEGER AS list_position, season,
    {format_iso_duration("r.session_time_ms")} AS session_time,
    {nan_to_null("r.air_temp")} AS air_temp, {nan_to_null("r.humidity")} AS humidity,
    {nan_to_null("r.pressure")} AS pressure, r.rainfall IS TRUE AS rainfall,
    {nan_to_null("r.track_temp")} AS track_temp, {truncate_to_int("r.wind_direction")} AS wind_direction,
    {nan_to_null("r.wind_speed")} AS wind_speed
FROM (SELECT *, generate_subscripts(readings, 1) AS pos, unnest(readings) AS r FROM loaded)
"""

LAPS = f"""
WITH {LOADED_FEED}
SELECT row_id, feed_id, season,
    row_number() OVER (PARTITION BY season ORDER BY feed_id, row_id) AS lap_id,
    car AS driver_number, {format_iso_duration("session_time_ms")} AS session_time,
    {truncate_to_int("lap_number")} AS lap_number, {format_clock_duration("lap_time_ms")} AS lap_time,
    {truncate_to_int("stint")} AS stint,
    {format_clock_duration("sector1_time_ms")} AS sector1_time,
    {format_clock_duration("sector2_time_ms")} AS sector2_time,
    {format_clock_duration("sector3_time_ms")} AS sector3_time,
    {format_iso_duration("sector1_session_time_ms")} AS sector1_session_time,
    {format_iso_duration("sector2_session_time_ms")} AS sector2_session_time,
    {format_iso_duration("sector3_session_time_ms")} AS sector3_session_time,
    {nan_to_null("speed1")} AS speed1, {nan_to_null("speed2")} AS speed2,
    {nan_to_null("speed_fl")} AS speed_fl, {nan_to_null("speed_st")} AS speed_st,
    personal_best IS TRUE AS personal_best, compound, {truncate_to_int("tyre_life")} AS tyre_life,
    fresh_tyre IS TRUE AS fresh_tyre, {format_iso_duration("lap_start_time_ms")} AS lap_start_time,
    lap_start_date, track_status, {truncate_to_int("lap_position")} AS lap_position,
    {format_iso_duration("pit_in_time_ms")} AS pit_in_time, {format_iso_duration("pit_out_time_ms")} AS pit_out_time
FROM kept_laps
"""

TELEMETRY = f"""
WITH {LOADED_FEED}, first_cars AS (
    SELECT season, e.abbreviation, arg_min(car, driver_id) AS car FROM cars GROUP BY ALL)
SELECT sample_id, t.feed_id, t.season,
    (SELECT min(row_id) FROM kept_laps l WHERE l.feed_id = t.feed_id AND l.car = c.car
        AND {truncate_to_int("l.lap_number")} = {truncate_to_int("t.lap_number")}) AS lap_row_id,
    {parse_car_number("driver_ahead")} AS driver_ahead,
    {nan_to_null("dist_to_driver_ahead")} AS dist_to_driver_ahead,
    {format_iso_duration("lap_offset_ms")} AS lap_offset, sample_date, {nan_to_null("rpm")} AS rpm,
    {nan_to_null("speed")} AS speed, ngear, {nan_to_null("throttle")} AS throttle, brake IS TRUE AS brake,
    drs, {nan_to_null("distance")} AS distance, {nan_to_null("rel_dist")} AS rel_dist, car_status,
    {nan_to_null("x")} AS x, {nan_to_null("y")} AS y, {nan_to_null("z")} AS z
FROM kept_samples t LEFT JOIN first_cars c ON c.season = t.season
    AND c.abbreviation = t.abbreviation
"""

THINNED_TELEMETRY = f"""
WITH {LOADED_FEED}
SELECT sample_id, feed_id, abbreviation, {truncate_to_int("t.lap_number")} AS lap_number,
    row_number() OVER (
        PARTITION BY feed_id, abbreviation, {truncate_to_int("t.lap_number")} ORDER BY sample_id
    ) - 1 AS sample_index,
    lap_offset_ms, {nan_to_null("speed")} AS speed
FROM kept_samples t QUALIFY sample_index % 4 = 0
"""

REJECTS = f"""
WITH {LOADED_FEED}
SELECT 'session' AS item_kind, feed_id, 0::BIGINT AS item_ref, 'fetch_failed' AS reason
FROM wanted WHERE fetch_error IS NOT NULL
UNION SELECT 'entry', feed_id, pos, IF(driver_id IS NULL, 'unknown_driver', 'unknown_team')
FROM checked_sheet WHERE driver_id IS NULL OR e.team_name IS NULL
UNION SELECT 'lap', feed_id, row_id, 'unknown_driver' FROM checked_laps WHERE car IS NULL
UNION SELECT 'lap', feed_id, row_id, 'no_session'
FROM feed_laps ANTI JOIN feed_sessions USING (feed_id)
UNION SELECT 'sample', feed_id, sample_id, 'no_session'
FROM feed_telemetry ANTI JOIN feed_sessions USING (feed_id)
"""
