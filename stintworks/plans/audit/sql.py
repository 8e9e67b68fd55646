"""DuckDB reference queries for the audits, run against views named after the tables."""

from stintworks.functions.sql import (
    parse_clock_seconds,
    parse_boolean,
    parse_integer,
    number,
)

_SESSION_JOIN_CONDITION = "x.season = s.season AND x.session_id = s.session_id"

MISSING_TELEMETRY = f"""
SELECT s.season, s.session_id, s.driver_id, driver_name, abbrevation,
    (SELECT count(*) FROM laps x WHERE {_SESSION_JOIN_CONDITION} AND x.driver_id = s.driver_id) AS lap_count
FROM (SELECT DISTINCT season, session_id, driver_id
    FROM race_results JOIN race_sessions USING (season, session_id)) s
LEFT JOIN drivers d ON d.season = s.season AND d.driver_id = s.driver_id
WHERE NOT EXISTS (
    SELECT 1 FROM laps x JOIN telemetry t ON t.season = x.season AND t.lap_id = x.lap_id
    WHERE {_SESSION_JOIN_CONDITION} AND (x.driver_id = s.driver_id OR x.driver_id IS NULL))
"""

SESSION_STATUSES = f"""
WITH gaps AS ({MISSING_TELEMETRY}), counted AS (
    SELECT season, session_id, event_name, session_name,
        EXISTS (SELECT 1 FROM circuits c WHERE c.season = s.season AND c.circuit_id = s.circuit_id)
            AS circuit_exists,
        (SELECT count(*) FROM race_results x WHERE {_SESSION_JOIN_CONDITION}) AS result_count,
        (SELECT count(DISTINCT team_id) FROM race_results x WHERE {_SESSION_JOIN_CONDITION}) AS team_count,
        (SELECT count(DISTINCT driver_id) FROM race_results x WHERE {_SESSION_JOIN_CONDITION}) AS driver_count,
        (SELECT count(*) FROM weather x WHERE {_SESSION_JOIN_CONDITION}) AS weather_count,
        (SELECT count(*) FROM laps x WHERE {_SESSION_JOIN_CONDITION}) AS lap_count,
        (SELECT count(*) FROM gaps x WHERE {_SESSION_JOIN_CONDITION}) AS missing_telemetry
    FROM race_sessions s)
SELECT *, coalesce('FAIL (' || nullif(concat_ws(', ',
    IF(circuit_exists, NULL, 'Missing Circuit'), IF(result_count > 0, NULL, 'No Results'),
    IF(team_count > 0, NULL, 'No Teams'), IF(driver_count > 0, NULL, 'No Drivers'),
    IF(weather_count > 0, NULL, 'No Weather'), IF(lap_count > 0, NULL, 'No Laps'),
    CASE WHEN result_count = 0 THEN NULL WHEN missing_telemetry = driver_count THEN 'No Telemetry'
        WHEN missing_telemetry > 0
        THEN printf('Missing Telemetry (%d/%d drivers)', missing_telemetry, driver_count) END
    ), '') || ')', 'OK') AS audit_status
FROM counted
"""

SEASON_STATUSES = f"""
SELECT season, count(*) AS session_count, count(*) FILTER (NOT circuit_exists) AS no_circuit,
    count(*) FILTER (result_count = 0) AS no_results,
    count(*) FILTER (weather_count = 0) AS no_weather, count(*) FILTER (lap_count = 0) AS no_laps,
    count(*) FILTER (missing_telemetry > 0) AS short_telemetry,
    count(*) FILTER (NOT circuit_exists OR least(result_count, weather_count, lap_count) = 0
        OR missing_telemetry > 0) AS failed_sessions,
    failed_sessions = 0 AS all_passed
FROM ({SESSION_STATUSES}) GROUP BY season
"""

BROKEN_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{foreign_key}' AS column_name, c.season, count(*) AS row_count,
        count(*) FILTER (c.{foreign_key} IS NULL) AS null_links,
        count(c.{foreign_key}) FILTER (p.season IS NULL) AS broken_links,
        count(DISTINCT c.{foreign_key}) FILTER (p.season IS NULL) AS missing_parents
    FROM {child} c LEFT JOIN {parent} p ON p.season = c.season AND p.{foreign_key} = c.{foreign_key}
    GROUP BY c.season"""
    for child, foreign_key, parent in (
        ("track_markers", "circuit_id", "circuits"),
        ("race_sessions", "circuit_id", "circuits"),
        ("race_results", "driver_id", "drivers"),
        ("race_results", "team_id", "teams"),
        ("race_results", "session_id", "race_sessions"),
        ("weather", "session_id", "race_sessions"),
        ("laps", "session_id", "race_sessions"),
        ("laps", "driver_id", "drivers"),
        ("telemetry", "lap_id", "laps"),
    )
)

DUPLICATE_LOADS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, season, {id_column} AS repeat_id,
        min({id_column}) OVER (PARTITION BY season, {", ".join(key_exprs)}) AS original_id,
        count(*) OVER (PARTITION BY season, {", ".join(key_exprs)}) AS group_rows
    FROM {table} WHERE {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)}
    QUALIFY repeat_id <> original_id"""
    for table, id_column, *key_exprs in (
        ("race_sessions", "session_id", "event_name", "session_name", "session_date"),
        ("race_results", "result_id", "session_id", "driver_id"),
        ("laps", "lap_id", "session_id", "driver_id", parse_integer("lap_number")),
        ("telemetry", "telemetry_id", "lap_id", "sample_date"),
    )
)


def _repaired_table_cte(
    table: str, id_column: str, parent: str, foreign_key: str, *key_exprs: str
) -> str:
    dedup_keys = ["parent_id", *key_exprs]
    return f"""repaired_{table} AS (
        SELECT season, {id_column} AS row_id, parent_id, parent_id <> {foreign_key} AS moved,
            IF({" AND ".join(f"{expr} IS NOT NULL" for expr in dedup_keys)},
                min({id_column}) OVER (PARTITION BY season, {", ".join(dedup_keys)}), {id_column}) AS kept_id
        FROM (SELECT c.*, coalesce(p.kept_id, c.{foreign_key}) AS parent_id
            FROM {table} c LEFT JOIN repaired_{parent} p
            ON p.season = c.season AND p.row_id = c.{foreign_key}))"""


_REPAIRED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM repaired_{table}"
    for table in ("race_sessions", "race_results", "weather", "laps", "telemetry")
)

REPAIRS = f"""
WITH repaired_race_sessions AS (
    SELECT season, session_id AS row_id, NULL::BIGINT AS parent_id, false AS moved, coalesce((
        SELECT min(session_id) FROM race_sessions o
        WHERE o.season = s.season AND o.event_name = s.event_name
            AND o.session_name = s.session_name AND o.session_date = s.session_date
        ), session_id) AS kept_id
    FROM race_sessions s),
{_repaired_table_cte("race_results", "result_id", "race_sessions", "session_id", "driver_id")},
{_repaired_table_cte("weather", "weather_id", "race_sessions", "session_id", "session_time")},
{_repaired_table_cte("laps", "lap_id", "race_sessions", "session_id", "driver_id", parse_integer("lap_number"))},
{_repaired_table_cte("telemetry", "telemetry_id", "laps", "lap_id", "sample_date")}
SELECT table_name, season, row_id, IF(kept_id <> row_id, 'removed', 'repointed') AS outcome,
    kept_id, parent_id
FROM ({_REPAIRED_ROWS}) WHERE kept_id <> row_id OR moved
"""

_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, season, '{column}' AS column_name, {column} AS text,
        ({parse(column)}) IS NOT NULL AS readable, count(*) AS uses FROM {table} GROUP BY ALL"""
    for table, parse, columns in (
        ("race_results", number, "points"),
        ("race_results", parse_integer, "finish_position classified_position"),
        ("race_results", parse_integer, "grid_position laps_completed"),
        ("weather", number, "rainfall track_temp"),
        (
            "laps",
            parse_clock_seconds,
            "lap_time sector1_time sector2_time sector3_time",
        ),
        ("laps", parse_integer, "tyre_life lap_number lap_position"),
        ("laps", parse_boolean, "personal_best"),
        ("telemetry", number, "speed rpm throttle distance"),
        ("telemetry", parse_integer, "ngear"),
        ("telemetry", parse_boolean, "brake"),
    )
    for column in columns.split()
)

UNPARSEABLE_VALUES = f"""
SELECT table_name, season, column_name,
    coalesce(sum(uses) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(uses) FILTER (text IS NOT NULL AND NOT readable), 0)::BIGINT AS unreadable_count,
    coalesce(sum(uses) FILTER (readable), 0)::BIGINT AS readable_count,
    first(text ORDER BY uses DESC, text) FILTER (text IS NOT NULL AND NOT readable)
        AS commonest_unreadable
FROM ({_VALUE_COUNTS}) GROUP BY ALL
"""
