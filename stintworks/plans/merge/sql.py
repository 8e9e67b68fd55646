"""DuckDB reference queries for the merge jobs, over views named after the tables."""


def resolved_drivers_ctes(drivers: str) -> str:
    """Build recursive CTEs ending in `people`: drivers with rank `n` and survivor rank `kept_n`."""
    by_abbreviation = (
        "[k.n FOR k IN w.kept IF k.abbr = d.abbrevation AND k.abbr <> ''][1]"
    )
    by_name = """[k.n FOR k IN w.kept
        IF k.name = d.driver_name AND k.name <> '' AND k.car = d.driver_number][1]"""
    return f"""
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY season, driver_id) AS n FROM {drivers}),
    walk(n, kept_n, kept) AS (
        SELECT 0::BIGINT, 0::BIGINT, []::STRUCT(n BIGINT, abbr VARCHAR, name VARCHAR, car INTEGER)[]
        UNION ALL
        SELECT n, coalesce(hit, n), IF(hit IS NULL, list_append(kept, own), kept) FROM (
            SELECT d.n, w.kept, coalesce({by_abbreviation}, {by_name}) AS hit,
                {{'n': d.n, 'abbr': d.abbrevation, 'name': d.driver_name, 'car': d.driver_number}}
                    AS own
            FROM walk w JOIN queue d ON d.n = w.n + 1)),
    people AS (SELECT queue.*, kept_n FROM queue JOIN walk USING (n))
    """


_MARKER_GROUPS = """
marker_groups AS (
    SELECT m.*, circuit_name, row_number() OVER (same ORDER BY season, marker_id) AS turn,
        count(*) OVER same AS source_rows
    FROM track_markers m LEFT JOIN circuits USING (season, circuit_id)
    WINDOW same AS (PARTITION BY marker_kind, circuit_name, marker_number, letter,
        IF(circuit_name IS NULL, (season, marker_id), NULL)))
"""

_ROW_OUTCOMES = f"""
{resolved_drivers_ctes("drivers")}, {_MARKER_GROUPS},
outcomes AS (
    SELECT 'circuits' AS table_name, season,
        row_number() OVER (PARTITION BY circuit_name ORDER BY season, circuit_id) = 1 AS added
    FROM circuits
    UNION ALL SELECT 'teams', season,
        row_number() OVER (PARTITION BY team_name ORDER BY season, team_id) = 1 FROM teams
    UNION ALL SELECT 'drivers', season, n = kept_n FROM people
    UNION ALL SELECT 'track_markers', season, turn = 1 FROM marker_groups
    UNION ALL SELECT 'race_sessions', season, true FROM race_sessions
    UNION ALL SELECT 'race_results', season, true FROM race_results
    UNION ALL SELECT 'weather', season, true FROM weather
    UNION ALL SELECT 'laps', season, true FROM laps
    UNION ALL SELECT 'telemetry', season, true FROM telemetry)
"""

_DETAILS = ("broadcast_name", "country", "first_name", "last_name")

ROWS_ADDED_AND_MATCHED = f"""
WITH RECURSIVE {_ROW_OUTCOMES}
SELECT table_name, season, count(*) AS rows_read, count(*) FILTER (added) AS rows_added,
    count(*) FILTER (NOT added) AS rows_matched
FROM outcomes GROUP BY ALL
"""

UPSERT_CHANGES = f"""
WITH RECURSIVE {_ROW_OUTCOMES}, filled AS (
    SELECT kept_n FROM people GROUP BY ALL HAVING min(season) < 2025 AND (
        {" OR ".join(f"min(season) FILTER ({name} IS NOT NULL) >= 2025" for name in _DETAILS)})),
names AS (
    SELECT unnest(['circuits', 'track_markers', 'drivers', 'teams', 'race_sessions',
        'race_results', 'weather', 'laps', 'telemetry']) AS table_name)
SELECT table_name, count(*) FILTER (added AND season < 2025) AS rows_before,
    count(*) FILTER (added) AS rows_after,
    count(*) FILTER (NOT added AND season >= 2025) AS rows_matched,
    IF(table_name = 'drivers', (SELECT count(*) FROM filled), 0) AS rows_filled
FROM names LEFT JOIN outcomes USING (table_name) GROUP BY table_name
"""

CIRCUITS_AND_TEAMS = """
SELECT *, count(*) OVER (PARTITION BY table_name, member_name) AS source_rows FROM (
    SELECT 'circuits' AS table_name, circuit_name AS member_name, season AS kept_season,
        circuit_id AS kept_id, rotation, NULL::VARCHAR AS color FROM circuits
    UNION ALL SELECT 'teams', team_name, season, team_id, NULL, color FROM teams)
QUALIFY row_number() OVER (PARTITION BY table_name, member_name ORDER BY kept_season, kept_id) = 1
"""

DRIVERS = f"""
WITH RECURSIVE {resolved_drivers_ctes("drivers")}, details AS (
    SELECT kept_n AS n, {", ".join(f"arg_min({name}, people.n) AS {name}" for name in _DETAILS)},
        count(*) AS source_rows, max(season) AS last_season
    FROM people GROUP BY kept_n)
SELECT season, driver_id, driver_name, driver_number, abbrevation, details.* EXCLUDE (n)
FROM people JOIN details USING (n)
"""

TRACK_MARKERS = f"""
WITH {_MARKER_GROUPS}
SELECT marker_kind, season, marker_id, circuit_name, marker_number, letter, x, y, angle, distance,
    source_rows
FROM marker_groups WHERE turn = 1
"""

IDENTITY_GROUPS = """
WITH RECURSIVE members AS (
    SELECT *, row_number() OVER (ORDER BY season, driver_id) AS n FROM drivers),
links AS (
    SELECT a.n, b.n AS other FROM members a JOIN members b
    ON (a.abbrevation = b.abbrevation AND a.abbrevation <> '') OR (
        a.driver_name = b.driver_name AND a.driver_name <> ''
            AND a.driver_number = b.driver_number)),
reach(n, other) AS (
    SELECT n, n FROM members UNION SELECT r.n, l.other FROM reach r JOIN links l ON l.n = r.other)
SELECT a.season, a.driver_id, arg_min(b.season, b.n) AS group_season,
    arg_min(b.driver_id, b.n) AS group_driver_id, count(*) AS group_rows,
    count(DISTINCT nullif(b.driver_name, '')) AS name_count,
    count(DISTINCT nullif(b.abbrevation, '')) AS abbreviation_count
FROM reach r JOIN members a ON a.n = r.n JOIN members b ON b.n = r.other GROUP BY ALL
"""
