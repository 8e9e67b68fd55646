"""Driving style profiles in DuckDB SQL over views named after the tables."""

from stintworks.plans.cubes.sql import TELEMETRY_CUBE


def build_profiles_query(group_cols: str, where: str = "true") -> str:
    """Build SQL for sample counts and channel means by `group_cols` (may include `segment_name`)."""
    return f"""
    SELECT {group_cols}, count(*) AS sample_count, avg(brake_applied::INTEGER) AS avg_brake,
        avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(throttle_pct) AS avg_throttle
    FROM (
        SELECT *, CASE WHEN speed < 200 AND throttle_pct < 50 THEN 'Corners'
            WHEN speed > 250 AND throttle_pct > 90 THEN 'Straights' END AS segment_name
        FROM {TELEMETRY_CUBE} LEFT JOIN circuits USING (season, circuit_id)) s
    WHERE segment_name IS NOT NULL AND {where} GROUP BY ALL
    """


CORNER_PROFILES = build_profiles_query("driver_name", "segment_name = 'Corners'")

DROVE_FOR_FOLLOWED_TEAM = """EXISTS (
    SELECT 1 FROM race_results r JOIN teams t ON t.season = r.season AND t.team_id = r.team_id
    WHERE r.season = s.season AND r.session_id = s.session_id AND r.driver_id = s.driver_id
        AND team_name IN ('Velvane Racing', 'Zalrêsk Works'))"""

TEAM_PROFILES_AT_CIRCUITS = build_profiles_query(
    "driver_name, circuit_name, segment_name",
    f"circuit_name IS NOT NULL AND {DROVE_FOR_FOLLOWED_TEAM}",
)
