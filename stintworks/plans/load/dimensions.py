"""Build each season's circuit, track marker, driver and team dimensions.

Deduplication keeps the first occurrence. Every row retains its source `feed_id` and, where
applicable, its `list_position`.
"""

from pyspark.sql import DataFrame

from stintworks.functions.feed_values import parse_car_number, nan_to_null
from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.sources.schemas import MARKER_KINDS

# Defaults for a missing session venue and a missing team colour.
UNKNOWN_VENUE = "Unknown"
DEFAULT_TEAM_COLOR = "#FFFFFF"

CIRCUIT_NAME = f"coalesce(venue, '{UNKNOWN_VENUE}')"


def session_key_columns(sessions: DataFrame) -> list[str]:
    """Return the keys child rows inherit: `season`, `feed_id` and, once stored, `session_id`."""
    return [
        name for name in ("season", "feed_id", "session_id") if name in sessions.columns
    ]


def explode_result_entries(sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per result entry, parsing `driver_number` as a car number."""
    keys = session_key_columns(sessions)
    exploded = sessions.selectExpr(*keys, "posexplode(entries) AS (offset, entry)")
    entries = exploded.selectExpr(*keys, "offset + 1 AS list_position", "entry.*")
    return with_sql_columns(entries, driver_number=parse_car_number("driver_number"))


def build_circuits(sessions: DataFrame) -> DataFrame:
    """Build one circuit per season and venue, with rotation 0 if its first session has no map."""
    circuit_sessions = with_sql_columns(
        sessions, circuit_name=CIRCUIT_NAME, mapped=nan_to_null("circuit_info.rotation")
    )
    return aggregate_by(
        circuit_sessions,
        ["season", "circuit_name"],
        rotation="coalesce(min_by(mapped, feed_id), 0D)",
        is_fallback="min_by(mapped, feed_id) IS NULL",
        feed_id="min(feed_id)",
    )


def build_markers(sessions: DataFrame, circuits: DataFrame) -> DataFrame:
    """Extract the complete markers from each circuit's first session, with the circuit columns."""
    mapped_circuits = circuits.where("NOT is_fallback").drop("rotation", "is_fallback")
    first_sessions = lookup_join(
        sessions.select("feed_id", "circuit_info"), mapped_circuits, ["feed_id"]
    )
    stack_args = ", ".join(
        f"'{kind}', circuit_info.{field}" for field, kind in MARKER_KINDS.items()
    )
    not_null_checks = (
        f"{nan_to_null(field)} IS NOT NULL" for field in ("x", "y", "angle", "distance")
    )
    parent_columns = [*mapped_circuits.columns, "marker_kind"]
    return (
        first_sessions.selectExpr(
            "*", f"stack({len(MARKER_KINDS)}, {stack_args}) AS (marker_kind, listed)"
        )
        .selectExpr(*parent_columns, "posexplode(listed) AS (offset, marker)")
        .selectExpr(*parent_columns, "marker.*", "offset + 1 AS list_position")
        .where(" AND ".join(["marker_number IS NOT NULL", *not_null_checks]))
    )


def build_drivers(sessions: DataFrame) -> DataFrame:
    """Build one driver per season and car number from the first entry with a name and abbreviation."""
    valid_entries = explode_result_entries(sessions).dropna(
        subset=["driver_number", "full_name", "abbreviation"]
    )
    return _first_entry_per_key(
        valid_entries,
        "driver_number",
        """full_name AS driver_name, broadcast_name, abbreviation AS abbrevation,
        country_code AS country, first_name, last_name""",
    )


def build_teams(sessions: DataFrame) -> DataFrame:
    """Build one team per season and name, taking the colour from its first entry."""
    valid_entries = explode_result_entries(sessions).where("team_name IS NOT NULL")
    color_expr = f"coalesce(team_color, '{DEFAULT_TEAM_COLOR}') AS color"
    return _first_entry_per_key(valid_entries, "team_name", color_expr)


def _first_entry_per_key(entries: DataFrame, key: str, values: str) -> DataFrame:
    first_entry_expr = f"min(struct(feed_id, list_position, {values}))"
    return aggregate_by(entries, ["season", key], entry=first_entry_expr).select(
        "season", key, "entry.*"
    )
