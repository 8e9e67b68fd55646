"""Declared schemas for season stores and the landed feed."""

from collections.abc import Mapping

# Default season for incremental loads and model testing.
LATEST_SEASON = 2025


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _struct_array_ddl(fields: Mapping[str, str]) -> str:
    return f"array<struct<{to_ddl(fields)}>>"


_MARKER_FIELDS = {
    **_columns_of_type("double", "x y"),
    "marker_number": "int",
    "letter": "string",
    **_columns_of_type("double", "angle distance"),
}

# Each table's first column is its id. Ids are unique only within a season.
STORE_TABLES = {
    "circuits": {
        "circuit_id": "bigint",
        "season": "int",
        "circuit_name": "string",
        "rotation": "double",
    },
    "track_markers": {
        "marker_id": "bigint",
        "season": "int",
        "marker_kind": "string",
        "circuit_id": "bigint",
        **_MARKER_FIELDS,
    },
    "drivers": {
        "driver_id": "bigint",
        "season": "int",
        **_columns_of_type("string", "driver_name broadcast_name"),
        "driver_number": "int",
        **_columns_of_type("string", "abbrevation country first_name last_name"),
    },
    "teams": {
        "team_id": "bigint",
        "season": "int",
        **_columns_of_type("string", "team_name color"),
    },
    "race_sessions": {
        "session_id": "bigint",
        "season": "int",
        **_columns_of_type("string", "event_name session_name"),
        "session_date": "timestamp_ntz",
        "circuit_id": "bigint",
    },
    "race_results": {
        "result_id": "bigint",
        "season": "int",
        **_columns_of_type("bigint", "driver_id team_id session_id"),
        **_columns_of_type(
            "string", "finish_position classified_position grid_position q1 q2 q3"
        ),
        **_columns_of_type("string", "race_time finish_status points laps_completed"),
    },
    "weather": {
        "weather_id": "bigint",
        "season": "int",
        "session_id": "bigint",
        **_columns_of_type(
            "string", "session_time air_temp humidity pressure rainfall track_temp"
        ),
        **_columns_of_type("string", "wind_direction wind_speed"),
    },
    "laps": {
        "lap_id": "bigint",
        "season": "int",
        **_columns_of_type("bigint", "session_id driver_id"),
        **_columns_of_type("string", "session_time lap_number lap_time stint"),
        **_columns_of_type("string", "sector1_time sector2_time sector3_time"),
        **_columns_of_type(
            "string", "sector1_session_time sector2_session_time sector3_session_time"
        ),
        **_columns_of_type("string", "speed1 speed2 speed_fl speed_st personal_best"),
        **_columns_of_type("string", "compound tyre_life fresh_tyre lap_start_time"),
        "lap_start_date": "timestamp_ntz",
        **_columns_of_type(
            "string", "track_status lap_position pit_in_time pit_out_time"
        ),
    },
    "telemetry": {
        "telemetry_id": "bigint",
        "season": "int",
        "lap_id": "bigint",
        **_columns_of_type("string", "driver_ahead dist_to_driver_ahead lap_offset"),
        "sample_date": "timestamp_ntz",
        **_columns_of_type(
            "string",
            "rpm speed ngear throttle brake drs distance rel_dist car_status x y z",
        ),
    },
}

# Categorical columns used only for grouping. Always read as strings, whatever their stored type.
LABEL_COLUMNS = ("fresh_tyre", "drs")

ID_COLUMNS = {table: next(iter(columns)) for table, columns in STORE_TABLES.items()}

# Each table's foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "track_markers": {"circuit_id": "circuits"},
    "race_sessions": {"circuit_id": "circuits"},
    "race_results": {
        "driver_id": "drivers",
        "team_id": "teams",
        "session_id": "race_sessions",
    },
    "weather": {"session_id": "race_sessions"},
    "laps": {"session_id": "race_sessions", "driver_id": "drivers"},
    "telemetry": {"lap_id": "laps"},
}

# The loader writes each kind of track marker to a separate table.
MARKER_KINDS = {
    "corners": "corner",
    "marshal_lights": "marshal_light",
    "marshal_sectors": "marshal_sector",
}

# Stores exported from a relational database often use these short names for tables and columns.
# In those exports, every table's id column is named `id`.
SHORT_TABLE_NAMES = {"race_sessions": "sessions", "race_results": "results"}
SHORT_COLUMN_NAMES = {
    "circuits": {"name": "circuit_name"},
    **dict.fromkeys(MARKER_KINDS, {"number": "marker_number"}),
    "drivers": {"name": "driver_name"},
    "teams": {"name": "team_name"},
    "race_sessions": {"date": "session_date"},
    "race_results": {
        "position": "finish_position",
        "time": "race_time",
        "status": "finish_status",
        "laps": "laps_completed",
    },
    "weather": {"timestamp": "session_time"},
    "laps": {
        "timestamp": "session_time",
        "speedFL": "speed_fl",
        "speedST": "speed_st",
        "position": "lap_position",
    },
    "telemetry": {
        "time": "lap_offset",
        "date": "sample_date",
        "status": "car_status",
        "X": "x",
        "Y": "y",
        "Z": "z",
    },
}

# Join keys include the season because foreign keys are valid only within a season.
CIRCUIT_KEY = ("season", "circuit_id")
DRIVER_KEY = ("season", "driver_id")
TEAM_KEY = ("season", "team_id")
SESSION_KEY = ("season", "session_id")
LAP_KEY = ("season", "lap_id")
ENTRY_KEY = ("season", "session_id", "driver_id")

_ENTRY_FIELDS = {
    **_columns_of_type(
        "string", "driver_number full_name broadcast_name abbreviation country_code"
    ),
    **_columns_of_type("string", "first_name last_name team_name team_color"),
    "finish_position": "double",
    "classified_position": "string",
    "grid_position": "double",
    **_columns_of_type("bigint", "q1_ms q2_ms q3_ms race_time_ms"),
    "finish_status": "string",
    **_columns_of_type("double", "points laps_completed"),
}
_WEATHER_FIELDS = {
    "session_time_ms": "bigint",
    **_columns_of_type("double", "air_temp humidity pressure"),
    "rainfall": "boolean",
    **_columns_of_type("double", "track_temp wind_direction wind_speed"),
}
_CIRCUIT_INFO_FIELDS = {
    "rotation": "double",
    **dict.fromkeys(MARKER_KINDS, _struct_array_ddl(_MARKER_FIELDS)),
}

FEED_TABLES = {
    "feed_sessions": {
        "feed_id": "bigint",
        **_columns_of_type("int", "season round_number session_number"),
        **_columns_of_type("string", "event_name venue session_name"),
        "session_date": "timestamp_ntz",
        "fetch_error": "string",
        "circuit_info": f"struct<{to_ddl(_CIRCUIT_INFO_FIELDS)}>",
        "entries": _struct_array_ddl(_ENTRY_FIELDS),
        "readings": _struct_array_ddl(_WEATHER_FIELDS),
    },
    "feed_laps": {
        **_columns_of_type("bigint", "row_id feed_id"),
        "driver_number": "string",
        "session_time_ms": "bigint",
        "lap_number": "double",
        "lap_time_ms": "bigint",
        "stint": "double",
        **_columns_of_type("bigint", "sector1_time_ms sector2_time_ms sector3_time_ms"),
        **_columns_of_type("bigint", "sector1_session_time_ms sector2_session_time_ms"),
        "sector3_session_time_ms": "bigint",
        **_columns_of_type("double", "speed1 speed2 speed_fl speed_st"),
        "personal_best": "boolean",
        "compound": "string",
        "tyre_life": "double",
        "fresh_tyre": "boolean",
        "lap_start_time_ms": "bigint",
        "lap_start_date": "timestamp_ntz",
        "track_status": "string",
        "lap_position": "double",
        **_columns_of_type("bigint", "pit_in_time_ms pit_out_time_ms"),
    },
    "feed_telemetry": {
        **_columns_of_type("bigint", "sample_id feed_id"),
        "abbreviation": "string",
        "lap_number": "double",
        "driver_ahead": "string",
        "dist_to_driver_ahead": "double",
        "lap_offset_ms": "bigint",
        "sample_date": "timestamp_ntz",
        **_columns_of_type("double", "rpm speed"),
        "ngear": "int",
        "throttle": "double",
        "brake": "boolean",
        "drs": "int",
        **_columns_of_type("double", "distance rel_dist"),
        "car_status": "string",
        **_columns_of_type("double", "x y z"),
    },
}
