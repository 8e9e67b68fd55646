"""DuckDB reference queries for the publishing jobs, over views named after the tables."""

from stintworks.plans.audit.sql import UNPARSEABLE_VALUES
from stintworks.sources.schemas import ID_COLUMNS, STORE_TABLES


def _total_length_sql(column: str, data_type: str) -> str:
    include_length = data_type not in ("double", "timestamp_ntz")
    return f"coalesce(sum(length({column}::VARCHAR)), 0)" if include_length else "NULL"


COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count,
        count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
        {_total_length_sql(column, data_type)}::BIGINT AS total_chars FROM {table}"""
    for table, columns in STORE_TABLES.items()
    for column, data_type in columns.items()
)

TYPED_VALUE_COUNTS = f"""
SELECT table_name, season, column_name, readable_count FROM ({UNPARSEABLE_VALUES})
"""

SEASON_STATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, season, count(*) AS row_count,
        min({ID_COLUMNS[table]}) AS lowest_id, max({ID_COLUMNS[table]}) AS highest_id,
        {len(columns)} AS column_count FROM {table} GROUP BY season"""
    for table, columns in STORE_TABLES.items()
)
