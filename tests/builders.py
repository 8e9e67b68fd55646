"""Write small tables for tests. Columns omitted from a row default to null."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintworks.sources.schemas import FEED_TABLES, ID_COLUMNS, STORE_TABLES, to_ddl

SEASON = 2024


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(
        StructType.fromDDL(to_ddl({**STORE_TABLES, **FEED_TABLES}[table]))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every store and feed table; store rows get a season and sequential ids by default."""
    for table in STORE_TABLES:
        rows = [
            {ID_COLUMNS[table]: row_id, "season": SEASON, **row}
            for row_id, row in enumerate(tables.get(table, []), start=1)
        ]
        write_file(folder / f"{table}.parquet", table, rows)
    for table in FEED_TABLES:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_race(feed_id: int, **fields) -> dict:
    """Build a `feed_sessions` row for a race that the season batch loader will pick up."""
    return {
        "feed_id": feed_id,
        "season": SEASON,
        "round_number": 1,
        "session_number": 5,
        **fields,
    }


def make_entry(driver_number: str, abbreviation: str, **fields) -> dict:
    """Build a result entry with all required fields."""
    name_fields = {"full_name": f"Driver {abbreviation}", "abbreviation": abbreviation}
    return {
        "driver_number": driver_number,
        **name_fields,
        "team_name": "Team",
        **fields,
    }
