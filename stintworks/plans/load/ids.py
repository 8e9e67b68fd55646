"""Assign sequential ids to a season's tables in fetch order rather than arrival order."""

from functools import cached_property

from pyspark.sql import DataFrame

from stintworks.operators.running import id_blocks, with_row_numbers
from stintworks.sources.schemas import MARKER_KINDS
from stintworks.sources.store import Tables

SEQUENTIAL_ID_COLUMNS = {
    "circuits": "circuit_id",
    **dict.fromkeys(MARKER_KINDS, "marker_id"),
    "drivers": "driver_id",
    "teams": "team_id",
    "race_sessions": "session_id",
    "race_results": "result_id",
    "weather": "weather_id",
    "laps": "lap_id",
}

# Sort by fetch, then by whichever position column the table has.
_FETCH_ORDER = ("feed_id", "list_position", "row_id")


class IdAssigner:
    """Assigns ids to rows derived from `feed` without shuffling a whole season to one task."""

    def __init__(self, feed: Tables):
        self._feed = feed
        self._fetch_blocks = id_blocks(feed["feed_sessions"], "feed_id")

    @cached_property
    def _lap_blocks(self) -> list[str]:
        """Block expressions that split sessions, since one can have too many laps for a task."""
        row_id_blocks = id_blocks(self._feed["feed_laps"], "row_id")
        return [*self._fetch_blocks, *(f"feed_id, {block}" for block in row_id_blocks)]

    def number(self, table: str, df: DataFrame) -> DataFrame:
        """Add the table's sequential id column, starting at 1 within each season."""
        return with_row_numbers(
            df,
            SEQUENTIAL_ID_COLUMNS[table],
            group=["season"],
            order=[column for column in _FETCH_ORDER if column in df.columns],
            blocks=self._lap_blocks if table == "laps" else self._fetch_blocks,
        )
