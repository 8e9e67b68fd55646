"""Select the feed sessions to include in a batch load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

RACE_SESSION_NUMBER = 5


@dataclass(frozen=True)
class Schedule:
    """The seasons and the session of each weekend to load. Pre-season testing is never loaded."""

    seasons: Sequence[int] = range(2018, 2026)
    session_number: int = RACE_SESSION_NUMBER

    def _conditions(self) -> dict[str, str]:
        """Return the SQL predicates a session must satisfy, keyed by the skip reason on failure."""
        seasons = ", ".join(str(int(season)) for season in self.seasons)
        return {
            "other_season": f"season IN ({seasons})" if seasons else "false",
            "testing": "round_number > 0",
            "other_session": f"session_number = {int(self.session_number)}",
        }

    def decision(self) -> str:
        """Return a SQL expression that evaluates to 'load' or the first applicable skip reason."""
        skip_clauses = (
            f"WHEN NOT ({predicate}) THEN '{reason}'"
            for reason, predicate in self._conditions().items()
        )
        return f"""CASE {" ".join(skip_clauses)}
            WHEN fetch_error IS NOT NULL THEN 'fetch_failed' ELSE 'load' END"""

    def wanted(self, feed_sessions: DataFrame) -> DataFrame:
        """Return the scheduled sessions, including failed fetches."""
        return feed_sessions.where(" AND ".join(self._conditions().values()))

    def loaded(self, feed_sessions: DataFrame) -> DataFrame:
        """Return the scheduled sessions that were fetched successfully."""
        return filter_successful_fetches(self.wanted(feed_sessions))


ALL_RACES = Schedule()


def filter_successful_fetches(sessions: DataFrame) -> DataFrame:
    """Return the sessions that were fetched successfully."""
    return sessions.where("fetch_error IS NULL")
