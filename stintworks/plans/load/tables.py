"""Write the eleven tables and the quarantine table for a set of ingested sessions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns
from stintworks.operators.joins import lookup_join
from stintworks.plans.load import dimensions, facts, rejects, telemetry
from stintworks.plans.load.ids import SEQUENTIAL_ID_COLUMNS, IdAssigner
from stintworks.plans.load.schedule import filter_successful_fetches
from stintworks.plans.load.writers import QUARANTINE, SeasonWriter
from stintworks.session import run_concurrently
from stintworks.sources.schemas import MARKER_KINDS
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

LOADED_TABLES = (*SEQUENTIAL_ID_COLUMNS, "telemetry")


class TableLoader:
    """Loads the `requested_sessions` from `feed` into the season tables.

    Child tables join to their parents as read back from storage, so each parent is computed once
    and Spark has accurate size statistics when choosing a join strategy. Independent tables are
    written concurrently.
    """

    def __init__(
        self,
        feed: Tables,
        requested_sessions: DataFrame,
        writer: SeasonWriter,
        sample_step: int,
    ):
        self._wanted = requested_sessions
        self._sessions = filter_successful_fetches(requested_sessions)
        self._laps = writer.in_scope(feed["feed_laps"])
        self._samples = writer.in_scope(feed["feed_telemetry"])
        self._numbering = IdAssigner(
            {"feed_sessions": requested_sessions, "feed_laps": self._laps}
        )
        self._writer = writer
        self._sample_step = sample_step

    def run(self, other_rejects: DataFrame | None = None) -> None:
        """Write all tables, quarantining `other_rejects` along with the session rejects."""
        (circuits, stored_sessions), drivers, teams = self._together(
            self._store_circuits_and_sessions,
            partial(self._store, "drivers", dimensions.build_drivers(self._sessions)),
            partial(self._store, "teams", dimensions.build_teams(self._sessions)),
        )
        session_ids = stored_sessions.select("feed_id", "session_id")
        requested_sessions = self._wanted.join(session_ids, "feed_id", "left")
        sessions = filter_successful_fetches(requested_sessions)
        session_keys = sessions.select("feed_id", "season", "session_id")
        # A driver is valid from the session that introduced the car number, or from the start if none matches.
        drivers = lookup_join(drivers, session_ids, ["feed_id"], "left").fillna(
            {"session_id": 0}
        )
        markers = dimensions.build_markers(
            self._sessions, circuits.drop("circuit_name")
        )
        self._together(
            partial(self._store_laps_and_telemetry, session_keys, drivers),
            partial(self._store_results, sessions, drivers, teams),
            partial(self._store_weather, session_keys),
            partial(self._store_rejects, requested_sessions, drivers, other_rejects),
            *(partial(self._store_markers, table, markers) for table in MARKER_KINDS),
        )

    def _together(self, *steps: Callable) -> list:
        return run_concurrently(self._wanted.sparkSession, lambda step: step(), steps)

    def _store(
        self,
        table: str,
        df: DataFrame,
        keys: list[str] | None = None,
        values: dict[str, str] | None = None,
    ) -> DataFrame:
        """Write new rows, converting values last because their string form is much wider than the raw one."""
        columns = keys or df.columns
        df = self._writer.unseen(table, df)
        if id_column := SEQUENTIAL_ID_COLUMNS.get(table):
            numbered = self._numbering.number(table, df)
            df = self._writer.after_stored_ids(table, numbered, id_column)
            columns = [id_column, *columns]
        return self._writer.write(
            table, facts.to_storage_schema(df, columns, values or {})
        )

    def _store_circuits_and_sessions(self) -> tuple[DataFrame, DataFrame]:
        circuits = self._store("circuits", dimensions.build_circuits(self._sessions))
        return circuits, self._store(
            "race_sessions", facts.race_sessions(self._sessions, circuits)
        )

    def _store_markers(self, table: str, markers: DataFrame) -> None:
        table_markers = markers.where(f"marker_kind = '{MARKER_KINDS[table]}'")
        self._store(table, table_markers.drop("marker_kind"))

    def _store_results(
        self, sessions: DataFrame, drivers: DataFrame, teams: DataFrame
    ) -> None:
        results = facts.filter_accepted(facts.validate_entries(sessions, drivers))
        results = lookup_join(
            results,
            teams.select("season", "team_name", "team_id"),
            ["season", "team_name"],
        )
        keys = [
            "season",
            "driver.driver_id",
            "team_id",
            "session_id",
            "feed_id",
            "list_position",
        ]
        self._store("race_results", results, keys, facts.RESULT_VALUES)

    def _store_weather(self, session_keys: DataFrame) -> None:
        readings = lookup_join(
            facts.explode_weather_readings(self._sessions),
            session_keys,
            ["feed_id", "season"],
        )
        keys = ["season", "session_id", "feed_id", "list_position"]
        self._store("weather", readings, keys, facts.WEATHER_VALUES)

    def _store_laps_and_telemetry(
        self, session_keys: DataFrame, drivers: DataFrame
    ) -> None:
        valid_laps = written(
            facts.filter_accepted(
                facts.validate_distinct_laps(self._laps, session_keys, drivers)
            )
        )
        keys = [
            "season",
            "session_id",
            "driver.driver_id",
            "driver_number",
            "feed_id",
            "row_id",
        ]
        laps = self._writer.in_scope(
            self._store("laps", valid_laps, keys, facts.LAP_VALUES)
        )
        lap_ids = telemetry.build_lap_id_lookup(laps, drivers, "lap_id")
        samples = telemetry.prepare_samples(self._samples, session_keys, lap_ids)
        if self._sample_step > 1:
            samples = telemetry.downsample(samples, self._samples, self._sample_step)
        write_new_samples(self._writer, samples)

    def _store_rejects(
        self,
        requested_sessions: DataFrame,
        drivers: DataFrame,
        other_rejects: DataFrame | None,
    ) -> None:
        session_rejects = rejects.find_session_rejects(
            requested_sessions, self._laps, drivers
        )
        if other_rejects is None:
            stored = self._store(QUARANTINE, session_rejects)
            rejects.log_reject_counts(
                lookup_join(
                    stored,
                    requested_sessions.select("feed_id"),
                    ["feed_id"],
                    "left_semi",
                )
            )
        else:
            rejects.log_reject_counts(
                self._store(QUARANTINE, session_rejects.unionByName(other_rejects))
            )


def write_new_samples(writer: SeasonWriter, samples: DataFrame) -> None:
    """Write samples to the telemetry table, skipping those already stored."""
    new_samples = writer.unseen(
        "telemetry", with_sql_columns(samples, telemetry_id="sample_id")
    )
    output_df = facts.to_storage_schema(
        new_samples, telemetry.STORED_KEYS, telemetry.SAMPLE_VALUES
    )
    writer.write("telemetry", output_df)
