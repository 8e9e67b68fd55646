"""Predefined load jobs that read the landed feed from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintworks.functions.feed_values import nan_to_null
from stintworks.operators.frames import aggregate_by
from stintworks.plans.load import dimensions, facts, loader, rejects, telemetry
from stintworks.plans.load.ids import IdAssigner
from stintworks.plans.load.schedule import ALL_RACES
from stintworks.sources.store import Store
from stintworks.sources.workspace import save_table, new_scratch_folder, written


def _open(spark: SparkSession, folder: str) -> tuple[Store, DataFrame]:
    """Return the feed and its scheduled, successfully fetched sessions."""
    feed = Store(spark, folder)
    return feed, ALL_RACES.loaded(feed["feed_sessions"])


def load_seasons(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Load every season's races into stores and count the rows of each written table."""
    root = destination or new_scratch_folder(spark, "stores")
    loader.load_stores(Store(spark, folder), root)
    return loader.count_stored_rows(spark, root)


def load_event_append(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Load each season without its latest race, append that race, and count the new rows."""
    feed, sessions = _open(spark, folder)
    root = destination or new_scratch_folder(spark, "stores")
    latest_feed_ids = [
        row.top
        for row in aggregate_by(sessions, ["season"], top="max(feed_id)").collect()
    ]
    is_latest = col("feed_id").isin(latest_feed_ids)
    initial_feed = {
        table: feed[table].where(~is_latest)
        for table in ("feed_sessions", "feed_laps", "feed_telemetry")
    }
    loader.load_stores(initial_feed, root)
    loader.add_sessions(feed, root, latest_feed_ids)

    counted_tables = {
        "new_circuits": "circuits",
        "new_drivers": "drivers",
        "new_teams": "teams",
        "new_results": "race_results",
        "new_weather": "weather",
        "new_laps": "laps",
        "new_samples": "telemetry",
    }
    return aggregate_by(
        loader.read_row_lineage(spark, root).where(is_latest),
        ["season", "feed_id"],
        **{
            column: f"count_if(table_name = '{table}')"
            for column, table in counted_tables.items()
        },
    )


def load_schedule_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch load decision for each feed session: 'load' or the reason it is skipped."""
    return Store(spark, folder)["feed_sessions"].selectExpr(
        "feed_id", "season", "event_name", f"{ALL_RACES.decision()} AS decision"
    )


def load_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's circuits, with ids in order of first occurrence."""
    feed, sessions = _open(spark, folder)
    circuits = IdAssigner(feed).number("circuits", dimensions.build_circuits(sessions))
    return circuits.select(
        "season", "circuit_name", "circuit_id", "rotation", "is_fallback"
    )


def load_track_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corners, marshal lights and marshal sectors from each circuit's first session."""
    _, sessions = _open(spark, folder)
    return dimensions.build_markers(
        sessions, dimensions.build_circuits(sessions)
    ).select(
        *("season", "circuit_name", "marker_kind", "list_position"),
        *("marker_number", "letter", "x", "y", "angle", "distance"),
    )


def load_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's drivers, one per car number, with ids in order of first occurrence."""
    feed, sessions = _open(spark, folder)
    return (
        IdAssigner(feed)
        .number("drivers", dimensions.build_drivers(sessions))
        .select(
            *("season", "driver_number", "driver_id", "driver_name", "broadcast_name"),
            *("abbrevation", "country", "first_name", "last_name"),
        )
    )


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's teams, with ids in order of first occurrence."""
    feed, sessions = _open(spark, folder)
    teams = IdAssigner(feed).number("teams", dimensions.build_teams(sessions))
    return teams.select("season", "team_name", "team_id", "color")


def load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one session per loaded fetch, with its `session_id` and `circuit_id`."""
    feed, sessions = _open(spark, folder)
    id_assigner = IdAssigner(feed)
    circuits = id_assigner.number("circuits", dimensions.build_circuits(sessions))
    return id_assigner.number(
        "race_sessions", facts.race_sessions(sessions, circuits)
    ).select(
        *("feed_id", "season", "session_id"),
        *("event_name", "session_name", "session_date", "circuit_id"),
    )


def load_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return result facts for entries with a known driver and team, and log reject counts."""
    _, sessions = _open(spark, folder)
    entries = facts.validate_entries(
        sessions, written(dimensions.build_drivers(sessions))
    )
    rejects.log_reject_counts(rejects.find_entry_rejects(entries))
    keys = [
        *("feed_id", "list_position", "season"),
        *("driver_number", "driver.driver_name", "team_name"),
    ]
    return facts.to_storage_schema(
        facts.filter_accepted(entries), keys, facts.RESULT_VALUES
    )


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return weather facts for the loaded sessions."""
    _, sessions = _open(spark, folder)
    keys = ["feed_id", "list_position", "season"]
    return facts.to_storage_schema(
        facts.explode_weather_readings(sessions), keys, facts.WEATHER_VALUES
    )


def load_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return lap facts with sequential ids for known drivers, and log reject counts."""
    feed, sessions = _open(spark, folder)
    session_keys = sessions.select("feed_id", "season")
    drivers = dimensions.build_drivers(sessions)
    validated_laps = written(
        facts.validate_distinct_laps(feed["feed_laps"], session_keys, drivers).drop(
            "driver"
        )
    )
    rejects.log_reject_counts(rejects.find_lap_rejects(validated_laps))
    laps = IdAssigner(feed).number("laps", facts.filter_accepted(validated_laps))
    keys = ["row_id", "feed_id", "season", "lap_id", "driver_number"]
    return facts.to_storage_schema(laps, keys, facts.LAP_VALUES)


def load_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return telemetry facts for the loaded sessions, each linked to its feed lap, if any."""
    feed, sessions = _open(spark, folder)
    drivers = dimensions.build_drivers(sessions)
    validated_laps = facts.validate_laps(
        feed["feed_laps"], sessions.select("feed_id", "season"), drivers
    )
    laps = facts.filter_accepted(validated_laps).selectExpr(
        *("season", "feed_id", "driver_number", "row_id AS lap_row_id"),
        f"{facts.LAP_VALUES['lap_number']} AS lap_number",
    )
    lap_ids = telemetry.build_lap_id_lookup(laps, drivers, "lap_row_id")
    samples = telemetry.prepare_samples(feed["feed_telemetry"], sessions, lap_ids)
    keys = ["sample_id", "feed_id", "season", "lap_row_id"]
    return facts.to_storage_schema(samples, keys, telemetry.SAMPLE_VALUES)


def load_telemetry_thinned(
    spark: SparkSession, folder: str, step: int = 4
) -> DataFrame:
    """Downsample each lap to every `step`-th sample from its first; a step of 1 keeps all."""
    feed, sessions = _open(spark, folder)
    keys = ["sample_id", *telemetry.SAMPLE_LAP_KEY]
    raw_samples = feed["feed_telemetry"].select(*keys, "lap_offset_ms", "speed")
    downsampled = telemetry.downsample(
        telemetry.prepare_samples(raw_samples, sessions), raw_samples, step
    )
    return downsampled.selectExpr(
        *keys, "sample_index", "lap_offset_ms", f"{nan_to_null('speed')} AS speed"
    )


def load_rejects(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write all rejected records to a quarantine table and return it."""
    feed, sessions = _open(spark, folder)
    scheduled_sessions = ALL_RACES.wanted(feed["feed_sessions"])
    session_rejects = rejects.find_session_rejects(
        scheduled_sessions, feed["feed_laps"], dimensions.build_drivers(sessions)
    )
    all_rejects = session_rejects.unionByName(rejects.find_orphan_rows(feed))
    return save_table(all_rejects.drop("season"), "rejects", destination)
