"""Streaming job entry points. Each processes all available data and returns its output table.

When rerun with the same `destination`, a job processes only the data added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans.pit.model import (
    predict_advice,
    default_model_folder,
    load_or_fit_model,
)
from stintworks.sources.store import Store
from stintworks.sources.workspace import new_scratch_folder
from stintworks.streaming import feed, pit_advice, stores


def _resolve_destination(spark: SparkSession, destination: str | None) -> str:
    return destination or new_scratch_folder(spark, "stream")


def stream_load_telemetry(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Load deduplicated telemetry into the season stores and return the stored samples."""
    telemetry = feed.load_telemetry(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()
    return telemetry.selectExpr(
        *("telemetry_id AS sample_id", "feed_id", "season"),
        *("feed_abbreviation AS abbreviation", "feed_lap_number AS lap_number"),
        *("driver_ahead", "sample_date", "speed", "throttle", "brake"),
    )


def stream_link_samples_to_laps(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Return each feed lap with its sample count and top speed."""
    return feed.link_samples_to_laps(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()


def stream_upsert_drivers(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Return one driver table across seasons, filling missing details from later result entries."""
    return feed.upsert_drivers(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()


def stream_feed_completeness(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Report whether each loaded session has telemetry for all of its drivers."""
    return feed.monitor_completeness(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()


def stream_standings(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Return the yearly driver standings."""
    return stores.maintain_standings(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()


def stream_style_profiles(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Return each driver's style profile for corners and straights."""
    return stores.maintain_style_profiles(
        Store(spark, folder), _resolve_destination(spark, destination)
    ).wait()


def stream_pit_advice(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Return pit advice for each feed lap using the saved model, fitting one first if none exists."""
    store = Store(spark, folder)
    model = load_or_fit_model(store, model_folder or default_model_folder(store))
    if model is None:
        # Don't start the stream, so these laps can still be scored once a model is available.
        states = pit_advice.build_race_states(
            store["feed_laps"], store["feed_sessions"]
        )
        return predict_advice(None, states).drop("position_delta")
    return pit_advice.advise_on_laps(
        store, model, _resolve_destination(spark, destination)
    ).wait()
