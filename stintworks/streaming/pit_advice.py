"""Generate per-lap pit stop advice from the streaming timing feed."""

from pyspark.sql import DataFrame

from stintworks.functions.feed_values import truncate_to_int, nan_to_null
from stintworks.operators.frames import aggregate_by
from stintworks.operators.joins import size_aware_lookup_join
from stintworks.plans.load import facts
from stintworks.plans.pit.model import PitModel, predict_advice
from stintworks.sources.store import Store
from stintworks.streaming.live_table import (
    AVAILABLE_NOW,
    DeduplicatedLog,
    LiveTable,
    TriggerConfig,
    append_exactly_once,
)

# Fallback in degrees Celsius for sessions without a valid reading.
DEFAULT_TRACK_TEMP = 35.0


def build_race_states(feed_laps: DataFrame, feed_sessions: DataFrame) -> DataFrame:
    """Build the model's input state for each feed lap, assuming the driver aims to hold position."""
    weather = aggregate_by(
        facts.explode_weather_readings(feed_sessions),
        ["feed_id"],
        track_temp=f"avg({nan_to_null('track_temp')})",
        rained="bool_or(rainfall)",
    )
    laps = feed_laps.selectExpr(
        "row_id",
        "feed_id",
        *(
            f"{truncate_to_int(column)} AS {column}"
            for column in ("lap_number", "tyre_life")
        ),
        "compound",
    )
    valid_laps = laps.dropna(subset=["lap_number", "tyre_life"])
    states = size_aware_lookup_join(valid_laps, weather, ["feed_id"], "row_id", "left")
    return states.selectExpr(
        *laps.columns,
        f"coalesce(track_temp, {DEFAULT_TRACK_TEMP}D) AS track_temp",
        "IF(rained, 1, 0) AS rainfall",
        "0 AS position_delta",
    )


def advise_on_laps(
    feed: Store,
    model: PitModel,
    destination: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> LiveTable:
    """Score each incoming lap and append the advice exactly once to `<destination>/advice`."""
    states = build_race_states(trigger.stream(feed, "feed_laps"), feed["feed_sessions"])
    advice = predict_advice(model, states).drop("position_delta")
    return append_exactly_once(
        advice, DeduplicatedLog(f"{destination}/advice", "row_id"), trigger
    )
