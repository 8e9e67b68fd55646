"""Deduplicate telemetry samples, join them to their laps and optionally downsample them."""

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.functions.feed_values import (
    parse_car_number,
    truncate_to_int,
    format_iso_duration,
    nan_to_null,
)
from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join, deduplicate_and_enrich
from stintworks.operators.running import id_blocks, with_row_numbers

SAMPLE_VALUES = {
    "driver_ahead": parse_car_number("driver_ahead"),
    "dist_to_driver_ahead": nan_to_null("dist_to_driver_ahead"),
    "lap_offset": format_iso_duration("lap_offset_ms"),
    "sample_date": "sample_date",
    "rpm": nan_to_null("rpm"),
    "speed": nan_to_null("speed"),
    "ngear": "ngear",
    "throttle": nan_to_null("throttle"),
    "brake": "coalesce(brake, false)",
    "drs": "drs",
    "distance": nan_to_null("distance"),
    "rel_dist": nan_to_null("rel_dist"),
    "car_status": "car_status",
    **{axis: nan_to_null(axis) for axis in "xyz"},
}

# Join key from a sample to its lap.
SAMPLE_LAP_KEY = ["feed_id", "abbreviation", "lap_number"]

# Sample ids are already unique, so the largest table does not need renumbering.
STORED_KEYS = [
    *("telemetry_id", "season", "lap_id", "feed_id"),
    *("abbreviation AS feed_abbreviation", "lap_number AS feed_lap_number"),
]


def prepare_samples(
    feed_telemetry: DataFrame, sessions: DataFrame, lap_ids: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated samples for `sessions`, with their season and an integer `lap_number`.

    If `lap_ids` is given, also add each sample's lap id, or null if no lap matches.
    """

    def enrich_lap_keys(lap_keys: DataFrame) -> DataFrame:
        session_laps = lookup_join(
            lap_keys, sessions.select("feed_id", "season"), ["feed_id"]
        )
        return (
            session_laps
            if lap_ids is None
            else lookup_join(session_laps, lap_ids, SAMPLE_LAP_KEY, "left")
        )

    samples = with_sql_columns(feed_telemetry, lap_number=truncate_to_int("lap_number"))
    return deduplicate_and_enrich(samples, "sample_id", SAMPLE_LAP_KEY, enrich_lap_keys)


def validate_sample_step(step: int) -> None:
    if step < 1:
        raise RequestError(f"The sampling step must be at least 1, not {step}")


def downsample(
    lap_samples: DataFrame, feed_telemetry: DataFrame, step: int
) -> DataFrame:
    """Keep every `step`-th sample per lap in `sample_id` order, adding a zero-based `sample_index`."""
    validate_sample_step(step)
    numbered = with_row_numbers(
        lap_samples,
        "sample_index",
        group=SAMPLE_LAP_KEY,
        order=["sample_id"],
        blocks=id_blocks(feed_telemetry, "sample_id"),
    )
    return with_sql_columns(numbered, sample_index="sample_index - 1").where(
        f"sample_index % {step} = 0"
    )


def build_lap_id_lookup(
    laps: DataFrame, drivers: DataFrame, id_column: str
) -> DataFrame:
    """Return the lowest `id_column` value in `laps` for each `SAMPLE_LAP_KEY`.

    Laps identify a driver by car number and samples by abbreviation. Each abbreviation maps to the
    first car number seen with it that season. The mapping is joined to laps, the much smaller table.
    """
    has_driver_id = "driver_id" in drivers.columns
    order_expr = "driver_id" if has_driver_id else "struct(feed_id, list_position)"
    car_numbers = aggregate_by(
        drivers.withColumnRenamed("abbrevation", "abbreviation"),
        ["season", "abbreviation"],
        driver_number=f"min_by(driver_number, {order_expr})",
    )
    laps_with_abbreviation = lookup_join(laps, car_numbers, ["season", "driver_number"])
    return aggregate_by(
        laps_with_abbreviation, SAMPLE_LAP_KEY, **{id_column: f"min({id_column})"}
    )
