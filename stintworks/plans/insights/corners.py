"""Reports that map telemetry samples to track locations."""

from pyspark.sql import DataFrame

from stintworks.functions.stored_text import parse_integer
from stintworks.operators.frames import (
    with_pushdown_barrier,
    with_sql_columns,
    aggregate_by,
)
from stintworks.operators.joins import lookup_join
from stintworks.plans.cubes import layer
from stintworks.sources.schemas import CIRCUIT_KEY, LAP_KEY, SESSION_KEY
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

CORNER_RADIUS_METRES = 50

_CORNER_KEY = ("season", "marker_id")


def compute_corner_speeds(tables: Tables) -> DataFrame:
    """Aggregate speed, gear and braking for each numbered corner from the samples nearest to it."""
    markers = tables["track_markers"].where("marker_kind = 'corner'")
    corners = lookup_join(markers, layer.dim_circuits(tables), CIRCUIT_KEY)
    laps = lookup_join(
        layer.lap_foreign_keys(tables), layer.dim_sessions(tables), SESSION_KEY
    )
    telemetry = with_pushdown_barrier(
        layer.fact_telemetry(tables, f"{parse_integer('distance')} AS metre"), "metre"
    )
    samples = lookup_join(telemetry, laps, LAP_KEY)
    corner_stats = aggregate_by(
        lookup_join(
            samples,
            written(_nearest_corner_per_metre(corners)),
            [*CIRCUIT_KEY, "metre"],
        ),
        _CORNER_KEY,
        sample_count="count(*)",
        lap_count="count(DISTINCT lap_id)",
        min_speed="DOUBLE(min(speed))",
        avg_speed="avg(speed)",
        avg_gear="avg(gear)",
        avg_brake="avg(INT(brake_applied))",
    )
    corner_labels = corners.select(
        *_CORNER_KEY, "circuit_name", "marker_number", "letter"
    )
    return corner_labels.join(corner_stats, [*_CORNER_KEY])


def _nearest_corner_per_metre(corners: DataFrame) -> DataFrame:
    """Map each metre of track to its nearest corner within `CORNER_RADIUS_METRES`.

    Sample distances are integers, so this lookup turns the nearest-corner search into an equi-join.
    """
    radius = CORNER_RADIUS_METRES
    in_range_corners = corners.where(f"abs(distance) <= {2**31 + radius}")
    candidates = with_sql_columns(
        in_range_corners,
        metre=f"explode(sequence(floor(distance) - {radius}, ceil(distance) + {radius}))",
    )
    return aggregate_by(
        with_sql_columns(candidates, gap="abs(metre - distance)").where(
            f"gap <= {radius}"
        ),
        [*CIRCUIT_KEY, "metre"],
        marker_id="min_by(marker_id, struct(gap, marker_id))",
    ).selectExpr(*CIRCUIT_KEY, "TRY_CAST(metre AS INT) AS metre", "marker_id")
