"""Compute mean braking, gear, speed and throttle for the corner and straight segments of a lap."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stintworks.operators.frames import (
    with_pushdown_barrier,
    with_sql_columns,
    aggregate_by,
)
from stintworks.operators.joins import lookup_join
from stintworks.plans.cubes import layer
from stintworks.plans.cubes.slicing import Slice, prune_fact_table, apply_slices
from stintworks.sources.schemas import CIRCUIT_KEY, LAP_KEY
from stintworks.sources.store import Tables


class Segment(NamedTuple):
    """The SQL predicate that selects a lap segment's samples, and its clustering features."""

    condition: str
    features: tuple[str, ...]


# Speeds are in km/h and throttle in percent. Samples in neither segment are ignored.
SEGMENTS = {
    "Corners": Segment(
        "speed < 200 AND throttle_pct < 50", ("avg_brake", "avg_gear", "avg_speed")
    ),
    "Straights": Segment(
        "speed > 250 AND throttle_pct > 90", ("avg_gear", "avg_speed", "avg_throttle")
    ),
}

_CHANNELS = {
    "brake": "INT(brake_applied)",
    "gear": "gear",
    "speed": "speed",
    "throttle": "throttle_pct",
}
_SAMPLE_AGGS = {
    "sample_count": "count(*)",
    **{
        f"{name}_{agg}": f"{agg}({name})"
        for name in _CHANNELS
        for agg in ("sum", "count")
    },
}

# Sums and counts are additive, so they can be rolled up to any grain before deriving the means.
ROLLUP_AGGS = {name: f"sum({name})" for name in _SAMPLE_AGGS}
MEAN_EXPRS = {
    f"avg_{name}": f"try_divide({name}_sum, {name}_count)" for name in _CHANNELS
}


def select_segment_samples(
    tables: Tables, segments: Sequence[str] = tuple(SEGMENTS)
) -> DataFrame:
    """Return the telemetry samples in `segments`, with their `segment_name` and typed channels."""
    when_clauses = " ".join(
        f"WHEN {SEGMENTS[name].condition} THEN '{name}'" for name in segments
    )
    samples = with_pushdown_barrier(
        layer.fact_telemetry(tables), "speed", "throttle_pct"
    ).selectExpr(
        *LAP_KEY,
        f"CASE {when_clauses} END AS segment_name",
        *(f"{expr} AS {name}" for name, expr in _CHANNELS.items()),
    )
    return samples.where("segment_name IS NOT NULL")


def aggregate_profile_totals(
    samples: DataFrame, laps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate `select_segment_samples` output per `by`: `segment_name` and columns of `laps`.

    Samples are pre-aggregated per lap so that a lap with many samples cannot skew the join.
    """
    grain = [*LAP_KEY, *({"segment_name"} & set(by))]
    lap_totals = aggregate_by(samples, grain, **_SAMPLE_AGGS)
    return aggregate_by(lap_totals.join(laps, [*LAP_KEY]), by, **ROLLUP_AGGS)


def build_style_profiles(
    tables: Tables,
    by: Sequence[str],
    segments: Sequence[str] = tuple(SEGMENTS),
    where: Slice | None = None,
) -> DataFrame:
    """Return `sample_count` and means of valid values by segment, driver, session or circuit."""
    laps = apply_slices(layer.lap_context(tables), tables, where)
    if "circuit_name" in by:
        laps = lookup_join(laps, layer.dim_circuits(tables), CIRCUIT_KEY)
    samples = select_segment_samples(
        prune_fact_table(tables, "telemetry", where), segments
    )
    totals = aggregate_profile_totals(samples, laps, by)
    return with_sql_columns(totals, **MEAN_EXPRS).select(
        *by, "sample_count", *MEAN_EXPRS
    )
