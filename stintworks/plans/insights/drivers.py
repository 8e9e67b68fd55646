"""Driver-level reports."""

from pyspark.sql import DataFrame

from stintworks.operators.frames import aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.operators.matching import merge_duplicates
from stintworks.plans.cubes import layer
from stintworks.plans.merge.spec import DRIVERS, with_season_as_source
from stintworks.plans.merge.tables import ORDER, match_rows
from stintworks.sources.schemas import DRIVER_KEY, LAP_KEY
from stintworks.sources.store import Tables

SPEED_PERCENTILES = (50, 90, 99)

# The relative rank error of `approx_percentile` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def compute_career_totals(tables: Tables) -> DataFrame:
    """Compute career totals per driver, using the same cross-season entity resolution as a merge.

    Facts are pre-aggregated by season and driver, so only the totals are remapped to canonical IDs.
    """
    result_totals = aggregate_by(
        layer.typed_results(tables),
        DRIVER_KEY,
        results="count(*)",
        points="sum(points_scored)",
        podiums=f"count_if({layer.IS_PODIUM})",
    )
    top_speeds = aggregate_by(layer.fact_telemetry(tables), LAP_KEY, speed="max(speed)")
    laps_with_speed = (
        tables["laps"]
        .select(*LAP_KEY, "driver_id")
        .join(top_speeds, [*LAP_KEY], "left")
    )
    lap_totals = aggregate_by(
        laps_with_speed, DRIVER_KEY, laps="count(*)", speed="max(speed)"
    )
    matched_drivers = match_rows(with_season_as_source(tables["drivers"]), DRIVERS)
    return merge_duplicates(
        lookup_join(
            matched_drivers, union_all([result_totals, lap_totals]), DRIVER_KEY, "left"
        ),
        ORDER,
        [*DRIVER_KEY, "driver_name"],
        season_count="count(DISTINCT IF(results > 0, season, NULL))",
        result_count="coalesce(sum(results), 0)",
        lap_count="coalesce(sum(laps), 0)",
        points_scored="coalesce(sum(points), 0)",
        podiums="coalesce(sum(podiums), 0)",
        top_speed="DOUBLE(max(speed))",
    )


def estimate_speed_percentiles(tables: Tables) -> DataFrame:
    """Estimate each driver's `SPEED_PERCENTILES` using mergeable quantile sketches."""
    samples = layer.fact_telemetry(tables).select(*LAP_KEY, "speed")
    quantiles = ", ".join(str(percentile / 100) for percentile in SPEED_PERCENTILES)
    speed_stats = aggregate_by(
        lookup_join(samples, layer.lap_context(tables), LAP_KEY),
        ["driver_name"],
        sample_count="count(speed)",
        speeds=f"approx_percentile(DOUBLE(speed), array({quantiles}), {_PERCENTILE_ACCURACY})",
    )
    return speed_stats.where("sample_count > 0").selectExpr(
        "driver_name",
        "sample_count",
        *(
            f"speeds[{i}] AS speed_p{percentile}"
            for i, percentile in enumerate(SPEED_PERCENTILES)
        ),
    )
