"""Streaming jobs on a store whose fact tables keep growing while its other tables are static."""

from collections import ChainMap

from pyspark.sql import DataFrame

from stintworks.operators.joins import id_range_predicate
from stintworks.plans.cubes.cube import RESULTS
from stintworks.plans.cubes.layer import IS_PODIUM, lap_context
from stintworks.plans.styles.profiles import (
    ROLLUP_AGGS,
    MEAN_EXPRS,
    aggregate_profile_totals,
    select_segment_samples,
)
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.schemas import LAP_KEY
from stintworks.sources.store import Store
from stintworks.sources.workspace import written
from stintworks.streaming.live_table import (
    AVAILABLE_NOW,
    LiveTable,
    TriggerConfig,
    upsert_aggregates,
)


def maintain_standings(
    store: Store, destination: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> LiveTable:
    """Incrementally update the yearly driver standings. Drivers tied on points share a rank."""
    key_columns = ["session_year", "driver_name"]

    def build_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        results = RESULTS.rows(ChainMap({"race_results": batch_df}, store))
        return results.selectExpr(
            *key_columns,
            "1L AS result_count",
            "points_scored",
            f"IF({IS_PODIUM}, 1L, 0L) AS podiums",
        )

    # Rank after aggregating, so each window partition has one row per driver, not one per result.
    rank_expr = (
        "rank() OVER (PARTITION BY session_year ORDER BY points_scored DESC NULLS LAST)"
    )
    table = KeyedTable(
        f"{destination}/standings",
        key_columns,
        combine={
            column: f"sum({column})"
            for column in ("result_count", "points_scored", "podiums")
        },
        derived={"standing": f"IF(points_scored IS NULL, NULL, BIGINT({rank_expr}))"},
        # Snapshot on every upsert, since a single result can change every driver's rank.
        snapshot_every=1,
    )
    return upsert_aggregates(
        trigger.stream(store, "race_results"), table, trigger, build_partial_aggregates
    )


def maintain_style_profiles(
    store: Store, destination: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> LiveTable:
    """Maintain each driver's corner and straight profiles. The lap-to-driver lookup is built once."""
    key_columns = ["driver_name", "segment_name"]
    samples = select_segment_samples({"telemetry": trigger.stream(store, "telemetry")})
    table = KeyedTable(
        f"{destination}/profiles", key_columns, combine=ROLLUP_AGGS, derived=MEAN_EXPRS
    )
    lap_drivers = written(lap_context(store).select(*LAP_KEY, "driver_name"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_profile_totals(
            batch_df,
            lap_drivers.where(id_range_predicate(batch_df, "season", "lap_id")),
            key_columns,
        )

    live_table = upsert_aggregates(samples, table, trigger, aggregate_batch)
    return live_table.shown_as(
        lambda df: df.select(*key_columns, "sample_count", *MEAN_EXPRS)
    )
