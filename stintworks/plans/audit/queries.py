"""Predefined audit jobs for a store folder."""

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.frames import aggregate_by
from stintworks.plans.audit import rows, sessions
from stintworks.plans.audit.repair import repair_store
from stintworks.sources.store import Store
from stintworks.sources.workspace import new_scratch_folder

# 2^15 HyperLogLog registers estimate a distinct count with a standard error below 0.6%.
_SKETCH_BITS = 15


def audit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's counts and audit status, and log the overall result."""
    return sessions.audit_store(spark, folder).sessions


def audit_all_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's session counts by failure type, and whether all sessions passed."""
    return sessions.audit_stores(spark, folder).seasons.drop("store")


def audit_missing_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drivers in each session whose telemetry needs to be fetched again."""
    return sessions.find_missing_telemetry(Store(spark, folder))


def audit_broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the cubes would drop for each declared foreign key."""
    return rows.broken_links(Store(spark, folder))


def audit_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sessions, results, laps and samples that were reloaded under new ids."""
    return rows.find_duplicate_loads(Store(spark, folder))


def repair_repeated_loads(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the store and return a log of the changed rows."""
    return repair_store(
        Store(spark, folder), destination or new_scratch_folder(spark, "repaired")
    )


def audit_unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the stored values that the cubes silently parse to null, per season and column."""
    return rows.profile_unparseable_values(Store(spark, folder))


def approx_telemetry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many laps in each season have telemetry.

    Only one sketch per season and task is shuffled, and samples are never joined to laps.
    """
    store = Store(spark, folder)
    sample_counts = aggregate_by(
        store["telemetry"],
        ["season"],
        sample_count="count(*)",
        unlinked_samples="count_if(lap_id IS NULL)",
        laps_sampled=f"hll_sketch_estimate(hll_sketch_agg(lap_id, {_SKETCH_BITS}))",
    )
    lap_counts = aggregate_by(store["laps"], ["season"], lap_count="count(*)")
    return sample_counts.join(lap_counts, "season", "left").selectExpr(
        *("season", "sample_count", "unlinked_samples"),
        *(
            "coalesce(lap_count, 0) AS lap_count",
            "coalesce(laps_sampled, 0) AS laps_sampled",
        ),
    )
