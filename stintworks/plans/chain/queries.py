"""Predefined end-to-end pipeline job."""

from pyspark.sql import DataFrame, SparkSession

from stintworks.functions.stored_text import parse_integer
from stintworks.operators.frames import aggregate_by
from stintworks.plans.chain.stages import run_warehouse_pipeline
from stintworks.plans.cubes import layer
from stintworks.plans.cubes.slicing import with_dimension
from stintworks.sources.workspace import new_scratch_folder


def feed_to_standings(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Build and publish a warehouse from a landed feed, then return yearly driver standings."""
    published = run_warehouse_pipeline(
        spark, folder, destination or new_scratch_folder(spark, "chain")
    )
    results = layer.typed_results(
        published, f"{parse_integer('points')} AS whole_points"
    )
    return aggregate_by(
        with_dimension(with_dimension(results, published, "Driver"), published, "Year"),
        ["driver_name", "session_year"],
        result_count="count(*)",
        points_scored="DOUBLE(sum(whole_points))",
        podiums=f"count_if({layer.IS_PODIUM})",
    )
