"""Predefined multi-table reports that read from a store folder."""

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans.insights import corners, drivers
from stintworks.sources.store import Store


def merged_driver_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return career totals per driver, resolving name variants across seasons."""
    return drivers.compute_career_totals(Store(spark, folder))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's approximate 50th, 90th and 99th percentile speeds."""
    return drivers.estimate_speed_percentiles(Store(spark, folder))


def surveyed_corner_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return speed, gear and braking statistics for each numbered corner."""
    return corners.compute_corner_speeds(Store(spark, folder))
