"""Predefined driving style queries over a store folder."""

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans.cubes.slicing import FOLLOWED_TEAMS, Slice
from stintworks.plans.styles.clusters import CLUSTER_COUNTS, cluster_styles
from stintworks.plans.styles.profiles import build_style_profiles
from stintworks.sources.store import Store

_MODEL_COLUMNS = ("cluster_count", "total_cost")


def cluster_corner_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers into three styles by braking, gear and speed in corners."""
    return cluster_styles(Store(spark, folder), "Corners", 3).drop(*_MODEL_COLUMNS)


def cluster_straight_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers into three styles by gear, speed and throttle on straights."""
    return cluster_styles(Store(spark, folder), "Straights", 3).drop(*_MODEL_COLUMNS)


def cluster_team_corner_styles(
    spark: SparkSession, folder: str, teams: Slice = FOLLOWED_TEAMS
) -> DataFrame:
    """Cluster drivers into two cornering styles, using only the sessions they drove for `teams`."""
    return cluster_styles(Store(spark, folder), "Corners", 2, teams).drop(
        *_MODEL_COLUMNS
    )


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return cornering clusters and their cost for every cluster count, to help choose k."""
    return cluster_styles(Store(spark, folder), "Corners", CLUSTER_COUNTS)


def cluster_styles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers into three straight-line styles per year, to track changes over time."""
    return cluster_styles(Store(spark, folder), "Straights", 3, per_year=True).drop(
        *_MODEL_COLUMNS
    )


def corner_style_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's mean braking, gear, speed and throttle in corners."""
    return build_style_profiles(Store(spark, folder), ["driver_name"], ["Corners"])


def style_profiles_for_team_at_circuits(
    spark: SparkSession, folder: str, teams: Slice = FOLLOWED_TEAMS
) -> DataFrame:
    """Return corner and straight profiles per circuit for the drivers of `teams`."""
    group_cols = ["driver_name", "circuit_name", "segment_name"]
    return build_style_profiles(Store(spark, folder), group_cols, where=teams)
