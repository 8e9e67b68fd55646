"""Cluster drivers into styles using k-means on their unscaled profiles."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.operators.kmeans import kmeans
from stintworks.plans.cubes.slicing import Slice, validate_choice
from stintworks.plans.styles.profiles import SEGMENTS, build_style_profiles
from stintworks.sources.store import Tables

log = logging.getLogger(__name__)

CLUSTER_COUNTS = range(2, 11)
SEED = 42

# How much closer a profile may be to another centroid than to its own, in feature units.
TOLERANCE = 0.005


def cluster_styles(
    tables: Tables,
    segment: str = "Corners",
    cluster_counts: int | Sequence[int] = 3,
    where: Slice | None = None,
    *,
    per_year: bool = False,
) -> DataFrame:
    """Return each driver's `segment` profile and `style_cluster` for one or more cluster counts.

    Clusters are labelled '0', '1', ... by ascending mean speed. Drivers with a null feature are
    dropped. A cluster count or year with fewer distinct profiles than clusters yields no rows.
    """
    validate_choice("segment", segment, SEGMENTS)
    k_values = sorted(
        {cluster_counts} if isinstance(cluster_counts, int) else set(cluster_counts)
    )
    if not k_values or not set(k_values) <= set(CLUSTER_COUNTS):
        raise RequestError(
            f"Cluster counts run from {CLUSTER_COUNTS[0]} to {CLUSTER_COUNTS[-1]}"
        )

    features = SEGMENTS[segment].features
    year_cols = ["session_year"] if per_year else []
    group_cols = ["segment_name", *year_cols]
    profiles = build_style_profiles(
        tables, [*group_cols, "driver_name"], [segment], where
    )
    complete_profiles = profiles.select(*group_cols, "driver_name", *features).dropna()
    clustered_df = kmeans(
        complete_profiles,
        features,
        k_values,
        by=group_cols,
        row_id="driver_name",
        label_by="avg_speed",
        seed=SEED,
        tolerance=TOLERANCE,
    )
    if clustered_df.isEmpty():
        log.warning(
            "Too few drivers have %s telemetry to form %d clusters",
            segment,
            k_values[0],
        )
    return clustered_df.selectExpr(
        *("cluster_count", *year_cols, "driver_name", *features),
        *("STRING(cluster) AS style_cluster", "total_cost"),
    )
