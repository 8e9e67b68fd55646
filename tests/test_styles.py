"""Tests for driving style clustering: profile accuracy, convergence and near-optimal cost."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from stintworks.errors import RequestError
from stintworks.plans.cubes.slicing import Slice
from stintworks.plans.styles import queries, sql
from stintworks.plans.styles.clusters import cluster_styles
from stintworks.plans.styles.profiles import SEGMENTS
from stintworks.sources.store import Store
from tests.compare import assert_matches_sql, collect_sorted_rows


def complete_profiles_sql(
    segment: str, group_by: str = "driver_name", where: str = "true"
) -> str:
    features = SEGMENTS[segment].features
    profiles_sql = sql.build_profiles_query(
        group_by, f"segment_name = '{segment}' AND {where}"
    )
    return f"""SELECT {group_by}, {", ".join(features)} FROM ({profiles_sql})
        WHERE {" + ".join(features)} IS NOT NULL"""


def get_converged_cost(styles_pdf: pd.DataFrame, k: int) -> float:
    """Assert that each driver is assigned to the nearest centroid and return the k-means cost."""
    features_pdf = styles_pdf.filter(like="avg_")
    centroids = features_pdf.groupby(styles_pdf.style_cluster.astype(int)).mean()
    sq_distances = np.square(
        features_pdf.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == list(range(k))
    assert list(sq_distances.argmin(axis=1)) == list(
        styles_pdf.style_cluster.astype(int)
    )
    assert centroids.avg_speed.is_monotonic_increasing
    return sq_distances.min(axis=1).sum()


@pytest.mark.parametrize(
    "job, segment",
    [
        (queries.cluster_corner_styles, "Corners"),
        (queries.cluster_straight_styles, "Straights"),
    ],
)
def test_all_complete_profiles_are_assigned_to_three_converged_clusters(
    spark, sample_data, job, segment
):
    styles_df = job(spark, sample_data)
    assert_matches_sql(
        styles_df.drop("style_cluster"), sample_data, complete_profiles_sql(segment)
    )
    get_converged_cost(styles_df.toPandas(), 3)


def test_clustering_matches_brute_force_optimum_on_small_input(spark, awkward_data):
    styles_pdf = queries.cluster_corner_styles(spark, awkward_data).toPandas()
    points = styles_pdf.filter(like="avg_").to_numpy()
    assignments = np.array(list(product(range(3), repeat=len(points))))
    membership = assignments[:, None] == np.arange(3)[:, None]
    explained_ss = np.square(membership @ points).sum(axis=2) / membership.sum(
        axis=2
    ).clip(min=1)
    min_cost = np.square(points).sum() - explained_ss.sum(axis=1).max()
    assert get_converged_cost(styles_pdf, 3) == pytest.approx(min_cost)


def test_sweep_reports_cost_per_model_and_is_deterministic(
    spark, sample_data, configure
):
    sweep_df = queries.cluster_count_sweep(spark, sample_data)
    styles_by_k = dict(list(sweep_df.toPandas().groupby("cluster_count")))
    assert list(styles_by_k) == list(range(2, 11))
    for k, styles_pdf in styles_by_k.items():
        assert list(styles_pdf.total_cost.unique()) == [
            pytest.approx(get_converged_cost(styles_pdf, k))
        ]

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    label_cols = ("cluster_count", "driver_name", "style_cluster")
    rerun_df = queries.cluster_count_sweep(spark, sample_data)
    assert collect_sorted_rows(rerun_df, *label_cols) == collect_sorted_rows(
        sweep_df, *label_cols
    )


def test_each_year_is_clustered_independently(spark, any_data):
    styles_df = queries.cluster_styles_per_year(spark, any_data)
    profiles_sql = complete_profiles_sql(
        "Straights", "session_year, driver_name", "session_year > 0"
    )
    has_enough_profiles = """count(DISTINCT (avg_gear, avg_speed, avg_throttle))
        OVER (PARTITION BY session_year) >= 3"""
    assert_matches_sql(
        styles_df.drop("style_cluster"),
        any_data,
        f"{profiles_sql} QUALIFY {has_enough_profiles}",
    )
    for _, year_pdf in styles_df.toPandas().groupby("session_year"):
        get_converged_cost(year_pdf, 3)


def test_team_slice_clusters_only_sessions_driven_for_team(spark, any_data):
    styles_df = queries.cluster_team_corner_styles(spark, any_data)
    profiles_sql = complete_profiles_sql("Corners", where=sql.DROVE_FOR_FOLLOWED_TEAM)
    assert_matches_sql(styles_df.drop("style_cluster"), any_data, profiles_sql)
    get_converged_cost(styles_df.toPandas(), 2)


def test_too_few_drivers_is_logged_and_returns_no_clusters(spark, awkward_data, caplog):
    two_drivers = Slice("Driver", ("Ana", "Bo"))
    assert cluster_styles(
        Store(spark, awkward_data), "Corners", 3, two_drivers
    ).isEmpty()
    assert "Too few drivers" in caplog.text


@pytest.mark.parametrize(
    "segment, count", [("Corners", 1), ("Corners", 11), ("Pit lane", 3)]
)
def test_invalid_segment_or_cluster_count_raises_request_error(
    spark, awkward_data, segment, count
):
    with pytest.raises(RequestError):
        cluster_styles(Store(spark, awkward_data), segment, count)
