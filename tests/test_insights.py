"""Tests for insight reports and edge cases not covered by the SQL comparisons."""

from stintworks.plans.cubes.sql import TELEMETRY_CUBE
from stintworks.plans.insights.corners import compute_corner_speeds
from stintworks.plans.insights.queries import approx_speed_percentiles
from tests.compare import collect_sorted_rows, run_sql


def test_speed_percentiles_are_observed_values_within_rank_tolerance(spark, any_data):
    exact = run_sql(
        any_data,
        f"""SELECT driver_name, list(speed ORDER BY speed) FROM {TELEMETRY_CUBE}
        WHERE speed IS NOT NULL GROUP BY 1""",
    )
    speeds_by_driver = dict(zip(*exact.to_pydict().values()))
    estimates = collect_sorted_rows(approx_speed_percentiles(spark, any_data))
    assert {row[0]: row[1] for row in estimates} == {
        name: len(speeds) for name, speeds in speeds_by_driver.items()
    }
    for name, count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank
                for rank, speed in enumerate(speeds_by_driver[name], start=1)
                if speed == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_samples_are_assigned_to_nearest_corner_within_max_distance(make_store):
    corner = {"marker_kind": "corner", "circuit_id": 1}
    store = make_store(
        circuits=[{}],
        race_sessions=[{"circuit_id": 1}],
        laps=[{"session_id": 1}],
        track_markers=[{**corner, "distance": 160.0}, {**corner, "distance": 100.0}],
        telemetry=[
            {"lap_id": 1, "distance": metres, "speed": metres}
            for metres in ("49.4", "49.5", "129", "130", "210", "210.5")
        ],
    )
    actual = collect_sorted_rows(
        compute_corner_speeds(store), "marker_id", "sample_count", "min_speed"
    )
    assert actual == [(1, 2, 130.0), (2, 2, 49.5)]
