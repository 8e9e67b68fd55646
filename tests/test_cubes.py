"""Tests for cube queries, slice filters and the view layer."""

from itertools import product

import pytest

from stintworks.errors import RequestError, StoreError
from stintworks.plans.cubes import sql
from stintworks.plans.cubes.cube import (
    AGGREGATES,
    CUBES,
    build_cube_report,
    build_podium_report,
)
from stintworks.plans.cubes.layer import RELATIONS, register_views
from stintworks.plans.cubes.slicing import DIMENSION_COLUMNS, Slice
from stintworks.sources.store import Store
from tests.builders import write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.faults import corrupt_file

CUBE_SQL = {
    "results": sql.RESULTS_CUBE,
    "laps": sql.LAP_CUBE,
    "telemetry": sql.TELEMETRY_CUBE,
}


@pytest.mark.parametrize("cube", CUBES)
def test_cube_resolves_every_dimension_measure_and_aggregate(spark, awkward_data, cube):
    store = Store(spark, awkward_data)
    cube_spec = CUBES[cube]
    for dimension, measure, aggregate in product(
        cube_spec.dimensions, cube_spec.measures, AGGREGATES
    ):
        report_df = build_cube_report(store, cube, dimension, measure, aggregate)
        assert report_df.columns == [DIMENSION_COLUMNS[dimension], measure]


@pytest.mark.parametrize(
    "cube, dimension",
    [(name, dim) for name, cube in CUBES.items() for dim in cube.dimensions],
)
def test_cube_can_be_sliced_by_each_dimension(spark, awkward_data, cube, dimension):
    column = DIMENSION_COLUMNS[dimension]
    measure = CUBES[cube].measures[1]
    member_sql = f"(SELECT max({column}) FROM {CUBE_SQL[cube]})"
    slice_filter = Slice(dimension, (run_sql(awkward_data, member_sql)[0][0].as_py(),))
    report_df = build_cube_report(
        Store(spark, awkward_data),
        cube,
        "Driver",
        measure,
        "AVG",
        pivot="Year",
        where=slice_filter,
    )
    expected_sql = f"""SELECT driver_name, session_year, avg({measure}) AS {measure}
        FROM {CUBE_SQL[cube]} WHERE {column} = {member_sql} GROUP BY ALL"""
    assert_matches_sql(report_df, awkward_data, expected_sql)


@pytest.mark.parametrize(
    "request_",
    [
        {"cube": "weather"},
        {"cube": "laps", "dimension": "Team", "measure": "tyre_life"},
        {"measure": "speed"},
        {"aggregate": "min"},
        {"pivot": "Driver"},
        {"where": Slice("Compound", ("SOFT",))},
    ],
)
def test_rejects_unsupported_cube_requests(spark, awkward_data, request_):
    with pytest.raises(RequestError):
        build_cube_report(Store(spark, awkward_data), **request_)


def test_slice_parse_splits_trims_and_validates_values():
    assert Slice.parse("Team", " A , B's,") == Slice("Team", ("A", "B's", ""))
    assert Slice.parse("Year", "2023, 2024.0") == Slice("Year", (2023, 2024))
    assert Slice.parse("Year", "  ") is Slice.parse(None, "A") is None
    with pytest.raises(RequestError, match="abc"):
        Slice.parse("Year", "2023, abc")


def test_slice_values_cannot_inject_sql(spark, awkward_data):
    # Simulated SQL injection attempt.
    slice_filter = Slice.parse("Driver", "x') OR ('1' = '1")
    assert build_cube_report(Store(spark, awkward_data), where=slice_filter).isEmpty()


def test_groups_with_null_measures_sort_last(make_store):
    results = [
        ("A", None, "n/a"),
        ("B", "9", "1"),
        ("C", "3.4", "1"),
        ("D", "3.5", "2"),
    ]
    store = make_store(
        circuits=[{}],
        teams=[{}],
        race_sessions=[{"circuit_id": 1}],
        drivers=[{"driver_name": name} for name, _, _ in results],
        race_results=[
            {
                "driver_id": n,
                "team_id": 1,
                "session_id": 1,
                "finish_position": position,
                "points": points,
            }
            for n, (_, position, points) in enumerate(results, start=1)
        ],
    )
    assert [row.driver_name for row in build_podium_report(store).collect()] == list(
        "CDBA"
    )
    assert [
        row.driver_name for row in build_cube_report(store, limit=None).collect()
    ] == list("DBCA")


def test_register_views_skips_unreadable_tables(spark, tmp_path, caplog):
    write_tables(tmp_path, laps=[{"lap_time": "0 days 00:01:36.221000"}])
    corrupt_file(tmp_path / "race_sessions.parquet")
    views = register_views(spark, str(tmp_path))
    assert set(RELATIONS) - set(views) == {"dim_sessions", "fact_race_results"}
    assert "Cannot open table race_sessions" in caplog.text
    assert collect_sorted_rows(spark.sql("SELECT lap_time_sec FROM fact_laps")) == [
        (96.221,)
    ]
    with pytest.raises(StoreError):
        register_views(spark, f"{tmp_path}/nowhere")
