"""Tests for association rule mining: baskets, slices and outcomes."""

import pytest

from stintworks.errors import RequestError
from stintworks.plans.cubes.slicing import DIMENSION_COLUMNS, RACE_DIMENSIONS, Slice
from stintworks.plans.mining import queries, sql
from stintworks.plans.mining.baskets import (
    BASKET_WEIGHT,
    build_lap_baskets,
    build_weighted_baskets,
)
from stintworks.plans.mining.rules import mine_rules
from stintworks.sources.store import Store
from tests import brute_force
from tests.compare import collect_sorted_rows, run_sql


def test_middle_bins_include_both_boundaries(make_store):
    boundary_cases = list(
        enumerate([("4", "24.9"), ("5", "25"), ("15", "40"), ("16", "40.1")], start=1)
    )
    store = make_store(
        race_sessions=[{}] * 4,
        laps=[
            {"session_id": n, "compound": "", "tyre_life": tyre_life}
            for n, (tyre_life, _) in boundary_cases
        ],
        weather=[
            {"session_id": n, "track_temp": track_temp}
            for n, (_, track_temp) in boundary_cases
        ],
    )
    assert [row[-1] for row in collect_sorted_rows(build_lap_baskets(store))] == [
        ["Compound: ", "Track_Temp: < 25C", "Tyre_Life: < 5"],
        ["Compound: ", "Track_Temp: 25-40C", "Tyre_Life: 5-15"],
        ["Compound: ", "Track_Temp: 25-40C", "Tyre_Life: 5-15"],
        ["Compound: ", "Track_Temp: > 40C", "Tyre_Life: > 15"],
    ]


@pytest.mark.parametrize(
    "support, confidence, target, outcome",
    [
        (0.51, 0.1, None, "no_itemsets"),
        (0.25, 0.51, None, "no_rules"),
        (0.25, 0.5, "personal best", "no_target_rules"),
        (0.25, 0.5, "Best: T", "ok"),
    ],
)
def test_outcome_reports_which_step_returned_no_results(
    make_store, support, confidence, target, outcome
):
    laps = [
        {"session_id": 1, "compound": compound, "personal_best": personal_best}
        for compound in ("SOFT", "HARD")
        for personal_best in "01"
    ]
    result = mine_rules(
        make_store(race_sessions=[{}], laps=laps), support, confidence, target
    )
    assert result.outcome == outcome
    assert result.rules.count() == (2 if outcome == "ok" else 0)


@pytest.mark.parametrize("dimension", RACE_DIMENSIONS)
def test_baskets_can_be_sliced_and_grouped_by_each_dimension(
    spark, awkward_data, dimension
):
    column = DIMENSION_COLUMNS[dimension]
    store = Store(spark, awkward_data)
    group_sizes = run_sql(
        awkward_data,
        f"""SELECT {column}, count(*) FROM laps JOIN race_sessions USING (season, session_id)
        JOIN (SELECT season, session_id, year(session_date) AS session_year FROM race_sessions)
            USING (season, session_id)
        LEFT JOIN race_results USING (season, session_id, driver_id)
        LEFT JOIN drivers USING (season, driver_id) LEFT JOIN teams USING (season, team_id)
        LEFT JOIN circuits USING (season, circuit_id)
        WHERE compound <> 'UNKNOWN' AND {column} IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 2""",
    )
    expected = dict(zip(*group_sizes.to_pydict().values()))
    baskets_df = build_weighted_baskets(
        store, Slice(dimension, tuple(expected)), per=dimension
    )
    counts_df = (
        baskets_df.selectExpr(column, f"{BASKET_WEIGHT} AS n").groupBy(column).sum("n")
    )
    assert dict(collect_sorted_rows(counts_df)) == expected


def test_rules_are_sorted_by_descending_lift(spark, sample_data):
    lifts = [row.lift for row in queries.mine_lap_rules(spark, sample_data).collect()]
    assert lifts and lifts == sorted(lifts, reverse=True)


def test_approx_itemsets_match_brute_force(spark, any_data):
    baskets = run_sql(any_data, sql.LAP_BASKETS)["basket_items"].to_pylist()
    expected = [
        (", ".join(items), len(items), count / len(baskets))
        for items, count in brute_force.count_itemsets(baskets).items()
        if count * 20 >= len(baskets)
    ]
    assert collect_sorted_rows(queries.approx_lap_itemsets(spark, any_data)) == sorted(
        expected
    )


def test_thresholds_must_be_fractions(spark, awkward_data):
    with pytest.raises(RequestError, match="support"):
        mine_rules(Store(spark, awkward_data), min_support=5)
