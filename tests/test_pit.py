"""Tests for pit model training, persistence, scoring and evaluation."""

from collections import ChainMap
from unittest.mock import patch

import pytest
from pyspark.ml.regression import RandomForestRegressor

from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.plans.pit import evaluation, queries, sql, training
from stintworks.plans.pit.model import (
    ADVICE_EXPR,
    PitModel,
    predict_advice,
    default_model_folder,
    fit_on_history,
    load_or_fit_model,
)
from stintworks.plans.pit.training import FEATURES
from stintworks.sources.store import Store
from tests import brute_force
from tests.compare import assert_matches_sql, collect_sorted_rows

COMPLETE = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
SCORED_ROWS = f"""SELECT season, lap_id, result_id, tyre_life, pitted
    FROM ({sql.ROWS_WITH_SESSION_WEATHER}) WHERE {COMPLETE}"""


def make_one_lap_race(make_store, readings: int, **lap):
    entry = {"session_id": 1, "driver_id": 1}
    positions = dict.fromkeys(
        ("finish_position", "grid_position", "classified_position"), "1"
    )
    lap_state = dict.fromkeys(("lap_number", "tyre_life", "lap_position"), "1")
    return make_store(
        race_sessions=[{}],
        race_results=[{**entry, **positions, "finish_status": "Finished"}],
        laps=[{**entry, **lap_state, "pit_in_time": "", **lap}],
        weather=[{"session_id": 1, "track_temp": "30", "rainfall": "0"}] * readings,
    )


def test_pre_aggregation_preserves_weights_and_row_counts(spark, awkward_data):
    aggregated_df = training.aggregate_rows_per_reading(Store(spark, awkward_data))
    group_cols = [*FEATURES, "pitted"]
    totals_df = aggregate_by(
        aggregated_df, group_cols, weight="sum(sample_weight)", n="sum(row_count)"
    )
    expected_sql = f"""SELECT {", ".join(group_cols)}, sum(sample_weight) AS weight, count(*) AS n
        FROM ({sql.ROWS_PER_READING}) GROUP BY ALL"""
    assert_matches_sql(totals_df, awkward_data, expected_sql)


def test_model_distinguishes_temperatures_within_one_degree(spark, make_store):
    lap_state = dict.fromkeys(("lap_number", "tyre_life", "lap_position"), "1")
    positions = dict.fromkeys(
        ("finish_position", "grid_position", "classified_position"), "1"
    )
    entries = [{"session_id": session_id, "driver_id": 1} for session_id in (1, 2)]
    store = make_store(
        race_sessions=[{}, {}],
        race_results=[
            {**entry, **positions, "finish_status": "Finished"} for entry in entries
        ],
        laps=[
            {**entry, **lap_state, "lap_number": str(lap), "pit_in_time": pit_in_time}
            for entry, pit_in_time in zip(entries, (None, ""))
            for lap in range(20)
        ],
        weather=[
            {"session_id": session_id, "track_temp": track_temp, "rainfall": "0"}
            for session_id, track_temp in ((1, "30.1"), (2, "30.4"))
        ],
    )
    advice_df = queries.pit_stop_advice(spark, store.root)
    # A tree cannot split if its root's feature subset omits temperature, so the margin is below 1.
    min_pitted_prob, max_not_pitted_prob = advice_df.selectExpr(
        "min(IF(pitted = 1, pit_probability, NULL))",
        "max(IF(pitted = 0, pit_probability, NULL))",
    ).first()
    assert min_pitted_prob - max_not_pitted_prob > 0.3
    assert (
        load_or_fit_model(store, default_model_folder(store)).forest.getMaxDepth() == 12
    )
    assert default_model_folder(store, max_depth=15) != default_model_folder(store)


def test_large_training_set_is_aggregated_preserving_total_weight(spark, tmp_path):
    overrides = {
        "tyre_life": "id % 4",
        "track_temp": "30 + id / 600000",
        "sample_weight": "0.5D",
    }
    history_df = with_sql_columns(
        spark.range(600_000),
        **dict.fromkeys(FEATURES, "1") | overrides,
        pitted="INT(id >= 450000)",
    )
    real_fit = RandomForestRegressor.fit
    with patch.object(
        RandomForestRegressor, "fit", autospec=True, side_effect=real_fit
    ) as fit_spy:
        model = PitModel.fit(history_df)
    training_df = fit_spy.call_args.args[1]
    assert collect_sorted_rows(training_df, "count(*)", "sum(weight)") == [
        (4 * 32, 300_000)
    ]

    model.save(spark, str(tmp_path))
    states_df = history_df.where("id IN (0, 449999, 450000, 599999)")
    predictions = collect_sorted_rows(
        predict_advice(PitModel.load(spark, str(tmp_path)), states_df),
        "id",
        "pit_probability",
    )
    assert predictions == collect_sorted_rows(
        predict_advice(model, states_df), "id", "pit_probability"
    )
    coldest, just_below, just_above, hottest = (prob for _, prob in sorted(predictions))
    assert min(just_above, hottest) - max(coldest, just_below) > 0.3


def test_advice_bands_have_exclusive_lower_bounds(spark):
    probabilities_df = spark.sql(
        "SELECT explode(array(0.3D, 0.31D, 0.7D, 0.71D)) AS pit_probability"
    )
    bands = [row[1] for row in collect_sorted_rows(probabilities_df, "*", ADVICE_EXPR)]
    assert bands == ["stay_out", "monitor", "monitor", "box"]


def test_model_beats_tyre_life_baseline_and_is_fitted_once(spark, any_data):
    advice_df = queries.pit_stop_advice(spark, any_data)
    assert_matches_sql(
        advice_df.drop("pit_probability", "advice"), any_data, SCORED_ROWS
    )
    *_, tyre_life, pitted, probabilities, _ = zip(*collect_sorted_rows(advice_df))
    assert 0 <= min(probabilities) < max(probabilities) <= 1
    auc = brute_force.area_under_roc(probabilities, pitted)
    assert auc > brute_force.area_under_roc(tyre_life, pitted)

    with patch.object(PitModel, "fit", side_effect=AssertionError("fitted again")):
        assert collect_sorted_rows(
            queries.pit_stop_advice(spark, any_data)
        ) == collect_sorted_rows(advice_df)


def test_refit_with_different_partitioning_matches_saved_model(
    spark, sample_data, configure
):
    grid_df = queries.pit_advice_grid(spark, sample_data)
    worn_tyre_prob, fresh_tyre_prob = grid_df.selectExpr(
        "avg(IF(tyre_life > 10, pit_probability, NULL))",
        "avg(IF(tyre_life <= 3, pit_probability, NULL))",
    ).first()
    assert (
        grid_df.select(*queries.GRID_AXES).distinct().count()
        == grid_df.count()
        == 64_800
    )
    assert worn_tyre_prob > fresh_tyre_prob

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    model = fit_on_history(Store(spark, sample_data))
    assert (
        predict_advice(model, grid_df.select(*queries.GRID_AXES))
        .exceptAll(grid_df)
        .isEmpty()
    )


def test_holdout_season_is_scored_without_label_leakage(
    spark, sample_data, caplog, tmp_path
):
    advice_df = queries.pit_model_holdout(spark, sample_data, str(tmp_path))
    assert_matches_sql(
        advice_df.drop("pit_probability", "advice"),
        sample_data,
        f"{SCORED_ROWS} AND season = 2025",
    )
    *_, tyre_life, pitted, probabilities, _ = zip(*collect_sorted_rows(advice_df))
    auc = brute_force.area_under_roc(probabilities, pitted)
    assert auc > brute_force.area_under_roc(tyre_life, pitted)
    assert evaluation.area_under_roc(advice_df, "pit_probability") == pytest.approx(auc)
    assert "Area under the ROC curve" in caplog.text and "pit rate" in caplog.text
    report_df = spark.read.parquet(f"{tmp_path}/holdout_report")
    assert report_df.first().area_under_roc == pytest.approx(auc)

    store = Store(spark, sample_data)
    relabelled_df = with_sql_columns(
        store["laps"], pit_in_time="IF(season = 2025, '', pit_in_time)"
    )
    rescored_df = evaluation.score_holdout_season(
        ChainMap({"laps": relabelled_df}, store), 2025
    )
    assert collect_sorted_rows(rescored_df.drop("pitted")) == collect_sorted_rows(
        advice_df.drop("pitted")
    )


def test_pit_rate_increases_with_advice_level(spark, sample_data):
    report = (
        queries.pit_model_quality(spark, sample_data)
        .orderBy("expected_pit_rate")
        .collect()
    )
    assert [row.advice for row in report[:2]] == ["stay_out", "monitor"]
    assert report[0].pit_rate < report[1].pit_rate
    assert all(row.area_under_roc > 0.8 for row in report)


@pytest.mark.parametrize("readings, lap", [(4, {}), (5, {"lap_number": None})])
def test_insufficient_history_is_logged_and_returns_no_advice(
    spark, make_store, caplog, readings, lap
):
    store = make_one_lap_race(make_store, readings, **lap)
    advice_df = queries.pit_stop_advice(spark, store.root)
    assert advice_df.isEmpty() and tuple(advice_df.columns) == evaluation.ADVICE_COLUMNS
    assert "Too little history" in caplog.text
    assert ("Skipped 5 training rows" in caplog.text) == bool(lap)


def test_model_fits_on_five_pitted_rows_and_refit_replaces_it(
    spark, make_store, tmp_path
):
    store = make_one_lap_race(make_store, readings=5)
    assert queries.pit_stop_advice(spark, store.root, str(tmp_path)).count() == 1
    original_metadata = (tmp_path / "current.json").read_text()
    assert load_or_fit_model(store, str(tmp_path), refit=True)
    assert (tmp_path / "current.json").read_text() != original_metadata
    assert default_model_folder(store) != default_model_folder(
        make_one_lap_race(make_store, readings=6)
    )
