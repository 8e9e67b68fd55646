"""Predefined pit model jobs over a store folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans.pit import evaluation, training
from stintworks.plans.pit.model import (
    DEFAULT_MAX_DEPTH,
    predict_advice,
    default_model_folder,
    load_or_fit_model,
)
from stintworks.sources.schemas import LATEST_SEASON
from stintworks.sources.store import Store
from stintworks.sources.workspace import save_table

log = logging.getLogger(__name__)

# Feature values for the what-if grid. `position_delta` is the target minus the current position.
GRID_AXES = {
    "lap_number": range(1, 41),
    "tyre_life": range(1, 31),
    "compound": training.DRY_COMPOUNDS,
    "track_temp": (20, 35, 50),
    "rainfall": (0, 1),
    "position_delta": (-5, 0, 5),
}

_QUALITY_LOG_FORMAT = (
    "Advice %(advice)s: %(lap_count)d laps, pit rate %(pit_rate).3f. "
    "Area under the ROC curve: %(area_under_roc)s"
)


def pit_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weighted training set, joining each lap to every weather reading in its session."""
    return training.build_rows_per_reading(Store(spark, folder))


def pit_training_session_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Build the compact training set, with weather aggregated per session."""
    return training.build_rows_with_session_weather(Store(spark, folder))


def pit_training_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set with the latest weather reading as of the end of each lap."""
    return training.build_rows_with_latest_weather(Store(spark, folder))


def pit_training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether there is enough data to fit the model, per season and overall."""
    return training.build_readiness_report(Store(spark, folder))


def pit_stop_advice(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Score the store's laps with the saved model, fitting it first if it is missing."""
    store = Store(spark, folder)
    model_folder = model_folder or default_model_folder(store, max_depth)
    model = load_or_fit_model(store, model_folder, max_depth=max_depth)
    predictions = predict_advice(model, training.build_rows_with_session_weather(store))
    return predictions.select(*evaluation.ADVICE_COLUMNS)


def pit_advice_grid(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Score a grid of what-if states with the saved model, as a lookup table for strategists."""
    store = Store(spark, folder)
    model = load_or_fit_model(store, model_folder or default_model_folder(store))
    stride, axis_exprs = 1, []
    for name, values in GRID_AXES.items():
        axis_exprs.append(
            f"array{tuple(values)}[id DIV {stride} % {len(values)}] AS {name}"
        )
        stride *= len(values)
    return predict_advice(model, spark.range(stride).selectExpr(*axis_exprs))


def pit_model_holdout(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Score a holdout season with a model trained on the earlier seasons.

    Metrics are saved to the `holdout_report` table and logged at WARNING so they show by default.
    """
    predictions = evaluation.score_holdout_season(Store(spark, folder), season)
    report = save_table(
        evaluation.build_quality_report(predictions), "holdout_report", destination
    )
    for row in report.collect():
        log.warning(_QUALITY_LOG_FORMAT, row.asDict())
    return predictions


def pit_model_quality(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Report evaluation metrics per advice category on a holdout season."""
    return evaluation.build_quality_report(
        evaluation.score_holdout_season(Store(spark, folder), season)
    )
